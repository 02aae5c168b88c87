"""finmart: a PySpark library that builds and analyses a controllership data warehouse.

It turns ledger workbook rows, daily CRM contract snapshots and CRM receivables into three
star-schema facts (income-statement entries, customer base by status, monthly revenue by
taxpayer type), checks them before loading, and derives reporting views, budget variance,
cost Pareto and forecasts from them.

Subpackages:

* ``functions`` -- column expressions (text normalisers, date parsing, tax-id rules).
* ``operators`` -- DataFrame -> DataFrame building blocks (shaping, lookups, quality checks,
  bridge history).
* ``sources``   -- readers and writers (declared-schema table reads, workbooks, JDBC,
  partitioned loads).
* ``plans``     -- the jobs: ledger, customer base, revenue, warehouse maintenance, audits and
  analytics.
* ``streaming`` -- Structured Streaming versions of the three loads.
"""

__version__ = "0.1.0"
