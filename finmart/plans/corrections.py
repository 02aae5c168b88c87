"""Reload of the CRM facts after their sources were corrected.

Corrections move rows between fact and quarantine and may leave a day or month without any row.
Both facts and both quarantines are rebuilt from the corrected tables, after every check of both
has passed, and a report sets the rows of each period before the reload against those after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.plans import customers, revenue
from finmart.sources import sinks
from finmart.sources.tables import Tables


@dataclass
class FactPaths:
    """Where a fact and the rows refused by its load are stored."""

    fact: str
    quarantine: str

    @classmethod
    def in_warehouse(cls, spark: SparkSession, name: str) -> FactPaths:
        return cls(fs.table_path(spark, name), fs.table_path(spark, f"{name}_quarentena"))


def _rows_per_period(spark: SparkSession, name: str, paths: FactPaths) -> list[tuple]:
    """(fact, period, loaded rows, quarantined rows) as stored now; as many rows as periods."""
    parts = []
    for path, day, kind in ((paths.fact, F.to_date(F.col("id_tempo").cast("string"), "yyyyMMdd"), "loaded"),
                            (paths.quarantine, F.col("periodo").cast("date"), "refused")):
        if (table := sinks.stored_table(spark, path)) is not None:
            parts += [(kind, r["day"], r["count"]) for r in table.groupBy(day.alias("day")).count().collect()]
    days = {day for _, day, _ in parts}
    count = {(kind, day): n for kind, day, n in parts}
    return [(name, day, count.get(("loaded", day), 0), count.get(("refused", day), 0)) for day in days]


def reload_crm_facts(spark: SparkSession, t: Tables, customer_paths: FactPaths,
                     revenue_paths: FactPaths) -> DataFrame:
    """Make both facts and quarantines equal to a first load of the tables ``t``.

    Every period stored before is replaced, also one that ``t`` has no rows for. A failed check of
    either fact refuses before anything is written, and a repeated reload changes nothing."""
    stored = {"fato_clientes": customer_paths, "fato_receita_doc": revenue_paths}

    def state() -> DataFrame:
        return spark.createDataFrame([r for name, paths in stored.items() for r in _rows_per_period(spark, name, paths)],
                                     "fato string, periodo date, linhas bigint, quarentena bigint")

    before = state()
    checked_customers = customers.checked_customers(t, None)
    checked_revenue = revenue.revenue_prepared(t, None)
    customers.write_customers(spark, checked_customers, None, customer_paths.fact,
                              customer_paths.quarantine).release()
    checked_customers.unpersist()
    revenue.write_revenue(spark, checked_revenue, None, revenue_paths.fact, revenue_paths.quarantine).release()
    after = state()
    count = lambda side, column: F.coalesce(F.col(f"{side}.{column}"), F.lit(0).cast("long"))
    return before.alias("antes").join(after.alias("depois"), ["fato", "periodo"], "full").select(
        "fato", "periodo", count("antes", "linhas").alias("linhas_antes"), count("depois", "linhas").alias("linhas_depois"),
        count("antes", "quarentena").alias("quarentena_antes"), count("depois", "quarentena").alias("quarentena_depois"))


def crm_reload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the warehouse's CRM facts from the tables as they are now."""
    return reload_crm_facts(spark, Tables(spark, source_dir), FactPaths.in_warehouse(spark, "fato_clientes"),
                            FactPaths.in_warehouse(spark, "fato_receita_doc"))
