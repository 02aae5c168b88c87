"""Relational sources and sinks over JDBC: the CRM extracts and the warehouse loads.

Extracts read the CRM tables through Spark's JDBC source -- the snapshot or billing date
filter is pushed into the database query, and large tables are read in ``num_partitions``
ranges of a numeric column -- and then run the same Spark plans as the Parquet path, so the
joins and aggregations happen on the cluster rather than in the database.

Loads append a fact with Spark's JDBC writer in batches (5,000 rows by default), one
transaction per partition, and report the rows written.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finmart.functions import month_window
from finmart.rules import JDBC_BATCH_SIZE
from finmart.schemas import SOURCES
from finmart.sources.tables import Tables


@dataclass
class JdbcSource:
    """Connection to a relational database: URL, properties (user, password, driver)."""

    url: str
    properties: dict = field(default_factory=dict)
    schema: str | None = None

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table


#: Numeric column by whose ranges a large table is read in parallel.
RANGE_COLUMNS = {"pacotesdiarios": "idcontrato", "docreceber": "id", "contratos": "id",
                 "clientes": "codigocliente"}


def read_options(src: JdbcSource, table: str, where: str | None = None,
                 bounds: tuple[int, int] | None = None, num_partitions: int = 8) -> dict[str, str]:
    """Options of Spark's JDBC reader for one table, filtered in the database.

    With ``bounds``, the smallest and largest value of the table's range column, the rows come
    in up to ``num_partitions`` ranges, read at the same time."""
    cols = ", ".join(SOURCES[table].fieldNames()) if table in SOURCES else "*"
    condition = f" WHERE {where}" if where else ""
    options = {"url": src.url, "dbtable": f"(SELECT {cols} FROM {src.qualified(table)}{condition}) t"}
    if bounds is not None:
        low, high = bounds
        options |= {"partitionColumn": RANGE_COLUMNS[table], "lowerBound": str(low), "upperBound": str(high + 1),
                    "numPartitions": str(max(1, min(num_partitions, high - low + 1)))}
    return options | src.properties


def bounds_query(src: JdbcSource, table: str, where: str | None = None) -> str:
    """Query for the smallest and largest value of a table's range column."""
    column = RANGE_COLUMNS[table]
    condition = f" WHERE {where}" if where else ""
    return f"SELECT min({column}) AS low, max({column}) AS high FROM {src.qualified(table)}{condition}"


def read_table(spark: SparkSession, src: JdbcSource, table: str, where: str | None = None,
               num_partitions: int = 8) -> DataFrame:
    """One table, filtered in the database; large tables are read in parallel ranges."""
    bounds = None
    if table in RANGE_COLUMNS and num_partitions > 1:
        row = (spark.read.format("jdbc").options(url=src.url, query=bounds_query(src, table, where), **src.properties)
               .load().first())
        bounds = None if row[0] is None else (int(row[0]), int(row[1]))
    return spark.read.format("jdbc").options(**read_options(src, table, where, bounds, num_partitions)).load()


def crm_tables(spark: SparkSession, src: JdbcSource, day: _dt.date | None = None,
               reference_date: _dt.date | None = None, num_partitions: int = 8) -> Tables:
    """The CRM tables as a ``Tables`` view: packages of ``day`` and bills of the month of
    ``reference_date`` are filtered in the database."""
    wanted: dict[str, str | None] = dict.fromkeys(("contratos", "clientes", "cidade", "regional"))
    if day is not None:
        wanted["pacotesdiarios"] = f"dataposicao = DATE '{day.isoformat()}'"
    if reference_date is not None:
        lo, hi = month_window(reference_date)
        wanted["docreceber"] = (f"d_datafaturamento >= DATE '{lo.isoformat()}' "
                                f"AND d_datafaturamento < DATE '{hi.isoformat()}'")
    return Tables(spark, "", {name: read_table(spark, src, name, where, num_partitions)
                              for name, where in wanted.items()})


def append_jdbc(df: DataFrame, src: JdbcSource, table: str,
                batch_size: int = JDBC_BATCH_SIZE) -> int:
    """Append ``df`` to ``table`` in batches; returns the rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = (observed.write.format("jdbc").mode("append").option("url", src.url)
              .option("dbtable", src.qualified(table)).option("batchsize", str(batch_size)))
    for k, v in src.properties.items():
        writer = writer.option(k, v)
    writer.save()
    return int(obs.get.get("rows", 0)) if obs.get else 0
