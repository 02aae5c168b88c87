"""Customer-base and revenue facts kept current as CRM rows stream in.

Each micro-batch first appends its raw rows to a staging table partitioned by period (the
snapshot day, or the billing month) and batch id, replacing only its own batch partitions so
a replay is harmless. The periods the batch touched are then recomputed from every staged row
of those periods -- late rows included -- with the batch jobs of ``finmart.plans``, and
replace exactly those periods in the fact and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions import month_start
from finmart.plans import customers, revenue
from finmart.schemas import SOURCES
from finmart.sources import sinks
from finmart.sources.tables import Tables
from finmart.streaming.common import file_stream, run_available


def _staged(spark: SparkSession, staging_path: str, table: str, period_col: str,
            periods: list) -> DataFrame:
    schema = sinks.with_partition_columns(SOURCES[table], [])
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField(period_col, T.DateType()),
                                               T.StructField("lote", T.LongType())])
    staged = sinks.read_back(spark, staging_path, full)
    return staged.where(F.col(period_col).isin(periods)).select(*SOURCES[table].fieldNames())


def period_batch_writer(spark: SparkSession, t: Tables, table: str, period_expr,
                        recompute, staging_path: str):
    """foreachBatch handler: stage the batch, then recompute and replace touched periods."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged_batch = batch.withColumn("__periodo", period_expr).where(
            F.col("__periodo").isNotNull())
        sinks.write_counted(
            staged_batch.select(*SOURCES[table].fieldNames(),
                                F.col("__periodo").alias("periodo"),
                                F.lit(int(batch_id)).cast("long").alias("lote")),
            staging_path, "overwrite", ["periodo", "lote"], dynamic=True)
        periods = [r[0] for r in staged_batch.select("__periodo").distinct().collect()]
        if not periods:
            return
        rows = _staged(spark, staging_path, table, "periodo", periods)
        recompute(t.replacing(table, rows), periods)

    return handle


def run_snapshot_stream(spark: SparkSession, t: Tables, landing_dir: str, fact_path: str,
                        quarantine_path: str, staging_path: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every landed package file; touched snapshot days are rebuilt and replaced."""
    def recompute(tables: Tables, periods: list) -> None:
        customers.load_customers(spark, tables, None, fact_path=fact_path,
                                 quarantine_path=quarantine_path, periods=periods).release()

    handler = period_batch_writer(spark, t, "pacotesdiarios", F.col("dataposicao"),
                                  recompute, staging_path)
    run_available(file_stream(spark, landing_dir, "pacotesdiarios", max_files_per_trigger),
                  handler, checkpoint_dir)


def run_bill_stream(spark: SparkSession, t: Tables, landing_dir: str, fact_path: str,
                    quarantine_path: str, staging_path: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every landed receivables file; touched billing months are rebuilt."""
    def recompute(tables: Tables, periods: list) -> None:
        revenue.load_revenue(spark, tables, None, fact_path=fact_path,
                             quarantine_path=quarantine_path, periods=periods).release()

    handler = period_batch_writer(spark, t, "docreceber",
                                  month_start(F.col("d_datafaturamento")), recompute,
                                  staging_path)
    run_available(file_stream(spark, landing_dir, "docreceber", max_files_per_trigger),
                  handler, checkpoint_dir)
