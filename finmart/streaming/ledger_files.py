"""Ledger workbooks ingested continuously as their files land.

Every micro-batch runs the ledger rules of ``finmart.plans.ledger`` with dimensions fixed for
the run (validated once), then writes its loaded rows to ``fato_dre`` and its refused rows to
the quarantine. Both writes replace the partitions of the batch id (``lote``) only, so a
replayed batch overwrites what an interrupted attempt left and a file is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.plans import ledger
from finmart.schemas import LEDGER_FACT_COLUMNS
from finmart.sources import sinks
from finmart.sources.tables import Tables
from finmart.streaming.common import file_stream, run_available


def ledger_batch_writer(dims: ledger.LedgerDimensions, fact_path: str, quarantine_path: str):
    """foreachBatch handler that loads one micro-batch of ledger rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tr = ledger.trace(batch, dims)
        kept = (tr.where(~F.col("excluded"))
                .select(*LEDGER_FACT_COLUMNS, "loadable", "missing").persist())
        try:
            lote = F.lit(int(batch_id)).cast("long").alias("lote")
            sinks.write_counted(
                kept.where(~F.col("loadable")).select(*LEDGER_FACT_COLUMNS, "missing", lote),
                quarantine_path, "overwrite", ["lote"], dynamic=True)
            sinks.write_counted(
                kept.where(F.col("loadable")).select(
                    *LEDGER_FACT_COLUMNS,
                    F.floor(F.col("id_tempo") / 10000).cast("int").alias("ano"), lote),
                fact_path, "overwrite", ["ano", "lote"], dynamic=True)
        finally:
            kept.unpersist()

    return handle


def run_ledger_stream(spark: SparkSession, t: Tables, landing_dir: str, fact_path: str,
                      quarantine_path: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every ledger file landed so far; rerun to pick up files landed since."""
    dims = ledger.ledger_dimensions(t)
    stream = file_stream(spark, landing_dir, "lancamentos", max_files_per_trigger)
    run_available(stream, ledger_batch_writer(dims, fact_path, quarantine_path),
                  checkpoint_dir)


def read_ledger_outputs(spark: SparkSession, fact_path: str,
                        quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """The streamed fact and quarantine, without their batch partitions."""
    base = T.StructType([
        T.StructField("id_tempo", T.IntegerType()), T.StructField("id_item", T.LongType()),
        T.StructField("id_natureza", T.LongType()), T.StructField("id_detalhe", T.LongType()),
        T.StructField("id_conta", T.LongType()), T.StructField("id_regcid", T.LongType()),
        T.StructField("valor", T.DecimalType(14, 2))])
    fact = sinks.read_back(spark, fact_path, sinks.with_partition_columns(
        base, [("ano", T.IntegerType()), ("lote", T.LongType())]))
    quarantine = sinks.read_back(spark, quarantine_path, sinks.with_partition_columns(
        base, [("missing", T.StringType()), ("lote", T.LongType())]))
    return (fact.select(*LEDGER_FACT_COLUMNS),
            quarantine.select(*LEDGER_FACT_COLUMNS, "missing"))
