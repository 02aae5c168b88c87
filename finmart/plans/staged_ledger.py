"""Loading ledger facts that were staged as text, as when they come back from a correction sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions import key_year
from finmart.operators.casts import (as_date_key, as_money, as_whole_number, cast_report,
                                     require_castable)
from finmart.schemas import LEDGER_FACT_COLUMNS
from finmart.sources import sinks

READERS = {c: as_whole_number for c in LEDGER_FACT_COLUMNS} | {"id_tempo": as_date_key, "valor": as_money}


def type_check(staged: DataFrame) -> DataFrame:
    """Values per fact column that are blank or that its type cannot hold."""
    return cast_report(staged, READERS)


def load_staged(spark: SparkSession, staged: DataFrame, target: str) -> int:
    """Append staged rows to the year-partitioned ledger fact; returns their number.

    Refuses, writing nothing, when a key is blank or any value is unreadable. An amount may be
    blank."""
    require_castable(type_check(staged), may_be_blank=("valor",))
    sinks.require_layout(spark, target, ["ano"])
    rows = staged.select(*[read(F.col(c)).alias(c) for c, read in READERS.items()])
    return sinks.write_counted(rows.withColumn("ano", key_year(F.col("id_tempo"))), target, "append", ["ano"])
