"""History of packages: status and price with validity dates, condensed from daily snapshots.

A package that stays as it is for months takes one row instead of one per day, and any snapshot
day can be restored from the rows valid on it. The stored table is partitioned by the day a row
was closed (``fechado``), so adding a day rewrites the open rows and writes the rows it closes;
all older partitions keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.errors import GateError
from finmart.sources import sinks
from finmart.sources.tables import Tables

STATE = ("idcontrato", "descricaosituacaocontrato", "valorpacotedesconto")
HISTORY_COLUMNS = ("idpacote", *STATE, "vigente_de", "vigente_ate", "flag_atual", "dias")
OPEN = "aberto"


def package_history(packages: DataFrame) -> DataFrame:
    """One row per package and longest run of snapshot days on which nothing about it changed.

    ``ultimo_dia`` is the run's last day. A day missing from the whole table breaks no run; a
    snapshot day without the package does. Repeated rows count once."""
    days = packages.select("dataposicao").distinct()  # one row per calendar day at most
    by_day = Window.orderBy("dataposicao")
    days = days.select("dataposicao", F.row_number().over(by_day).alias("n"), F.lead("dataposicao").over(by_day).alias("next_day"))
    rows = packages.select("idpacote", *STATE, "dataposicao").distinct().join(F.broadcast(days), "dataposicao")
    one_package = Window.partitionBy("idpacote").orderBy("n")
    state = F.struct(*STATE)
    goes_on = (F.lag("n").over(one_package) == F.col("n") - 1) & F.lag(state).over(one_package).eqNullSafe(state)
    runs = (rows.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("begins").over(one_package)))
    return (runs.groupBy("idpacote", "run", *STATE)
            .agg(F.min("dataposicao").alias("vigente_de"), F.max("dataposicao").alias("ultimo_dia"),
                 F.max_by("next_day", "n").alias("vigente_ate"), F.count("*").alias("dias"))
            .withColumn("flag_atual", F.col("vigente_ate").isNull())
            .select(*HISTORY_COLUMNS, "ultimo_dia"))


def _store(history: DataFrame, path: str) -> int:
    closed = F.coalesce(F.col("vigente_ate").cast("string"), F.lit(OPEN))
    return sinks.write_counted(history.withColumn("fechado", closed).repartition("fechado"), path, "overwrite",
                               ["fechado"], dynamic=True)


def write_history(packages: DataFrame, path: str) -> int:
    """Store the history of all snapshot days; returns its rows."""
    return _store(package_history(packages), path)


def add_day(spark: SparkSession, packages: DataFrame, day: dt.date, path: str) -> None:
    """Extend the stored history by the snapshot of ``day``, given as that day's ``packages``.

    Gives the table that the history of all days would give. Adding the last day once more changes
    nothing; an earlier day is refused."""
    stored = spark.read.parquet(path)
    current = stored.where(F.col("fechado") == OPEN)
    last = current.agg(F.max("ultimo_dia")).first()[0]
    if last == day:
        return
    if last is not None and last > day:
        raise GateError(f"the history already reaches {last}, so {day} cannot be added")
    new = packages.where(F.col("dataposicao") == F.lit(day)).select("idpacote", *STATE).distinct()
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("idpacote", *STATE)]
    both = current.alias("old").join(new.alias("new"), same[0] & same[1] & same[2] & same[3], "full")
    seen = F.col("new.idpacote").isNotNull()
    today = F.lit(day)
    _store(both.select(
        *[F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in ("idpacote", *STATE)],
        F.coalesce("old.vigente_de", today).alias("vigente_de"), F.when(~seen, today).alias("vigente_ate"),
        seen.alias("flag_atual"), (F.coalesce("old.dias", F.lit(0)) + seen.cast("int")).cast("long").alias("dias"),
        F.when(seen, today).otherwise(F.col("old.ultimo_dia")).alias("ultimo_dia")), path)


def packages_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The packages of a snapshot day, restored from their history."""
    valid = (F.col("vigente_de") <= F.lit(day)) & (F.col("flag_atual") | (F.col("vigente_ate") > F.lit(day)))
    return history.where(valid).select("idpacote", *STATE)


def package_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of every day but the last, add the last day, and return the table."""
    packages = Tables(spark, source_dir).pacotesdiarios
    path = fs.fresh_path(spark, "historico_pacotes")
    last = packages.agg(F.max("dataposicao")).first()[0]
    before = packages.where(F.col("dataposicao") < F.lit(last))
    if write_history(before, path):
        add_day(spark, packages, last, path)
    else:
        write_history(packages, path)
    table = sinks.stored_table(spark, path)
    return (package_history(packages) if table is None else table).select(*HISTORY_COLUMNS)
