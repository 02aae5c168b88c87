"""Writers: stage layers, partitioned fact loads and period replacement.

Loads count what they write with an ``Observation`` attached to the write itself, so the
reported row count costs no extra job. Replacing periods rewrites only the partitions of the
batch, so a rerun of the same batch leaves the table as it was and other periods are never
touched.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.errors import GateError


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, dynamic: bool = False) -> int:
    """Write Parquet and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get.get("rows", 0)) if obs.get else 0


def overwrite_periods(df: DataFrame, path: str, period_cols: list[str],
                      scope: Column | None = None) -> int:
    """Make the table at ``path`` hold exactly ``df`` for the periods in ``scope``.

    ``scope`` is a condition on the period columns (every period when None). Periods with rows
    are rewritten in one job. A period that has lost all of its rows is overwritten with an
    empty one, so nothing of an earlier load outlives it. Periods outside stay as they are, and
    a repeated run changes nothing. Returns the number of rows written."""
    spark = df.sparkSession
    rows = write_counted(df.repartition(*period_cols), path, "overwrite", period_cols, dynamic=True)
    if (stored := stored_table(spark, path)) is None:
        return rows
    stored = stored.select(*[F.col(c).cast(df.schema[c].dataType).alias(c)
                                               for c in period_cols])
    if scope is not None:
        stored = stored.where(scope)
    emptied = stored.distinct().join(df.select(*period_cols), period_cols, "left_anti").collect()
    nothing = spark.createDataFrame([], df.drop(*period_cols).schema)
    for period in emptied:
        folder = "/".join(f"{c}={period[c]}" for c in period_cols)
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")
    return rows


def write_layer(df: DataFrame, path: str) -> int:
    """Overwrite a stage's output (the hand-off between stages, written only on request)."""
    return write_counted(df, path, "overwrite")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with a declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def with_partition_columns(schema: T.StructType, extra: list[tuple[str, T.DataType]]):
    fields = list(schema.fields) + [T.StructField(n, t, True) for n, t in extra]
    return T.StructType(fields)


_PART_DIR = re.compile(r"^([^=/]+)=[^/]*$")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; None when nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def partition_layout(spark: SparkSession, path: str) -> list[str] | None:
    """Partition columns of an existing Parquet table at ``path``; None when nothing is there yet.

    Spark refuses a table whose folders differ in layout, so the folders of one row's file tell."""
    table = stored_table(spark, path)
    if table is None:
        return None
    row = table.select("_metadata.file_path").first()
    file = row[0] if row else table.inputFiles()[0]  # a table without rows has few files
    root = path.rstrip("/").split(":", 1)[-1].lstrip("/")
    below = unquote(file).split(":", 1)[-1].lstrip("/").removeprefix(root).lstrip("/")
    return [m[1] if (m := _PART_DIR.match(folder)) else "?" for folder in below.split("/")[:-1]]


def require_layout(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Refuse when a table exists at ``path`` partitioned other than by ``partition_by``."""
    layout = partition_layout(spark, path)
    if layout is not None and layout != list(partition_by):
        raise GateError(f"target {path} is partitioned by {layout}, expected {partition_by}")
