"""Data-quality operators. Each returns a DataFrame of findings; ``gate`` refuses on findings.

Checks aggregate on the executors and bring back only counts or the offending keys, so no
fact rows travel to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.errors import GateError


def missing_columns(schemas: Mapping[str, T.StructType],
                    required: Mapping[str, Iterable[str]]) -> list[tuple[str, str]]:
    """(table, column) pairs that a table lacks, by exact name. Runs no Spark job."""
    out = []
    for table, cols in required.items():
        present = set(schemas[table].fieldNames()) if table in schemas else set()
        out.extend((table, c) for c in cols if c not in present)
    return out


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise naming the required columns a DataFrame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise GateError(f"{context}: missing columns {missing}; available {df.columns}")


def repeated_keys(df: DataFrame, keys: list[str], ignore_nulls: bool = True) -> DataFrame:
    """Key values held by more than one row: (keys..., rows)."""
    src = df
    if ignore_nulls:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        src = df.where(cond)
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column: (coluna, rows, nulls), from a single aggregation."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(cols)]))
    return (wide.select(F.col("__rows").alias("rows"), stacked.alias("s"))
            .select(F.col("s.coluna").alias("coluna"), "rows", F.col("s.nulls").alias("nulls")))


def outside_domain(df: DataFrame, column: Column, valid: Iterable[str]) -> DataFrame:
    """Distinct values outside ``valid`` (null included) with their row counts."""
    v = column.alias("value")
    return (df.select(v).where(F.col("value").isNull() | ~F.col("value").isin(*list(valid)))
            .groupBy("value").agg(F.count(F.lit(1)).alias("rows")))


def top_groups(df: DataFrame, keys: list[str], n: int = 50, count_col: str = "registros",
               rank_col: str = "posicao", partition: list[str] | None = None) -> DataFrame:
    """The ``n`` most frequent key groups (null is a group), ties broken by the keys
    ascending with nulls first, numbered from 1. With ``partition`` the ranking restarts
    per partition value. Groups are counted before ranking, so a window sees one row per
    group, never the raw rows."""
    from pyspark.sql import Window

    part = partition or []
    counted = df.groupBy(*part, *keys).agg(F.count(F.lit(1)).alias(count_col))
    w = Window.partitionBy(*part).orderBy(F.desc(count_col),
                                          *[F.col(k).asc_nulls_first() for k in keys])
    return (counted.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def gate(findings: DataFrame | list, message: str) -> None:
    """Refuse (raise) when a findings DataFrame or list is not empty.

    For a DataFrame, at most 20 findings come back to the driver for the message."""
    if isinstance(findings, DataFrame):
        sample = findings.limit(20).collect()
        if sample:
            raise GateError(f"{message}: {[tuple(r) for r in sample]}", sample)
    elif findings:
        raise GateError(f"{message}: {findings}", findings)


def findings_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A findings table from a short driver-side list (metadata checks only)."""
    return spark.createDataFrame(rows, schema)
