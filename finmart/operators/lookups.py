"""Dimension lookups: validate a dimension once, then join it to a fact.

A lookup is a left join from a fact to a warehouse dimension on a natural key. Before any
lookup runs, ``validate`` checks every dimension in a single Spark job: a repeated natural
key would multiply fact rows, so it refuses; and the size it measures decides the join
strategy. A dimension of up to ``BROADCAST_MAX_BYTES`` is broadcast (no shuffle of the fact);
a larger one is joined without a hint, so Spark plans a shuffle join and AQE can still re-plan
at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.errors import GateError

# Largest dimension, in bytes of its rows, that a lookup broadcasts.
BROADCAST_MAX_BYTES = 64 << 20


@dataclass
class Dimension:
    """A lookup dimension: ``frame`` holds the key columns ``keys`` plus the looked-up values.

    Rows with a null key never match (SQL equality) and are left out of the uniqueness check.
    """

    name: str
    frame: DataFrame
    keys: tuple[str, ...]
    rows: int | None = None
    size: int | None = None

    def side(self) -> DataFrame:
        """The dimension as a join side: broadcast when its checked size allows."""
        if self.size is not None and self.size <= BROADCAST_MAX_BYTES:
            return F.broadcast(self.frame)
        return self.frame


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row in memory: 16 for its header, 8 for each column, and the length of texts."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind == "string":
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return size


def dimension_stats(dims: list[Dimension], extra: DataFrame | None = None) -> DataFrame:
    """(lookup, rows, repeated, size): row count, repeated non-null key values, and bytes.

    All dimensions are stacked on a text form of their key and counted in one aggregation,
    so checking any number of dimensions costs one job. ``extra`` may add (lookup, rows,
    repeated) rows (other checks to run in the same job)."""
    stacked = None
    for d in dims:
        nonnull = F.lit(True)
        for k in d.keys:
            nonnull = nonnull & F.col(k).isNotNull()
        part = d.frame.select(F.lit(d.name).alias("lookup"),
                              F.concat_ws("\u0001", *[F.col(k).cast("string") for k in d.keys])
                              .alias("key"), nonnull.alias("nonnull"),
                              row_bytes(d.frame).alias("size"))
        stacked = part if stacked is None else stacked.unionByName(part)
    per_key = stacked.groupBy("lookup", "key", "nonnull").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    out = per_key.groupBy("lookup").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_if((F.col("n") > 1) & F.col("nonnull")).alias("repeated"),
        F.sum("size").alias("size"))
    return out if extra is None else out.unionByName(extra, allowMissingColumns=True)


def validate(dims: list[Dimension], refuse_repeats: bool = True,
             extra: DataFrame | None = None) -> list[Dimension]:
    """Check all dimensions in one job; set their sizes; refuse repeated keys.

    ``extra`` adds (lookup, rows, repeated) rows from other checks to the same job; a
    non-zero ``repeated`` there refuses too."""
    if not dims:
        return dims
    stats = {r["lookup"]: (r["rows"], r["repeated"], r["size"])
             for r in dimension_stats(dims, extra).collect()}
    bad = [(name, rep) for name, (_, rep, _) in stats.items() if rep]
    if bad and refuse_repeats:
        raise GateError(f"dimension keys repeat (lookup, repeated keys): {sorted(bad)}", bad)
    for d in dims:
        d.rows, _, d.size = stats.get(d.name, (0, 0, 0))
    return dims


def lookup(fact: DataFrame, dim: Dimension, on: list[tuple[Column, str]],
           select: list[Column]) -> DataFrame:
    """Left join ``fact`` to ``dim``: ``on`` pairs a fact expression with a dimension key;
    ``select`` names the dimension columns to bring (aliased as wanted)."""
    tag = f"__{dim.name}"
    right = dim.side().select(*[F.col(k).alias(f"{tag}_{k}") for _, k in on], *select)
    cond = None
    for expr, k in on:
        c = expr == F.col(f"{tag}_{k}")
        cond = c if cond is None else cond & c
    return fact.join(right, cond, "left").drop(*[f"{tag}_{k}" for _, k in on])
