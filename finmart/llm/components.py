"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.scratch import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked ``node`` with its ``component``, the smallest node it is connected to.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Each round first ties the larger neighbours of a node to its smallest one, then ties the
    smaller ones together, which at least halves long chains and keeps the number of links.
    Links are never broadcast, so the driver holds none of them.
    """
    order = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, seen = settle(order(links)), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = settle(order(small))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", F.col("b").alias("component")).distinct())
