"""City-to-region bridge history (a type-2 slowly changing dimension).

Versions of a city are ``[vigente_de, vigente_ate)`` intervals, a null end meaning open. The
checks and the update work on the bridge alone, a dimension whose size is bounded by cities
times region changes; the ledger's as-of lookup lives in ``finmart.plans.ledger``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FAR = _dt.date(9999, 12, 31)


def _end(col: str = "vigente_ate"):
    return F.coalesce(F.col(col), F.lit(_FAR))


def overlapping_versions(bridge: DataFrame) -> DataFrame:
    """Pairs of versions of one city whose intervals intersect: (id_cidade, id_regcid,
    other_id) with id_regcid < other_id. Joined on the city, so only versions of the same
    city are compared."""
    bridge = bridge.where(_end() > F.col("vigente_de"))  # an empty interval meets nothing
    a = bridge.select("id_cidade", "id_regcid", "vigente_de", _end().alias("fim"))
    b = bridge.select(F.col("id_cidade").alias("b_cidade"), F.col("id_regcid").alias("other_id"),
                      F.col("vigente_de").alias("b_de"), _end().alias("b_fim"))
    cond = ((F.col("id_cidade") == F.col("b_cidade")) & (F.col("id_regcid") < F.col("other_id"))
            & (F.col("vigente_de") < F.col("b_fim")) & (F.col("b_de") < F.col("fim")))
    return a.join(b, cond, "inner").select("id_cidade", "id_regcid", "other_id")


def overlap_count(bridge: DataFrame) -> DataFrame:
    """One row (lookup='bridge_overlap', rows, repeated): versions that start before an
    earlier version of the same city has ended. Sorting each city's versions by start and
    keeping the running maximum end finds every overlap without pairing versions."""
    w = (Window.partitionBy("id_cidade").orderBy("vigente_de", "id_regcid")
         .rowsBetween(Window.unboundedPreceding, -1))
    held = _end() > F.col("vigente_de")  # an empty interval meets nothing
    flagged = bridge.where(held).select((F.col("vigente_de") < F.max(_end()).over(w)).alias("over"))
    return flagged.agg(F.lit("bridge_overlap").alias("lookup"),
                       F.count(F.lit(1)).cast("long").alias("rows"),
                       F.count_if(F.coalesce(F.col("over"), F.lit(False))).alias("repeated"))


def history_check(bridge: DataFrame, cities: DataFrame) -> DataFrame:
    """Findings (problem, id_cidade, id_regcid, other_id); empty means the history is valid."""
    long = F.lit(None).cast("long")
    overlap = overlapping_versions(bridge).select(
        F.lit("overlap").alias("problem"), "id_cidade", "id_regcid", "other_id")
    w = Window.partitionBy("id_cidade").orderBy("vigente_de", "id_regcid")
    nxt = bridge.withColumn("next_de", F.lead("vigente_de").over(w))
    gap = (nxt.where(F.col("vigente_ate").isNotNull() & F.col("next_de").isNotNull()
                     & (F.col("next_de") > F.col("vigente_ate")))
           .select(F.lit("gap").alias("problem"), "id_cidade", "id_regcid",
                   long.alias("other_id")))
    inverted = (bridge.where(F.col("vigente_ate") <= F.col("vigente_de"))
                .select(F.lit("inverted").alias("problem"), "id_cidade", "id_regcid",
                        long.alias("other_id")))
    several = (bridge.where(F.col("vigente_ate").isNull()).groupBy("id_cidade")
               .agg(F.count(F.lit(1)).alias("n"), F.min("id_regcid").alias("id_regcid"))
               .where("n > 1")
               .select(F.lit("several_current").alias("problem"), "id_cidade", "id_regcid",
                       long.alias("other_id")))
    flag = (bridge.where(~F.col("flag_atual").eqNullSafe(F.col("vigente_ate").isNull()))
            .select(F.lit("flag").alias("problem"), "id_cidade", "id_regcid",
                    long.alias("other_id")))
    no_version = (cities.select("id_cidade").join(bridge.select("id_cidade"), "id_cidade",
                                                  "left_anti")
                  .select(F.lit("no_version").alias("problem"), "id_cidade",
                          long.alias("id_regcid"), long.alias("other_id")))
    return (overlap.unionByName(gap).unionByName(inverted).unionByName(several)
            .unionByName(flag).unionByName(no_version))


def history_update(bridge: DataFrame, regions_now: DataFrame, day: _dt.date) -> DataFrame:
    """Close current versions whose region changed and open new ones from ``day``.

    ``regions_now`` holds (id_cidade, id_regional) as the CRM says today, null when unknown.
    A city changes when its region is known and differs from its current version, or when it
    has no current version. New ids continue from the bridge's maximum id_regcid in city
    order; the set of changed cities is bounded by the city dimension, so ranking it needs
    no partitioning."""
    current = (bridge.where(F.col("vigente_ate").isNull())
               .groupBy("id_cidade").agg(F.collect_set("id_regional").alias("atuais")))
    known = regions_now.where(F.col("id_regional").isNotNull())
    changes = (known.join(current, "id_cidade", "left")
               .where(F.col("atuais").isNull()
                      | ~F.array_contains(F.col("atuais"), F.col("id_regional"))
                      | (F.size("atuais") > 1))
               .select("id_cidade", F.col("id_regional").alias("novo_regional")))
    mx = bridge.agg(F.coalesce(F.max("id_regcid"), F.lit(0))).first()[0]
    rank = F.row_number().over(Window.orderBy("id_cidade"))
    new_rows = changes.select(
        (F.lit(mx) + rank).cast("long").alias("id_regcid"), "id_cidade",
        F.col("novo_regional").alias("id_regional"),
        F.lit(int(day.strftime("%Y%m%d"))).cast("int").alias("id_tempo"),
        F.lit(day).alias("vigente_de"), F.lit(None).cast("date").alias("vigente_ate"),
        F.lit(True).alias("flag_atual"))
    changed = changes.select("id_cidade").withColumn("__changed", F.lit(True))
    updated = (bridge.join(changed, "id_cidade", "left")
               .withColumn("__closing", F.col("__changed").isNotNull()
                           & F.col("vigente_ate").isNull())
               .withColumn("vigente_ate", F.when(F.col("__closing"), F.lit(day)).otherwise(
                   F.col("vigente_ate")))
               .withColumn("flag_atual", F.when(F.col("__closing"), F.lit(False)).otherwise(
                   F.col("flag_atual")))
               .select("id_regcid", "id_cidade", "id_regional", "id_tempo", "vigente_de",
                       "vigente_ate", "flag_atual"))
    return updated.unionByName(new_rows)
