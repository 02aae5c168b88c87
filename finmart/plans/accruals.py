"""Month-end estimates from the ledger: entries still to come, and costs that belong to no region.

Both reports first sum the ledger per month and account line. That small table is checkpointed, so
the ledger is read once however often the sums are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.functions import key_month, key_year
from finmart.operators import lookups
from finmart.plans import ledger, warehouse
from finmart.rules import COST_NATURES, REVENUE_NATURES
from finmart.schemas import MONEY_SUM
from finmart.session import ensure_checkpoint_dir
from finmart.sources.tables import Tables

#: Months after which no more late entries are expected.
LATEST = 3


def _money(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def late_posting_accrual(entries: DataFrame) -> DataFrame:
    """Per statement line and recent month, what was posted and what is still to be expected.

    ``entries`` has ``id_item``, ``valor``, the entry's own month and the period of its workbook, both
    counted in months (``month``, ``period``). How much a month's total grew in its first, second and
    third month after, over all earlier months, says how much the last three will still grow."""
    ensure_checkpoint_dir(entries.sparkSession)
    cells = entries.groupBy("id_item", "month", "period").agg(_money(F.col("valor")).alias("valor")).checkpoint()
    first, last = cells.agg(F.min("period"), F.max("period")).first()
    if first is None:
        first = last = 0
    month, lag = F.col("month"), F.col("period") - F.col("month")
    posted = lambda months, within: _money(F.when(months & (lag <= within), F.col("valor")))
    sums = []
    for k in range(1, LATEST + 1):
        seen = month.between(first, last - k)  # months that are at least k months old
        sums += [posted(seen, k).alias(f"after_{k}"), posted(seen, k - 1).alias(f"before_{k}")]
    recent = [age for age in range(LATEST) if last - age >= first]
    sums += [posted(month == last - age, age).alias(f"posted_{age}") for age in recent]

    def growth(age: int) -> Column:
        factor = F.lit(1.0)
        for k in range(age + 1, LATEST + 1):
            before = F.col(f"before_{k}").cast("double")
            factor = factor * F.when(before != 0, F.col(f"after_{k}").cast("double") / before).otherwise(1.0)
        return factor

    rows = [F.struct(F.make_date(F.lit((last - age) // 12), F.lit((last - age) % 12 + 1), F.lit(1)).alias("mes"),
                     F.col(f"posted_{age}").alias("postado"), growth(age).alias("fator")) for age in recent]
    return (cells.groupBy("id_item").agg(*sums).select("id_item", F.explode(F.array(*rows)).alias("r")).select("id_item", "r.*")
            .withColumn("provisao", F.col("postado").cast("double") * (F.col("fator") - 1)))


def spread_by_revenue(costs: DataFrame, revenue: DataFrame) -> DataFrame:
    """Spread each cost over the regions of its month in proportion to their revenue, to the cent.

    ``costs`` has ``ano``, ``mes``, ``id_item`` and ``valor``; ``revenue`` has ``ano``, ``mes``,
    ``id_regional`` and a positive ``receita``. Shares are cut to whole cents, and the cents left over
    go one each to the shares that lost most. Without revenue the cost keeps a null region."""
    cents = lambda c: F.abs(F.col(c) * 100).cast("decimal(18,0)")
    one_cost = Window.partitionBy("ano", "mes", "id_item")  # at most one row per region
    shares = (costs.join(revenue, ["ano", "mes"], "left")
              .withColumn("part", cents("valor") * cents("receita")).withColumn("whole", F.sum(cents("receita")).over(one_cost))
              .withColumn("lost", F.col("part") % F.col("whole"))
              .withColumn("share", ((F.col("part") - F.col("lost")) / F.col("whole")).cast("decimal(18,0)")))
    left_over = cents("valor") - F.sum("share").over(one_cost)
    rank = F.row_number().over(one_cost.orderBy(F.desc("lost"), "id_regional"))
    share = F.col("share") + F.when(rank <= left_over, 1).otherwise(0)
    exact = F.when(F.col("id_regional").isNull(), F.col("valor")).otherwise(F.signum("valor").cast("int") * share / 100)
    return shares.select("ano", "mes", "id_item", "id_regional", exact.cast(MONEY_SUM).alias("rateio"))


def regional_cost_allocation(t: Tables) -> DataFrame:
    """Costs per month, statement line and region: those booked there, and its share of the rest.

    The rest are refused ledger rows that lack nothing but a region."""
    ensure_checkpoint_dir(t.spark)
    rows = ledger.ledger_trace(t).where("NOT excluded AND (loadable OR missing = 'id_regcid')")
    bridge = lookups.Dimension("bridge_id", t.dim_regional_cidade.select("id_regcid", "id_regional"), ("id_regcid",))
    bridge, natures = lookups.validate([bridge, warehouse.member_names(t, "natureza", "id_natureza", "nome_natureza")])
    sums = (rows.groupBy(key_year(F.col("id_tempo")).alias("ano"), key_month(F.col("id_tempo")).alias("mes"), "id_item",
                         "id_natureza", "id_regcid").agg(_money(F.col("valor")).alias("valor")).checkpoint())
    sums = lookups.lookup(sums, bridge, [(F.col("id_regcid"), "id_regcid")], [F.col("id_regional")])
    sums = lookups.lookup(sums, natures, [(F.col("id_natureza"), "id_natureza")], [F.upper("nome_natureza").alias("natureza")])
    revenue = (sums.where(F.col("natureza").isin(*REVENUE_NATURES) & F.col("id_regcid").isNotNull())
               .groupBy("ano", "mes", "id_regional").agg(_money(F.col("valor")).alias("receita")).where("receita > 0"))
    costs = sums.where(F.col("natureza").isin(*COST_NATURES))
    direct = costs.where("id_regcid IS NOT NULL").groupBy("ano", "mes", "id_item", "id_regional").agg(_money(F.col("valor")).alias("direto"))
    rest = costs.where("id_regcid IS NULL").groupBy("ano", "mes", "id_item").agg(_money(F.col("valor")).alias("valor"))
    both = direct.unionByName(spread_by_revenue(rest, revenue), allowMissingColumns=True)
    return (both.groupBy("ano", "mes", "id_item", "id_regional").agg(_money(F.col("direto")).alias("direto"), _money(F.col("rateio")).alias("rateio"))
            .withColumn("total", (F.col("direto") + F.col("rateio")).cast(MONEY_SUM)))


def late_posting_accrual_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the latest months of the ledger still lack, per statement line."""
    rows = ledger.ledger_trace(Tables(spark, source_dir)).where("NOT excluded AND loadable")
    period = ledger.competencia(F.col("arquivo"))
    months = lambda year, month: (year * 12 + month - 1).cast("int")
    return late_posting_accrual(rows.select(
        "id_item", "valor", months(key_year(F.col("id_tempo")), key_month(F.col("id_tempo"))).alias("month"),
        months(F.floor(period / 100), period % 100).alias("period")))


def regional_cost_allocation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional costs that add up to the company's."""
    return regional_cost_allocation(Tables(spark, source_dir))
