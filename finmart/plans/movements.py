"""What moved recurring and billed revenue, and what of it is at risk.

All three reports compare two days or months of the same thing (a contract, a package, a segment)
and then add the differences up per region, so only small sums leave the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.plans.customers import clean_packages
from finmart.plans.revenue import loadable_revenue
from finmart.rules import ACTIVE_STATUS_COLUMNS, STATUS_COLUMNS
from finmart.schemas import MONEY_SUM
from finmart.sources.tables import Tables

ACTIVE_LABELS = [label for label, column in STATUS_COLUMNS if column in ACTIVE_STATUS_COLUMNS]
ARREARS_LABELS = [label for label in ACTIVE_LABELS if "Inadimplente" in label]
#: Days after which a package in arrears is looked at again.
LOSS_DAYS = 30
REGION = ("id_regional_imanager", "regional")


def _sum(value: Column) -> Column:
    """A money sum that is 0 where there is nothing to add up."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def recurring_revenue_bridge(t: Tables) -> DataFrame:
    """Per month-end closing and region, how package revenue got from the last closing to this one.

    A closing day is a month's last snapshot day. Contracts present on both days count as risen or
    fallen by the difference, the others as new or lost with their whole value."""
    by_day = Window.orderBy("fechamento")  # one row per month
    closings = (t.pacotesdiarios.groupBy(F.trunc("dataposicao", "month").alias("mes"))
                .agg(F.max("dataposicao").alias("fechamento"))
                .select("fechamento", F.lag("fechamento").over(by_day).alias("anterior"), F.lead("fechamento").over(by_day).alias("seguinte")))
    active = clean_packages(t).where(F.col("descricaosituacaocontrato").isin(ACTIVE_LABELS))
    values = (active.join(F.broadcast(closings), F.col("dataposicao") == F.col("fechamento"))
              .groupBy("fechamento", "anterior", "seguinte", *REGION, "idcontrato").agg(_sum(F.col("valorpacotedesconto")).alias("valor")))
    # each closing is the end of one step and the start of the next
    sides = F.array(F.struct(F.when(F.col("anterior").isNotNull(), F.col("fechamento")).alias("fechamento"), F.lit(False).alias("before")),
                    F.struct(F.col("seguinte").alias("fechamento"), F.lit(True).alias("before")))
    steps = (values.select(F.explode(sides).alias("side"), *REGION, "idcontrato", "valor")
             .select("side.*", *REGION, "idcontrato", "valor").where("fechamento IS NOT NULL"))
    before, after = F.sum(F.when(F.col("before"), F.col("valor"))), F.sum(F.when(~F.col("before"), F.col("valor")))
    contracts = steps.groupBy("fechamento", *REGION, "idcontrato").agg(before.alias("a"), after.alias("b"))
    a, b = F.col("a"), F.col("b")
    out = contracts.groupBy("fechamento", *REGION).agg(
        _sum(a).alias("inicial"), _sum(F.when(a.isNull(), b)).alias("novo"), _sum(F.when(b > a, b - a)).alias("expansao"),
        _sum(F.when(b < a, a - b)).alias("retracao"), _sum(F.when(b.isNull(), a)).alias("perdido"), _sum(b).alias("final"))
    stayed = (F.col("inicial") + F.col("expansao") - F.col("retracao") - F.col("perdido")).cast("double")
    return out.withColumn("retencao", F.when(F.col("inicial") != 0, stayed / F.col("inicial").cast("double")))


def delinquency_provision(t: Tables) -> DataFrame:
    """Per region and status in arrears, the value on the last snapshot day and the part to provide for.

    The loss rate of a status is the share of its value that was cancelled 30 days later, over all
    pairs of snapshot days that far apart."""
    value = F.coalesce("valorpacotedesconto", F.lit(0))
    packages = clean_packages(t).select("dataposicao", "idpacote", *REGION, "descricaosituacaocontrato", value.alias("valor"))
    arrears = packages.where(F.col("descricaosituacaocontrato").isin(ARREARS_LABELS))
    later = packages.select(F.date_sub("dataposicao", LOSS_DAYS).alias("dataposicao"), "idpacote",
                            (F.col("descricaosituacaocontrato") == "Cancelado").alias("lost"))
    rates = (arrears.join(later, ["dataposicao", "idpacote"]).groupBy("descricaosituacaocontrato")
             .agg(_sum(F.when(F.col("lost"), F.col("valor"))).cast("double").alias("lost"), _sum(F.col("valor")).cast("double").alias("all"))
             .select("descricaosituacaocontrato", F.when(F.col("all") != 0, F.col("lost") / F.col("all")).alias("taxa")))
    last = t.pacotesdiarios.agg(F.max("dataposicao")).first()[0]
    exposed = (arrears.where(F.col("dataposicao") == F.lit(last)).groupBy(*REGION, "descricaosituacaocontrato")
               .agg(F.count("*").alias("pacotes"), _sum(F.col("valor")).alias("exposicao")))
    return exposed.join(rates, "descricaosituacaocontrato", "left").select(
        *REGION, "descricaosituacaocontrato", "pacotes", "exposicao", "taxa",
        (F.col("exposicao").cast("double") * F.col("taxa")).alias("provisao"))


def revenue_change_drivers(loaded: DataFrame) -> DataFrame:
    """Per month and region, the change of billed revenue against a year earlier and what drove it.

    ``loaded`` has rows of the revenue fact. A segment is a city and taxpayer type: billed in both
    months it changes by volume and by average bill, else it was gained or lost."""
    segment = ["id_tempo", "id_regional", "id_cidade", "tipo_documento"]
    now = loaded.groupBy(*segment).agg(F.sum("valor_total").alias("v1"), F.sum("qtd_docs").alias("q1"))
    year_ago = loaded.withColumn("id_tempo", F.col("id_tempo") + 10000).groupBy(*segment).agg(
        F.sum("valor_total").alias("v0"), F.sum("qtd_docs").alias("q0"))
    months = loaded.select("id_tempo").distinct()  # one row per month
    months = months.join(months.select((F.col("id_tempo") + 10000).alias("id_tempo")), "id_tempo")
    both = now.join(year_ago, segment, "full").join(F.broadcast(months), "id_tempo")
    v1, q1, v0, q0 = (F.col(c).cast("double") for c in ("v1", "q1", "v0", "q0"))
    effect = lambda value: F.round(F.coalesce(F.sum(value), F.lit(0.0)), 6)
    return both.groupBy("id_tempo", "id_regional").agg(
        _sum(F.col("v1")).alias("faturado"), _sum(F.col("v0")).alias("faturado_anterior"),
        effect((q1 - q0) * v0 / q0).alias("efeito_volume"), effect(v1 - q1 * v0 / q0).alias("efeito_preco"),
        _sum(F.when(F.col("q0").isNull(), F.col("v1"))).alias("entradas"),
        _sum(F.when(F.col("q1").isNull(), F.col("v0"))).alias("saidas"))


def recurring_revenue_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recurring_revenue_bridge(Tables(spark, source_dir))


def delinquency_provision_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delinquency_provision(Tables(spark, source_dir))


def revenue_change_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_change_drivers(loadable_revenue(Tables(spark, source_dir)))
