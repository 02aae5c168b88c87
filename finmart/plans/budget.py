"""Budget sheets: the monthly budget fact and the outlook for the year.

A budget sheet states planned amounts per account and city, one column a month. Its entries go
through the ledger's own rules, so that the budget carries the same keys as the ledger fact.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.functions import key_month, key_year
from finmart.plans import ledger
from finmart.schemas import BUDGET_MONTHS, LEDGER_FACT_COLUMNS, LEDGER_FACT_KEYS, MONEY_SUM
from finmart.sources import sinks
from finmart.sources.tables import Tables

log = logging.getLogger("finmart.load")


def current_sheets(sheets: DataFrame) -> DataFrame:
    """Lines of the newest version of every sheet; an older version drops out whole."""
    newest = sheets.groupBy("ano", "unidade").agg(F.max("versao").alias("versao"))
    return sheets.join(newest, ["ano", "unidade", "versao"], "left_semi")


def budget_entries(sheets: DataFrame) -> DataFrame:
    """One ledger-shaped entry per planned amount, dated the first day of its month."""
    months = F.array(*[F.struct(F.lit(f"{i:02d}").alias("mes"), F.col(name).alias("valor"))
                       for i, name in enumerate(BUDGET_MONTHS, start=1)])
    planned = F.filter(months, lambda m: m["valor"].isNotNull())
    none = F.lit(None).cast("string")
    return (sheets.select("id", "ano", "unidade", "conta", "cidade", F.explode(planned).alias("m"))
            .select(F.col("unidade").alias("arquivo"), F.col("id").alias("linha"),
                    F.concat_ws("-", F.lpad(F.col("ano").cast("string"), 4, "0"), "m.mes",
                                F.lit("01")).alias("data"),
                    "conta", F.col("cidade").alias("cidade_apos_rateio"),
                    none.alias("documento"), none.alias("historico"),
                    F.col("m.valor").alias("total_re")))


def budget_trace(t: Tables, dims: ledger.LedgerDimensions) -> DataFrame:
    """The entries of all current sheets with the columns of every ledger stage."""
    return ledger.trace(budget_entries(current_sheets(t.orcamento)), dims)


def budget_fact(entries: DataFrame) -> DataFrame:
    """Planned amount and number of entries per combination of the ledger fact's keys."""
    return (entries.where(~F.col("excluded") & F.col("loadable")).groupBy(*LEDGER_FACT_KEYS)
            .agg(F.sum("valor").cast(MONEY_SUM).alias("valor"),
                 F.count(F.lit(1)).alias("entradas")))


def load_budget(spark: SparkSession, entries: DataFrame, fact_path: str | None = None,
                quarantine_path: str | None = None) -> DataFrame:
    """Replace ``fato_orcamento`` (partitioned by ``ano``) and its quarantine; returns the fact."""
    kept = entries.select(*LEDGER_FACT_COLUMNS, "excluded", "loadable", "missing").persist()
    refused = sinks.write_counted(
        ledger.quarantine_view(kept),
        quarantine_path or fs.table_path(spark, "fato_orcamento_quarentena"))
    fact = budget_fact(kept).persist()
    loaded = sinks.write_counted(fact.withColumn("ano", key_year(F.col("id_tempo"))),
                                 fact_path or fs.table_path(spark, "fato_orcamento"),
                                 partition_by=["ano"])
    kept.unpersist()
    log.info("fato_orcamento: %d rows loaded; %d entries quarantined", loaded, refused)
    return fact


def budget_outlook(actual: DataFrame, budget: DataFrame) -> DataFrame:
    """At every month's close, the year so far against the budget, and a projection of the year.

    The closes run from the first to the last month of ``actual`` without gaps. The projection
    is what was realised plus the budget of the months still to come."""
    month = [key_year(F.col("id_tempo")).alias("ano"), key_month(F.col("id_tempo")).alias("mes"),
             "id_item"]
    zero = F.lit(0).cast(MONEY_SUM)
    sides = (actual.groupBy(*month).agg(F.sum("valor").alias("realizado"))
             .withColumn("fechado", F.col("ano") * 12 + F.col("mes"))
             .unionByName(budget.groupBy(*month).agg(F.sum("valor").alias("orcado")),
                          allowMissingColumns=True))

    def of_month(column: str, m: int):
        return F.coalesce(F.sum(F.when(F.col("mes") == m, F.col(column))), zero).cast(MONEY_SUM)

    years = sides.groupBy("ano", "id_item").agg(
        F.min("fechado").alias("de"), F.max("fechado").alias("ate"),
        F.array(*[F.struct(F.lit(m).alias("mes"), of_month("realizado", m).alias("realizado"),
                           of_month("orcado", m).alias("orcado"))
                  for m in range(1, 13)]).alias("meses"))
    # one row per statement line and year
    everything = Window.partitionBy(F.lit(1))
    rows = (years.withColumn("de", F.min("de").over(everything))
            .withColumn("ate", F.max("ate").over(everything))
            .select("ano", "id_item", "de", "ate", F.explode("meses").alias("m"))
            .select("ano", "id_item", "de", "ate", "m.*"))
    year = Window.partitionBy("ano", "id_item")
    so_far = year.orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("ano", "mes", "id_item", "de", "ate",
                       F.sum("realizado").over(so_far).cast(MONEY_SUM).alias("realizado"),
                       F.sum("orcado").over(so_far).cast(MONEY_SUM).alias("orcado"),
                       F.sum("orcado").over(year).cast(MONEY_SUM).alias("orcado_ano"))
    gap = (F.col("realizado") - F.col("orcado")).cast(MONEY_SUM)
    return (rows.where((F.col("ano") * 12 + F.col("mes")).between(F.col("de"), F.col("ate")))
            .select("ano", "mes", "id_item", "realizado", "orcado", gap.alias("desvio"),
                    F.when(F.col("orcado") != 0, gap.cast("double")
                           / F.abs("orcado").cast("double")).alias("pct"), "orcado_ano",
                    (F.col("orcado_ano") + gap).cast(MONEY_SUM).alias("projecao")))


# ---- jobs: (spark, source_dir) entry points ----

def budget_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the newest budget sheets into fato_orcamento; returns the loaded rows."""
    t = Tables(spark, source_dir)
    return load_budget(spark, budget_trace(t, ledger.ledger_dimensions(t)))


def budget_outlook_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year so far against the budget at every month's close, with a projection."""
    t = Tables(spark, source_dir)
    dims = ledger.ledger_dimensions(t)
    return budget_outlook(ledger.fact_view(ledger.ledger_trace(t, dims=dims)),
                          budget_fact(budget_trace(t, dims)))
