"""Warehouse maintenance and delivery: calendar, reporting views, partitioned loads,
incremental reloads.

Reporting views are written as tables (overwritten on refresh): a view is a plain
aggregation over the fact joined to small, validated dimensions.
"""

from __future__ import annotations

import logging


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart import session as fs
from finmart.functions import key_month, key_year
from finmart.operators import lookups
from finmart.plans import ledger
from finmart.rules import COST_NATURES, REVENUE_NATURES
from finmart.schemas import LEDGER_FACT_COLUMNS, MONEY_SUM
from finmart.sources import sinks
from finmart.sources.tables import Tables

log = logging.getLogger("finmart.load")


def member_names(t: Tables, dimension: str, id_col: str, name_col: str) -> lookups.Dimension:
    """Names of one account dimension's members by their id."""
    frame = (t.dim_contabil.where(F.col("dimensao") == dimension)
             .select(F.col("id_membro").alias(id_col), F.col("nome").alias(name_col)))
    return lookups.Dimension(f"{dimension}_names", frame, (id_col,))


def income_statement(fact: DataFrame, t: Tables) -> DataFrame:
    """Monthly statement: line totals, nature subtotals and the month's result."""
    nat, item = lookups.validate([member_names(t, "natureza", "id_natureza", "natureza"),
                                  member_names(t, "item", "id_item", "item")])
    f = lookups.lookup(fact, nat, [(F.col("id_natureza"), "id_natureza")], [F.col("natureza")])
    f = lookups.lookup(f, item, [(F.col("id_item"), "id_item")], [F.col("item")])
    f = f.select(key_year(F.col("id_tempo")).alias("ano"),
                 key_month(F.col("id_tempo")).alias("mes"), "natureza", "item", "valor")
    g = f.groupingSets([["ano", "mes", "natureza", "item"], ["ano", "mes", "natureza"],
                        ["ano", "mes"]], "ano", "mes", "natureza", "item") \
        .agg(F.coalesce(F.sum("valor"), F.lit(0)).cast(MONEY_SUM).alias("valor"),
             F.grouping_id().alias("gid"))
    nivel = (F.when(F.col("gid") == 0, "item").when(F.col("gid") == 1, "natureza")
             .otherwise("total"))
    return g.select("ano", "mes", nivel.alias("nivel"), "natureza", "item", "valor")


def region_revenue_cost(fact: DataFrame, t: Tables) -> DataFrame:
    """Monthly revenue, cost and result per sales region (costs carry negative signs)."""
    bridge = lookups.Dimension("bridge_id", t.dim_regional_cidade.select("id_regcid",
                                                                         "id_regional"),
                               ("id_regcid",))
    nat = member_names(t, "natureza", "id_natureza", "natureza")
    bridge, nat = lookups.validate([bridge, nat])
    f = lookups.lookup(fact, bridge, [(F.col("id_regcid"), "id_regcid")], [F.col("id_regional")])
    f = lookups.lookup(f, nat, [(F.col("id_natureza"), "id_natureza")], [F.col("natureza")])
    nature = F.upper(F.col("natureza"))
    rec = F.coalesce(F.sum(F.when(nature.isin(*REVENUE_NATURES), F.col("valor"))),
                     F.lit(0)).cast(MONEY_SUM)
    cus = F.coalesce(F.sum(F.when(nature.isin(*COST_NATURES), F.col("valor"))),
                     F.lit(0)).cast(MONEY_SUM)
    g = (f.groupBy(key_year(F.col("id_tempo")).alias("ano"),
                   key_month(F.col("id_tempo")).alias("mes"), "id_regional")
         .agg(rec.alias("receita"), cus.alias("custo")))
    return g.withColumn("resultado", (F.col("receita") + F.col("custo")).cast(MONEY_SUM))


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite a published view table; returns the view's rows (from the plan, so a
    later refresh of the table cannot pull files from under the caller)."""
    cached = df.persist()
    sinks.write_counted(cached, fs.table_path(spark, name))
    return cached


def year_partitioned_append(spark: SparkSession, fact: DataFrame, target: str) -> int:
    """Append a fact into a table partitioned by the year of ``id_tempo``.

    Refuses, writing nothing, when the target exists with another layout. Year partitions
    are created on demand; other years are not touched."""
    sinks.require_layout(spark, target, ["ano"])
    return sinks.write_counted(
        fact.withColumn("ano", F.floor(F.col("id_tempo") / 10000).cast("int")), target,
        mode="append", partition_by=["ano"])


def replace_periods(spark: SparkSession, batch: DataFrame, target: str,
                    period_cols: list[str]) -> int:
    """Replace exactly the periods present in ``batch``; a rerun leaves the table unchanged."""
    layout = sinks.partition_layout(spark, target)
    if layout is not None and layout != list(period_cols):
        from finmart.errors import GateError
        raise GateError(f"target {target} is partitioned by {layout}, expected {period_cols}")
    return sinks.write_counted(batch, target, "overwrite", period_cols, dynamic=True)


# ---- jobs ----

def _fact(t: Tables, dims=None) -> DataFrame:
    return ledger.fact_view(ledger.ledger_trace(t, dims=dims))


def income_statement_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return publish(spark, income_statement(_fact(t), t), "income_statement_view")


def region_revenue_cost_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return publish(spark, region_revenue_cost(_fact(t), t), "region_revenue_cost_view")


def year_partitioned_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the ledger fact to a new, empty year-partitioned target and read it back."""
    t = Tables(spark, source_dir)
    fact = _fact(t)
    target = fs.fresh_path(spark, "fato_dre_por_ano")
    written = year_partitioned_append(spark, fact, target)
    log.info("%s: %d rows appended", target, written)
    schema = T.StructType(list(fact.schema.fields) + [T.StructField("ano", T.IntegerType())])
    return sinks.read_back(spark, target, schema)


def ledger_incremental_reload_job(spark: SparkSession, source_dir: str,
                                  target_until: int = 202506, batch_from: int = 202504,
                                  batch_to: int = 202512) -> DataFrame:
    """Build a fact of the periods up to ``target_until``, then reload the periods
    ``batch_from``..``batch_to`` from their workbooks; returns the final table."""
    t = Tables(spark, source_dir)
    dims = ledger.ledger_dimensions(t)
    tr = ledger.ledger_trace(t, dims=dims)
    tagged = (tr.where(~F.col("excluded") & F.col("loadable"))
              .select(ledger.competencia(F.col("arquivo")).alias("competencia"),
                      *LEDGER_FACT_COLUMNS))
    target = fs.fresh_path(spark, "fato_dre_competencia")
    sinks.write_counted(tagged.where(F.col("competencia") <= target_until), target,
                        partition_by=["competencia"])
    batch = tagged.where((F.col("competencia") >= batch_from) & (F.col("competencia") <= batch_to))
    replace_periods(spark, batch, target, ["competencia"])
    return sinks.read_back(spark, target, tagged.schema).select("competencia",
                                                                 *LEDGER_FACT_COLUMNS)
