"""Cross-cutting checks run before or around the loads.

* required columns of every source and dimension table (schema only, no job);
* CRM rows whose parent row is missing;
* dimension keys that repeat, before any lookup can multiply rows;
* null counts of the three prepared facts, the figures the load gates act on;
* the city-to-region bridge history: validation and versioned update;
* new chart-of-accounts members for the account dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.functions import city_key, dimension_key, parse_day
from finmart.operators import bridge as bridge_ops
from finmart.operators.quality import missing_columns, null_counts
from finmart.plans import customers, ledger, revenue
from finmart.rules import ACCOUNT_DIMENSIONS
from finmart.schemas import (CUSTOMER_FACT_COLUMNS, LEDGER_FACT_COLUMNS, REQUIRED_COLUMNS,
                             REVENUE_FACT_COLUMNS)
from finmart.sources.tables import Tables, read_schema_only


def required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """(tabela, coluna) for every required column a table lacks. Reads schemas only."""
    schemas = {}
    for table in REQUIRED_COLUMNS:
        try:
            schemas[table] = read_schema_only(spark, source_dir, table)
        except Exception as exc:  # a table that cannot be read lacks all its columns
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER" not in str(exc):
                raise
    rows = missing_columns(schemas, REQUIRED_COLUMNS)
    return spark.createDataFrame(rows, "tabela string, coluna string")


def crm_orphans(t: Tables) -> DataFrame:
    """Per parent relation: child rows (repeats included) and those with no parent."""

    def relation(name, child, child_keys, parent, parent_keys):
        parent_keys_df = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in
                                         enumerate(parent_keys)]).distinct() \
            .withColumn("__found", F.lit(True))
        cond = None
        for i, c in enumerate(child_keys):
            e = F.col(c) == F.col(f"__p{i}")
            cond = e if cond is None else cond & e
        j = child.select(*child_keys).join(parent_keys_df, cond, "left")
        return j.agg(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("__found").isNull()).alias("orphans"))

    parts = [
        relation("package_contract", t.pacotesdiarios, ["idcontrato"], t.contratos, ["id"]),
        relation("contract_customer", t.contratos, ["cidade", "codigodocliente"], t.clientes,
                 ["cidade", "codigocliente"]),
        relation("contract_city", t.contratos, ["cidade"], t.cidade, ["codigodacidade"]),
        relation("city_region", t.cidade, ["codigo_regional"], t.regional, ["codigo"]),
        relation("bill_customer", t.docreceber, ["codigodacidade", "cliente"], t.clientes,
                 ["cidade", "codigocliente"]),
        relation("bill_city", t.docreceber, ["codigodacidade"], t.cidade, ["codigodacidade"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(*cols):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def dimension_key_uniqueness(t: Tables) -> DataFrame:
    """(lookup, key, rows) for every lookup key held by more than one dimension row."""
    cities, regions = t.dim_cidades, t.dim_regionais
    bridge, accounts = t.dim_regional_cidade, t.dim_contabil
    keyed = [
        ("city_name", cities.select(city_key(F.col("nome_cidade")).alias("key"))),
        ("city_crm", cities.where(F.col("id_cidade_imanager").isNotNull())
         .select(_as_text("id_cidade_imanager").alias("key"))),
        ("region_crm", regions.where(F.col("id_regional_imanager").isNotNull())
         .select(_as_text("id_regional_imanager").alias("key"))),
        ("bridge_version", bridge.select(_as_text("id_cidade", "vigente_de").alias("key"))),
        ("bridge_current", bridge.where(F.col("vigente_ate").isNull())
         .select(_as_text("id_cidade").alias("key"))),
    ]
    for dim_name, _ in ACCOUNT_DIMENSIONS:
        keyed.append((dim_name, accounts.where(F.col("dimensao") == dim_name)
                      .select(dimension_key(F.col("nome")).alias("key"))))
    out = None
    for name, df in keyed:
        part = (df.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
                .select(F.lit(name).alias("lookup"), "key", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def fact_null_key_report(t: Tables) -> DataFrame:
    """Rows and nulls of every column of the three prepared facts, and whether the load
    refuses on them (keys always; measures too for the revenue fact)."""
    facts = [
        ("fato_dre", ledger.prepared_view(ledger.ledger_trace(t)), LEDGER_FACT_COLUMNS),
        ("fato_clientes", customers.customer_prepare_fact(t, None), CUSTOMER_FACT_COLUMNS),
        ("fato_receita_doc", revenue.revenue_prepare_fact(t, None), REVENUE_FACT_COLUMNS),
    ]
    out = None
    for name, df, cols in facts:
        part = null_counts(df, cols).withColumn("fact", F.lit(name))
        out = part if out is None else out.unionByName(part)
    is_key = F.col("coluna").startswith("id_") | (F.col("coluna") == "tipo_documento")
    measure = (F.col("fact") == "fato_receita_doc") & F.col("coluna").isin("qtd_docs",
                                                                            "valor_total")
    return out.select("fact", "coluna", "rows", "nulls",
                      ((F.col("nulls") > 0) & (is_key | measure)).alias("refused"))


def crm_regions_now(t: Tables) -> DataFrame:
    """(id_cidade, id_regional) of every warehouse city with a CRM id, as the CRM places it
    today; null when a link (CRM city, CRM region, warehouse region) is missing."""
    crm_city = t.cidade.select(F.col("id").alias("crm_id"), "codigo_regional")
    crm_region = t.regional.select(F.col("codigo").alias("reg_codigo"),
                                   F.col("id").alias("reg_id"))
    wh_region = t.dim_regionais.select("id_regional", F.col("id_regional_imanager"))
    return (t.dim_cidades.where(F.col("id_cidade_imanager").isNotNull())
            .select("id_cidade", "id_cidade_imanager")
            .join(crm_city, F.col("id_cidade_imanager") == F.col("crm_id"), "left")
            .join(crm_region, F.col("codigo_regional") == F.col("reg_codigo"), "left")
            .join(wh_region, F.col("reg_id") == F.col("id_regional_imanager"), "left")
            .select("id_cidade", "id_regional"))


def dimension_member_upsert(t: Tables) -> DataFrame:
    """dim_contabil plus the chart's members it lacks, keyed above each dimension's maximum.

    Existing rows are returned unchanged; new members are ranked in binary order of name
    within their dimension (a dimension-sized window)."""
    dim = t.dim_contabil
    chart = ledger.resolve_chart(t.plano_contas)
    candidates = chart.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimensao"), dimension_key(F.col(d)).alias("nome"))
        for d, _ in ACCOUNT_DIMENSIONS])).alias("c")).select("c.*").distinct()
    existing = dim.select("dimensao", dimension_key(F.col("nome")).alias("nome"))
    new = candidates.join(existing, ["dimensao", "nome"], "left_anti")
    max_ids = dim.groupBy("dimensao").agg(F.max("id_membro").alias("max_id"))
    w = Window.partitionBy("dimensao").orderBy(F.col("nome").cast("binary"))
    added = (new.join(max_ids, "dimensao", "left")
             .withColumn("id_membro", (F.coalesce(F.col("max_id"), F.lit(0))
                                       + F.row_number().over(w)).cast("long"))
             .select("dimensao", "id_membro", "nome"))
    return dim.select("dimensao", "id_membro", "nome").unionByName(added)


# ---- jobs ----

def required_columns_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return required_columns_check(spark, source_dir)


def crm_orphan_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crm_orphans(Tables(spark, source_dir))


def dimension_key_uniqueness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_key_uniqueness(Tables(spark, source_dir))


def fact_null_key_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_null_key_report(Tables(spark, source_dir))


def bridge_history_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return bridge_ops.history_check(t.dim_regional_cidade, t.dim_cidades)


def bridge_history_update_job(spark: SparkSession, source_dir: str,
                              day: str = "2025-01-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return bridge_ops.history_update(t.dim_regional_cidade, crm_regions_now(t), parse_day(day))


def dimension_member_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_member_upsert(Tables(spark, source_dir))
