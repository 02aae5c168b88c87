"""Customer base: daily CRM package snapshots -> ``fato_clientes``.

For a snapshot day, packages are left-joined to contract, city, region and customer (city code
plus customer code), house accounts and test cities are dropped, and contract value is summed
per contract, then contracts are counted per region, city, status and taxpayer type (the
extract). Staging pivots the seven statuses into columns, drops pseudo regions and cities and
adds totals; the prepared fact maps CRM ids to warehouse keys; the load checks the taxpayer
domain and quarantines rows with a missing key.

Every grouping carries the snapshot day, so days are independent and a backfill is the same
plan run over all days at once. Measures are day snapshots and are never summed across days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.errors import GateError
from finmart.functions import (calendar_key, clean_text, contains_any_ci, key_year,
                               normalise_tax_type, parse_day, tax_id_digits, tax_id_type)
from finmart.operators import lookups
from finmart.operators.quality import outside_domain
from finmart.plans.common import (LoadResult, city_crm_dimension, load_with_quarantine,
                                  region_crm_dimension)
from finmart.plans.revenue import unmatched_top_keys
from finmart.rules import ACTIVE_STATUS_COLUMNS, STATUS_COLUMNS, TAX_TYPES, CustomerRules
from finmart.schemas import CUSTOMER_FACT_COLUMNS, CUSTOMER_FACT_KEYS, MONEY_SUM
from finmart.sources import sinks
from finmart.sources.tables import Tables

DEFAULT_RULES = CustomerRules()
EXTRACT_KEYS = ("data_posicao", "id_regional_imanager", "regional", "id_cidade_imanager",
                "cidade", "descricaosituacaocontrato", "tipo_documento")
CLEAN_KEYS = ("data", "id_regional_imanager", "regional", "id_cidade_imanager", "cidade",
              "tipo_documento")
STATUS_FIELDS = tuple(c for _, c in STATUS_COLUMNS)


def flagged_packages(t: Tables, day: _dt.date | None,
                     rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Packages of ``day`` (every day when None), repeats included, left-joined to contract,
    city, region and customer; ``excluded`` marks house accounts and test cities."""
    packages = t.pacotesdiarios.select("dataposicao", "idcontrato", "idpacote",
                                       "descricaosituacaocontrato", "valorpacotedesconto")
    if day is not None:
        packages = packages.where(F.col("dataposicao") == F.lit(day))
    contracts = t.contratos.select(F.col("id").alias("id_contrato"),
                                   F.col("cidade").alias("ctr_cidade"), "codigodocliente")
    cities = t.cidade.select(F.col("codigodacidade").alias("cid_codigo"),
                             F.col("id").alias("id_cidade_imanager"),
                             F.col("nomedacidade").alias("cidade"), "codigo_regional")
    regions = t.regional.select(F.col("codigo").alias("reg_codigo"),
                                F.col("id").alias("id_regional_imanager"),
                                F.col("descricao").alias("regional"))
    customers = t.clientes.select(F.col("cidade").alias("cli_cidade"),
                                  F.col("codigocliente").alias("cli_codigo"), "nome", "cpf_cnpj")
    # Contracts first get all that hangs on them, so the far larger package table is dealt out
    # once, by contract, and packages without one do not meet under a null customer key. The hint
    # keeps Spark from broadcasting them: snapshots repeat daily, so their files are tiny for
    # their number of rows.
    known = (contracts
             .join(cities, F.col("ctr_cidade") == F.col("cid_codigo"), "left")
             .join(regions, F.col("reg_codigo") == F.col("codigo_regional"), "left")
             .join(customers, (F.col("cli_cidade") == F.col("ctr_cidade"))
                   & (F.col("cli_codigo") == F.col("codigodocliente")), "left"))
    j = packages.join(known.hint("merge"), F.col("idcontrato") == F.col("id_contrato"), "left")
    excluded = (contains_any_ci(F.col("nome"), rules.excluded_name_patterns)
                | contains_any_ci(F.col("cidade"), rules.excluded_city_patterns))
    return (j.withColumn("excluded", excluded)
            .withColumn("tipo_documento", tax_id_type(F.col("cpf_cnpj"))))


def enriched_packages(t: Tables, day: _dt.date | None,
                      rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Packages of ``day`` (every day when None), repeats included, with their contract, city,
    region and customer; without house accounts and test cities."""
    return flagged_packages(t, day, rules).where("NOT excluded").drop("excluded")


def clean_packages(t: Tables, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Packages of every day that count in the customer base, repeated rows once."""
    once = t.replacing("pacotesdiarios", t.pacotesdiarios.distinct())
    known = enriched_packages(once, None, rules).dropna(subset=[
        "dataposicao", "descricaosituacaocontrato", *CLEAN_KEYS[1:]])
    return exclude_pseudo(known, rules)


def contract_value_sum(t: Tables, day: _dt.date | None = None,
                       rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Package value per day, region, city, contract, taxpayer type and status."""
    return (enriched_packages(t, day, rules)
            .groupBy("dataposicao", "id_regional_imanager", "regional", "id_cidade_imanager",
                     "cidade", "id_contrato", "tipo_documento", "descricaosituacaocontrato")
            .agg(F.sum("valorpacotedesconto").cast(MONEY_SUM).alias("valor")))


def customer_extract(t: Tables, day: _dt.date | None,
                     rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Distinct contracts and package value per day, region, city, status and taxpayer type.

    Counting distinct contract ids directly gives the two-level result (value per contract,
    then contracts per group) in one aggregation; packages without a contract add value but
    no count, and a contract with two statuses counts under both."""
    return (enriched_packages(t, day, rules)
            .groupBy(F.col("dataposicao").alias("data_posicao"), "id_regional_imanager",
                     "regional", "id_cidade_imanager", "cidade", "descricaosituacaocontrato",
                     "tipo_documento")
            .agg(F.count_distinct("id_contrato").alias("contratos"),
                 F.sum("valorpacotedesconto").cast(MONEY_SUM).alias("valor")))


def status_pivot(extract: DataFrame, rules: CustomerRules = DEFAULT_RULES,
                 deduplicate: bool | None = None) -> dict[str, DataFrame]:
    """Stage by stage: deduplicated, keys_complete and pivoted frames of an extract.

    The pivot is one aggregation of conditional sums over the declared labels, so an empty
    day keeps every status column; unknown labels keep their group with zeros."""
    dedup = rules.deduplicate if deduplicate is None else deduplicate
    deduped = extract.dropDuplicates() if dedup else extract
    renamed = deduped.withColumnRenamed("data_posicao", "data")
    complete = renamed.dropna(subset=list(CLEAN_KEYS) + ["descricaosituacaocontrato"])
    sums = [F.coalesce(F.sum(F.when(F.col("descricaosituacaocontrato") == F.lit(label),
                                    F.col("contratos")).otherwise(F.lit(0))),
                       F.lit(0)).cast("long").alias(col)
            for label, col in rules.status_columns]
    pivoted = complete.groupBy(*CLEAN_KEYS).agg(*sums)
    return {"deduplicated": deduped, "keys_complete": complete, "pivoted": pivoted}


def with_totals(df: DataFrame) -> DataFrame:
    """total_clientes_ativos (connected and in-arrears statuses) and qtde_contratos (all)."""
    active = (F.col("conectado_ativo") + F.col("conectado_inadimplente_parcial")
              + F.col("conectado_inadimplente_total") + F.col("inadimplente"))
    total = F.lit(0)
    for c in STATUS_FIELDS:
        total = total + F.col(c)
    return (df.withColumn("qtde_contratos", total.cast("long"))
            .withColumn("total_clientes_ativos", active.cast("long")))


def is_pseudo(rules: CustomerRules = DEFAULT_RULES) -> Column:
    """Whether region or city is a pseudo entry, by exact raw text (null never is)."""
    return (F.coalesce(F.col("regional").isin(*rules.excluded_regions), F.lit(False))
            | F.coalesce(F.col("cidade").isin(*rules.excluded_cities), F.lit(False)))


def exclude_pseudo(df: DataFrame, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Drop pseudo regions and cities."""
    return df.where(~is_pseudo(rules))


def customer_clean(t: Tables, day, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Staging rows: status columns, pseudo entries dropped, totals added."""
    stages = status_pivot(customer_extract(t, day, rules), rules)
    out = with_totals(exclude_pseudo(stages["pivoted"], rules))
    return out.select(*CLEAN_KEYS, *STATUS_FIELDS, "qtde_contratos", "total_clientes_ativos")


def customer_prepared(t: Tables, day, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned rows mapped to warehouse keys, with the staging columns kept.

    Refuses when dim_regionais or dim_cidades repeats a CRM id."""
    region_dim, city_dim = lookups.validate([region_crm_dimension(t), city_crm_dimension(t)])
    c = customer_clean(t, day, rules)
    c = lookups.lookup(c, region_dim, [(F.col("id_regional_imanager"), "id_regional_imanager")],
                       [F.col("id_regional")])
    c = lookups.lookup(c, city_dim, [(F.col("id_cidade_imanager"), "id_cidade_imanager")],
                       [F.col("id_cidade")])
    return (c.withColumn("id_tempo", calendar_key(F.col("data"), rules.calendar))
            .withColumn("tipo_documento", normalise_tax_type(F.col("tipo_documento"))))


def customer_prepare_fact(t: Tables, day, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    return customer_prepared(t, day, rules).select(*CUSTOMER_FACT_COLUMNS)


def tax_type_findings(prepared: DataFrame) -> DataFrame:
    """Taxpayer types outside CPF/CNPJ (null included) with prepared row counts."""
    return outside_domain(prepared, normalise_tax_type(F.col("tipo_documento")), TAX_TYPES)


def checked_customers(t: Tables, day, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """The prepared fact with its snapshot day ``data``, cached, once every check has passed.

    Refuses when a taxpayer type outside CPF/CNPJ remains."""
    prepared = customer_prepared(t, day, rules).select(*CUSTOMER_FACT_COLUMNS, "data").persist()
    bad = tax_type_findings(prepared).limit(20).collect()
    if bad:
        prepared.unpersist()
        raise GateError(f"taxpayer types outside {TAX_TYPES}: {[tuple(r) for r in bad]}", bad)
    return prepared


def write_customers(spark: SparkSession, prepared: DataFrame, periods: list[_dt.date] | None,
                    fact_path: str | None = None, quarantine_path: str | None = None) -> LoadResult:
    """Load checked rows; those with a null key go to ``fato_clientes_quarentena``."""
    return load_with_quarantine(spark, prepared, list(CUSTOMER_FACT_COLUMNS),
                                list(CUSTOMER_FACT_KEYS[:3]), "fato_clientes",
                                "fato_clientes_quarentena", "data", periods, fact_path,
                                quarantine_path)


def load_customers(spark: SparkSession, t: Tables, day, rules: CustomerRules = DEFAULT_RULES,
                   fact_path: str | None = None, quarantine_path: str | None = None,
                   periods: list[_dt.date] | None = None) -> LoadResult:
    """Load the snapshot days of the batch (one day, or all when ``day`` is None).

    Refuses, writing nothing, when a check fails. Exactly the batch's days are replaced, also
    those left without rows; ``periods`` names them where ``t`` holds only some days."""
    if periods is None and day is not None:
        periods = [day]
    prepared = checked_customers(t, day, rules)
    result = write_customers(spark, prepared, periods, fact_path, quarantine_path)
    prepared.unpersist()
    return result


def latest_day(t: Tables) -> _dt.date | None:
    """The newest snapshot day (a metadata-sized aggregate)."""
    return t.pacotesdiarios.agg(F.max("dataposicao")).first()[0]


def stage_row_audit(t: Tables, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Rows per snapshot day at each stage of the customer job, zeros included.

    Packages are read once. Their groups in the extract, then the groups of the pivot, then the
    days each carry along the counts of the stages before."""
    region_dim, city_dim = lookups.validate([region_crm_dimension(t), city_crm_dimension(t)])
    clean_keys = ["dataposicao", *CLEAN_KEYS[1:]]
    complete = F.lit(True)
    for c in (*clean_keys, "descricaosituacaocontrato"):
        complete = complete & F.col(c).isNotNull()
    extract = flagged_packages(t, None, rules).groupBy(*clean_keys, "descricaosituacaocontrato", "excluded").agg(
        F.count("*").alias("packages"))
    groups = extract.groupBy(*clean_keys).agg(
        F.sum("packages").alias("packages"), F.count_if(~F.col("excluded")).alias("extract"),
        F.count_if(~F.col("excluded") & complete).alias("keys_complete"))
    groups = lookups.lookup(groups, region_dim, [(F.col("id_regional_imanager"), "id_regional_imanager")],
                            [F.col("id_regional")])
    groups = lookups.lookup(groups, city_dim, [(F.col("id_cidade_imanager"), "id_cidade_imanager")],
                            [F.col("id_cidade")])
    pivoted = F.col("keys_complete") > 0
    kept = pivoted & ~is_pseudo(rules)
    keyed = (F.col("id_regional").isNotNull() & F.col("id_cidade").isNotNull()
             & calendar_key(F.col("dataposicao"), rules.calendar).isNotNull())
    stages = {"packages": F.sum("packages"), "extract": F.sum("extract"),
              "deduplicated": F.sum("extract"),  # rows of an aggregation never repeat
              "keys_complete": F.sum("keys_complete"), "pivoted": F.count_if(pivoted),
              "kept": F.count_if(kept), "loaded": F.count_if(kept & keyed),
              "quarantined": F.count_if(kept & ~keyed)}
    days = groups.groupBy("dataposicao").agg(*[count.alias(stage) for stage, count in stages.items()])
    return days.select("dataposicao", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in stages])).alias("s")
    ).select("dataposicao", "s.stage", "s.rows")


def customer_base_trend(loaded: DataFrame) -> DataFrame:
    """Per day and region: contracts, active customers, and the change in active customers
    since the region's previous snapshot present."""
    per = loaded.groupBy("id_tempo", "id_regional").agg(
        F.sum("qtde_contratos").cast("long").alias("qtde_contratos"),
        F.sum("total_clientes_ativos").cast("long").alias("total_clientes_ativos"))
    w = Window.partitionBy("id_regional").orderBy("id_tempo")
    return per.withColumn("delta_ativos", (F.col("total_clientes_ativos")
                                           - F.lag("total_clientes_ativos").over(w)).cast("long"))


def customer_base_month_end(loaded: DataFrame) -> DataFrame:
    """Rows of each month's closing day (its greatest id_tempo with any loaded row)."""
    with_month = loaded.withColumn("mes", F.floor(F.col("id_tempo") / 100).cast("int"))
    # a month holds at most one row per day, region, city and taxpayer type
    closing = F.max("id_tempo").over(Window.partitionBy("mes"))
    return (with_month.withColumn("fechamento", closing)
            .where(F.col("id_tempo") == F.col("fechamento"))
            .select("mes", "id_tempo", "id_regional", "id_cidade", "tipo_documento",
                    "qtde_contratos", "total_clientes_ativos"))


def merge_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Updates win: every update row plus target rows whose key is not updated.

    Refuses when the updates repeat a key."""
    dup = updates.groupBy(*keys).count().where("count > 1").limit(5).collect()
    if dup:
        raise GateError(f"updates repeat keys {keys}: {[tuple(r) for r in dup]}", dup)
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = target.join(updates.select(*keys), cond, "left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def merge_into(spark: SparkSession, updates: DataFrame, path: str, keys: list[str]) -> int:
    """Merge rows into the fact at ``path``, partitioned by year and ``id_tempo``; updates win.

    Only the days that ``updates`` has rows for are read and rewritten; all others keep their
    files. Repeating the merge changes nothing. Returns the rows written."""
    days = [r[0] for r in updates.select("id_tempo").distinct().collect()]
    touched = spark.read.parquet(path).where(F.col("id_tempo").isin(days)).select(*updates.columns)
    merged = merge_by_key(touched, updates, keys)
    return sinks.write_counted(merged.withColumn("ano", key_year(F.col("id_tempo"))).repartition("id_tempo"),
                               path, "overwrite", ["ano", "id_tempo"], dynamic=True)


def tax_id_types(t: Tables) -> DataFrame:
    """Every CRM customer classified as person (CPF) or company (CNPJ) by tax-id digits."""
    digits = tax_id_digits(F.col("cpf_cnpj"))
    return t.clientes.select(
        "cidade", "codigocliente", digits.alias("digits"),
        tax_id_type(F.col("cpf_cnpj")).alias("tipo_documento"),
        F.length(digits).isin(11, 14).alias("valid_length"))


def name_clean(t: Tables) -> DataFrame:
    """Every CRM customer with a comparable name."""
    return t.clientes.select("cidade", "codigocliente", clean_text(F.col("nome")).alias(
        "nome_limpo"))


def status_label_audit(t: Tables, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Per day, status labels outside the known ones, with rows and distinct contracts."""
    labels = [label for label, _ in rules.status_columns]
    s = F.col("descricaosituacaocontrato")
    return (t.pacotesdiarios.where(s.isNull() | ~s.isin(*labels))
            .groupBy("dataposicao", s.alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("idcontrato").alias("contracts")))


def snapshot_day_coverage(t: Tables) -> DataFrame:
    """Every day of the snapshot span with rows, contracts, repeated rows and a missing flag."""
    p = t.pacotesdiarios
    per_row = p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_day = per_row.groupBy("dataposicao").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("idcontrato").alias("contracts"))
    span = p.agg(F.min("dataposicao").alias("lo"), F.max("dataposicao").alias("hi")).first()
    if span["lo"] is None:
        return per_day.select("dataposicao", "rows", "contracts",
                              F.lit(0).cast("long").alias("repeats"),
                              F.lit(False).alias("missing")).limit(0)
    spark = p.sparkSession
    n_days = (span["hi"] - span["lo"]).days + 1
    days = spark.range(n_days).select(
        F.date_add(F.lit(span["lo"]), F.col("id").cast("int")).alias("dataposicao"))
    j = days.join(per_day, "dataposicao", "left")
    return j.select(
        "dataposicao",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("contracts"), F.lit(0)).cast("long").alias("contracts"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("long").alias(
            "repeats"),
        F.coalesce(F.col("rows"), F.lit(0)).__eq__(0).alias("missing"))


def _status_key(c):
    """Status label compared without case or repeated/edge spaces."""
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))


def contract_regions(t: Tables, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Every contract with its CRM region and whether it is a house account or test city (the
    same joins and exclusions as the customer base, at contract level)."""
    contracts = t.contratos.select(F.col("id").alias("id_contrato"),
                                   F.col("cidade").alias("ctr_cidade"), "codigodocliente")
    cities = t.cidade.select(F.col("codigodacidade").alias("cid_codigo"),
                             F.col("nomedacidade").alias("cidade"), "codigo_regional")
    regions = t.regional.select(F.col("codigo").alias("reg_codigo"),
                                F.col("id").alias("id_regional_imanager"),
                                F.col("descricao").alias("regional"))
    customers = t.clientes.select(F.col("cidade").alias("cli_cidade"),
                                  F.col("codigocliente").alias("cli_codigo"), "nome")
    j = (contracts
         .join(cities, F.col("ctr_cidade") == F.col("cid_codigo"), "left")
         .join(regions, F.col("reg_codigo") == F.col("codigo_regional"), "left")
         .join(customers, (F.col("cli_cidade") == F.col("ctr_cidade"))
               & (F.col("cli_codigo") == F.col("codigodocliente")), "left"))
    excluded = (contains_any_ci(F.col("nome"), rules.excluded_name_patterns)
                | contains_any_ci(F.col("cidade"), rules.excluded_city_patterns))
    return j.select("id_contrato", "id_regional_imanager", "regional",
                    excluded.alias("excluded"))


def churn_by_region(t: Tables, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Contracts that go from an active status to Cancelado between consecutive snapshot days,
    per day and CRM region, with the contracts active the day before and the churn rate.

    A contract is active on a day when any of its packages shows an active status, and
    cancelled when one shows Cancelado and none is active (labels compared without case or
    extra spaces). Consecutive days are consecutive days present in the snapshots, so a
    missing day is bridged. Contracts absent from the CRM count under a null region; rows
    without a contract id or day are left out.

    Plan: packages collapse to one state per contract and day (partial aggregation); a window
    over each contract's days (a contract has one row per day, so no group grows with the
    data) reads the next state; the next snapshot day comes from a broadcast table of the
    snapshot days (one row per calendar day in the span). Contract regions join on the
    contract id, reusing the window's partitioning, and the per-region counts pre-aggregate
    before the last small shuffle.
    """
    active_keys = [label.upper() for label, col in rules.status_columns
                   if col in ACTIVE_STATUS_COLUMNS]
    cancelled_keys = [label.upper() for label, col in rules.status_columns
                      if col == "cancelado"]
    key = _status_key(F.col("descricaosituacaocontrato"))
    state = (t.pacotesdiarios
             .where(F.col("idcontrato").isNotNull() & F.col("dataposicao").isNotNull())
             .select("idcontrato", "dataposicao",
                     F.coalesce(key.isin(*active_keys), F.lit(False)).alias("act"),
                     F.coalesce(key.isin(*cancelled_keys), F.lit(False)).alias("can"))
             .groupBy("idcontrato", "dataposicao")
             .agg(F.max("act").alias("active"), F.max("can").alias("cancelled")))
    days = (t.pacotesdiarios.where(F.col("dataposicao").isNotNull())
            .select("dataposicao").distinct()
            .withColumn("next_day", F.lead("dataposicao").over(Window.orderBy("dataposicao"))))
    w = Window.partitionBy("idcontrato").orderBy("dataposicao")
    steps = (state
             .withColumn("lead_day", F.lead("dataposicao").over(w))
             .withColumn("lead_active", F.lead("active").over(w))
             .withColumn("lead_cancelled", F.lead("cancelled").over(w))
             .where(F.col("active"))
             .join(F.broadcast(days), "dataposicao")
             .where(F.col("next_day").isNotNull())
             .withColumn("churned", (F.col("lead_day") == F.col("next_day"))
                         & F.col("lead_cancelled") & ~F.col("lead_active")))
    regions = contract_regions(t, rules)
    j = steps.join(regions, F.col("idcontrato") == F.col("id_contrato"), "left")
    kept = j.where(~F.coalesce(F.col("excluded"), F.lit(False)))
    per_contract = (kept.groupBy(F.col("next_day").alias("dataposicao"),
                                 F.col("dataposicao").alias("dia_anterior"),
                                 "id_regional_imanager", "regional", "idcontrato")
                    .agg(F.max("churned").alias("churned")))
    out = (per_contract.groupBy("dataposicao", "dia_anterior", "id_regional_imanager",
                                "regional")
           .agg(F.count(F.lit(1)).alias("ativos_dia_anterior"),
                F.count(F.when(F.col("churned"), 1)).alias("cancelados")))
    return out.withColumn("taxa_cancelamento",
                          F.round(F.col("cancelados") / F.col("ativos_dia_anterior"), 6))


# ---- jobs: (spark, source_dir) entry points with their standard parameters ----

SNAPSHOT_DAY = "2025-01-15"


def customer_extract_job(spark: SparkSession, source_dir: str,
                         day: str = SNAPSHOT_DAY) -> DataFrame:
    """One day's customer extract."""
    return customer_extract(Tables(spark, source_dir), parse_day(day))


def contract_value_sum_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Package value per contract over every snapshot day."""
    return contract_value_sum(Tables(spark, source_dir), None)


def customer_clean_job(spark: SparkSession, source_dir: str,
                       day: str = SNAPSHOT_DAY) -> DataFrame:
    """One day's staging rows."""
    return customer_clean(Tables(spark, source_dir), parse_day(day))


def customer_prepare_fact_job(spark: SparkSession, source_dir: str,
                              day: str = SNAPSHOT_DAY) -> DataFrame:
    """One day's prepared customer-base fact."""
    return customer_prepare_fact(Tables(spark, source_dir), parse_day(day))


def customer_base_fact_job(spark: SparkSession, source_dir: str,
                           day: str = SNAPSHOT_DAY) -> DataFrame:
    """Load one snapshot day into fato_clientes; returns the loaded rows."""
    return load_customers(spark, Tables(spark, source_dir), parse_day(day)).loaded


def customer_base_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild fato_clientes for every snapshot day present; returns the loaded rows."""
    return load_customers(spark, Tables(spark, source_dir), None).loaded


def customer_base_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the newest snapshot day; returns the loaded rows."""
    t = Tables(spark, source_dir)
    day = latest_day(t)
    if day is None:
        raise GateError("pacotesdiarios holds no snapshot day")
    return load_customers(spark, t, day).loaded


def customer_unmatched_top_keys_job(spark: SparkSession, source_dir: str,
                                    day: str = SNAPSHOT_DAY) -> DataFrame:
    """Top unmatched CRM keys of one day's prepared customer rows."""
    return unmatched_top_keys(customer_prepared(Tables(spark, source_dir), parse_day(day)),
                              "data")


def customer_stage_row_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per day through each stage of the customer job."""
    return stage_row_audit(Tables(spark, source_dir))


def tax_type_domain_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxpayer types outside CPF/CNPJ over every day's prepared facts."""
    return tax_type_findings(customer_prepare_fact(Tables(spark, source_dir), None))


def loadable_customers(t: Tables) -> DataFrame:
    """The rows a backfill of every snapshot day loads, without writing them."""
    p = customer_prepare_fact(t, None)
    return p.where(F.col("id_tempo").isNotNull() & F.col("id_regional").isNotNull()
                   & F.col("id_cidade").isNotNull())


def customer_base_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily contracts and active customers per region with day-over-day change."""
    return customer_base_trend(loadable_customers(Tables(spark, source_dir)))


def customer_base_month_end_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end customer base from each month's closing snapshot day."""
    return customer_base_month_end(loadable_customers(Tables(spark, source_dir)))


def fact_upsert_job(spark: SparkSession, source_dir: str, target_until: int = 20250210,
                    updates_from: str = "2025-02-05", updates_to: str = "2025-03-01"
                    ) -> DataFrame:
    """Merge recomputed days into an existing customer-base fact; returns the merged table."""
    loaded = loadable_customers(Tables(spark, source_dir)).persist()
    first, last = (int(f"{parse_day(d):%Y%m%d}") for d in (updates_from, updates_to))
    path = fs.fresh_path(spark, "fato_clientes_merged")
    target = loaded.where(F.col("id_tempo") <= target_until)
    sinks.overwrite_periods(target.withColumn("ano", key_year(F.col("id_tempo"))), path, ["ano", "id_tempo"])
    merge_into(spark, loaded.where(F.col("id_tempo").between(first, last)), path, list(CUSTOMER_FACT_KEYS))
    loaded.unpersist()
    return sinks.read_back(spark, path, loaded.schema).select(*loaded.columns)


def customer_tax_id_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tax_id_types(Tables(spark, source_dir))


def customer_name_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_clean(Tables(spark, source_dir))


def status_label_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_label_audit(Tables(spark, source_dir))


def snapshot_day_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot_day_coverage(Tables(spark, source_dir))


def customer_churn_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts cancelled after being active the snapshot day before, per day and region."""
    return churn_by_region(Tables(spark, source_dir))
