"""Revenue: one billing month of CRM receivables -> ``fato_receita_doc``.

Bills of the month pass two flag filters (no equipment bills, no renegotiated instalments),
inner-join their customer, city and region, and are counted per region, city, month and
taxpayer type. The extract is then mapped to warehouse keys, defaulted as the revenue flow
does, and loaded with unmatched rows quarantined.

Every grouping includes the billing month, so months are independent: a backfill is the
same plan without the month filter, and one plan computes every month at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions import (calendar_key, default_tax_type, month_start, month_window,
                               parse_day, tax_id_type)
from finmart.operators import lookups
from finmart.operators.quality import top_groups
from finmart.plans.common import (LoadResult, all_not_null, city_crm_dimension,
                                  load_with_quarantine, region_crm_dimension)
from finmart.rules import DEFAULT_CALENDAR, Calendar
from finmart.schemas import MONEY_SUM, REVENUE_FACT_COLUMNS, REVENUE_FACT_KEYS
from finmart.sources.tables import Tables

EXTRACT_KEYS = ("regional", "id_regional_imanager", "cidade", "id_cidade_imanager",
                "faturamento", "t_doc")
# A row lacking one of these is quarantined.
LOAD_KEYS = [*REVENUE_FACT_KEYS[:3], "qtd_docs", "valor_total"]


def _null_or_zero(col: str):
    return F.col(col).isNull() | (F.col(col) == 0)


def filtered_bills(t: Tables, window: tuple[_dt.date, _dt.date] | None) -> DataFrame:
    """Bills in the window (every dated bill when None) without equipment or renegotiation
    flags. The date bounds stay on the bare column, so they reach the Parquet scan."""
    bills = t.docreceber.select("id", "codigodacidade", "cliente", "d_datafaturamento",
                                "valordocumento", "boletoequipamento", "reparcelamento")
    if window is None:
        bills = bills.where(F.col("d_datafaturamento").isNotNull())
    else:
        start, end = window
        bills = bills.where((F.col("d_datafaturamento") >= F.lit(start))
                            & (F.col("d_datafaturamento") < F.lit(end)))
    return bills.where(_null_or_zero("boletoequipamento") & _null_or_zero("reparcelamento"))


def enriched_bills(t: Tables, window: tuple[_dt.date, _dt.date] | None) -> DataFrame:
    """Filtered bills inner-joined to customer (city code + customer code), city and region."""
    bills = filtered_bills(t, window)
    customers = t.clientes.select(F.col("cidade").alias("cli_cidade"),
                                  F.col("codigocliente").alias("cli_codigo"), "cpf_cnpj")
    cities = t.cidade.select(F.col("codigodacidade").alias("cid_codigo"),
                             F.col("id").alias("id_cidade_imanager"),
                             F.col("nomedacidade").alias("cidade"), "codigo_regional")
    regions = t.regional.select(F.col("codigo").alias("reg_codigo"),
                                F.col("id").alias("id_regional_imanager"),
                                F.col("descricao").alias("regional"))
    return (bills
            .join(customers, (F.col("codigodacidade") == F.col("cli_cidade"))
                  & (F.col("cliente") == F.col("cli_codigo")), "inner")
            .join(cities, F.col("codigodacidade") == F.col("cid_codigo"), "inner")
            .join(regions, F.col("reg_codigo") == F.col("codigo_regional"), "inner"))


def revenue_extract(t: Tables, window: tuple[_dt.date, _dt.date] | None,
                    ordered: bool = True) -> DataFrame:
    """Distinct bills and billed value per region, city, billing month and taxpayer type."""
    out = (enriched_bills(t, window)
           .groupBy("regional", "id_regional_imanager", "cidade", "id_cidade_imanager",
                    month_start(F.col("d_datafaturamento")).alias("faturamento"),
                    tax_id_type(F.col("cpf_cnpj")).alias("t_doc"))
           .agg(F.count_distinct("id").alias("qtd_docs"),
                F.sum("valordocumento").cast(MONEY_SUM).alias("valor_total")))
    if ordered:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in
                            ("regional", "cidade", "faturamento", "t_doc")])
    return out.select(*EXTRACT_KEYS, "qtd_docs", "valor_total")


def revenue_prepared(t: Tables, window: tuple[_dt.date, _dt.date] | None,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Extract rows mapped to warehouse keys, with the extract's source columns kept.

    Refuses when dim_regionais or dim_cidades repeats a CRM id."""
    region_dim, city_dim = lookups.validate([region_crm_dimension(t), city_crm_dimension(t)])
    ex = revenue_extract(t, window, ordered=False).where(F.col("faturamento").isNotNull())
    ex = (ex.withColumn("tipo_documento", default_tax_type(F.col("t_doc")))
          .withColumn("qtd_docs", F.coalesce(F.col("qtd_docs"), F.lit(0).cast("long")))
          .withColumn("valor_total", F.coalesce(F.col("valor_total"),
                                                F.lit(0).cast(MONEY_SUM))))
    ex = lookups.lookup(ex, region_dim, [(F.col("id_regional_imanager"), "id_regional_imanager")],
                        [F.col("id_regional")])
    ex = lookups.lookup(ex, city_dim, [(F.col("id_cidade_imanager"), "id_cidade_imanager")],
                        [F.col("id_cidade")])
    return ex.withColumn("id_tempo", calendar_key(F.col("faturamento"), calendar))


def revenue_prepare_fact(t: Tables, window, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The prepared revenue fact: six columns, null keys kept for the gate."""
    return revenue_prepared(t, window, calendar).select(*REVENUE_FACT_COLUMNS)


def loadable_revenue(t: Tables) -> DataFrame:
    """The rows a backfill of every billing month loads, without writing them."""
    return revenue_prepare_fact(t, None).where(all_not_null(LOAD_KEYS))


def write_revenue(spark: SparkSession, prepared: DataFrame, periods: list[_dt.date] | None,
                  fact_path: str | None = None, quarantine_path: str | None = None) -> LoadResult:
    """Load prepared rows; those with a null key or measure go to ``fato_receita_doc_quarentena``."""
    return load_with_quarantine(
        spark, prepared.select(*REVENUE_FACT_COLUMNS, "faturamento"), list(REVENUE_FACT_COLUMNS),
        LOAD_KEYS, "fato_receita_doc", "fato_receita_doc_quarentena", "faturamento", periods,
        fact_path, quarantine_path)


def load_revenue(spark: SparkSession, t: Tables, window,
                 calendar: Calendar = DEFAULT_CALENDAR, fact_path: str | None = None,
                 quarantine_path: str | None = None,
                 periods: list[_dt.date] | None = None) -> LoadResult:
    """Load the months of ``window`` (all months when None) into ``fato_receita_doc``.

    Exactly the batch's months are replaced, also those left without rows, so reruns and
    backfills are idempotent. ``periods`` names them where ``t`` holds only some months."""
    if periods is None and window is not None:
        periods = months_of(window)
    return write_revenue(spark, revenue_prepared(t, window, calendar), periods, fact_path,
                         quarantine_path)


def months_of(window: tuple[_dt.date, _dt.date]) -> list[_dt.date]:
    """First days of the months from ``window``'s start to before its end."""
    start, end = window
    n = (end.year - start.year) * 12 + end.month - start.month + (end.day > 1)
    return [_dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
            for i in range(n)]


def revenue_unmatched_top_keys(t: Tables, window, calendar: Calendar = DEFAULT_CALENDAR,
                               n: int = 50) -> DataFrame:
    """Most frequent CRM cities, regions and months among prepared rows that found no key."""
    p = revenue_prepared(t, window, calendar)
    return unmatched_top_keys(p, "faturamento", n)


def unmatched_top_keys(p: DataFrame, date_col: str, n: int = 50) -> DataFrame:
    """Three ranked lists over prepared rows: lookup cidade, regional and tempo."""
    long = F.lit(None).cast("long")
    text = F.lit(None).cast("string")
    date = F.lit(None).cast("date")
    misses = p.select(F.explode(F.array(
        F.when(F.col("id_cidade").isNull(), F.struct(
            F.lit("cidade").alias("lookup"), F.col("id_cidade_imanager").alias("id_imanager"),
            F.col("cidade").alias("nome"), date.alias("data"))),
        F.when(F.col("id_regional").isNull(), F.struct(
            F.lit("regional").alias("lookup"), F.col("id_regional_imanager").alias("id_imanager"),
            F.col("regional").alias("nome"), date.alias("data"))),
        F.when(F.col("id_tempo").isNull(), F.struct(
            F.lit("tempo").alias("lookup"), long.alias("id_imanager"), text.alias("nome"),
            F.col(date_col).alias("data"))),
    )).alias("m")).where(F.col("m").isNotNull()).select("m.*")
    ranked = top_groups(misses, ["id_imanager", "nome", "data"], n, partition=["lookup"])
    return ranked.select("lookup", "posicao", "id_imanager", "nome", "data", "registros")


def revenue_bill_audit(t: Tables) -> DataFrame:
    """Per billing month: bills, then those passing the flags, customer, city and region.

    Parents are left-joined as distinct keys and every count is of distinct bill ids, so a
    repeated parent row never inflates a count."""
    bills = t.docreceber.where(F.col("d_datafaturamento").isNotNull()).select(
        "id", "codigodacidade", "cliente", "d_datafaturamento", "boletoequipamento",
        "reparcelamento")
    customers = (t.clientes.select(F.col("cidade").alias("cli_cidade"),
                                   F.col("codigocliente").alias("cli_codigo")).distinct()
                 .withColumn("has_customer", F.lit(True)))
    cities = (t.cidade.select(F.col("codigodacidade").alias("cid_codigo"), "codigo_regional")
              .distinct().withColumn("has_city", F.lit(True)))
    regions = (t.regional.select(F.col("codigo").alias("reg_codigo")).distinct()
               .withColumn("has_region", F.lit(True)))
    j = (bills
         .join(customers, (F.col("codigodacidade") == F.col("cli_cidade"))
               & (F.col("cliente") == F.col("cli_codigo")), "left")
         .join(cities, F.col("codigodacidade") == F.col("cid_codigo"), "left")
         .join(regions, F.col("codigo_regional") == F.col("reg_codigo"), "left"))
    flags = _null_or_zero("boletoequipamento") & _null_or_zero("reparcelamento")
    cust = flags & F.col("has_customer").isNotNull()
    city = cust & F.col("has_city").isNotNull()
    region = city & F.col("has_region").isNotNull()
    return (j.groupBy(month_start(F.col("d_datafaturamento")).alias("mes"))
            .agg(F.count_distinct("id").alias("bills"),
                 F.count_distinct(F.when(flags, F.col("id"))).alias("flags_ok"),
                 F.count_distinct(F.when(cust, F.col("id"))).alias("customer_ok"),
                 F.count_distinct(F.when(city, F.col("id"))).alias("city_ok"),
                 F.count_distinct(F.when(region, F.col("id"))).alias("region_ok")))


def revenue_doc_share(loaded: DataFrame) -> DataFrame:
    """Each city's monthly billed value and bill count split between CPF and CNPJ."""
    from pyspark.sql import Window

    w = Window.partitionBy("id_tempo", "id_regional", "id_cidade")
    tot_v = F.sum("valor_total").over(w)
    tot_d = F.sum("qtd_docs").over(w)
    return loaded.select(
        *REVENUE_FACT_COLUMNS,
        F.when(tot_v != 0, F.col("valor_total") / tot_v).cast("double").alias("share_valor"),
        F.when(tot_d != 0, F.col("qtd_docs") / tot_d).cast("double").alias("share_docs"))


# ---- jobs: (spark, source_dir) entry points with their standard parameters ----

REFERENCE_DATE = "2024-03-15"


def _window_of(reference_date: str):
    return month_window(parse_day(reference_date))


def revenue_extract_job(spark: SparkSession, source_dir: str,
                        reference_date: str = REFERENCE_DATE) -> DataFrame:
    """The revenue extract of the month holding ``reference_date``, ordered for reading."""
    return revenue_extract(Tables(spark, source_dir), _window_of(reference_date))


def revenue_prepare_fact_job(spark: SparkSession, source_dir: str,
                             reference_date: str = REFERENCE_DATE) -> DataFrame:
    """The prepared revenue fact of one month."""
    return revenue_prepare_fact(Tables(spark, source_dir), _window_of(reference_date))


def revenue_doc_fact_job(spark: SparkSession, source_dir: str,
                         reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Load one month into fato_receita_doc; returns the loaded rows."""
    res = load_revenue(spark, Tables(spark, source_dir), _window_of(reference_date))
    return res.loaded


def revenue_doc_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild fato_receita_doc for every billing month present; returns the loaded rows."""
    return load_revenue(spark, Tables(spark, source_dir), None).loaded


def revenue_unmatched_top_keys_job(spark: SparkSession, source_dir: str,
                                   reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Top unmatched CRM keys of one month's prepared revenue rows."""
    return revenue_unmatched_top_keys(Tables(spark, source_dir), _window_of(reference_date))


def revenue_bill_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill counts per month through the revenue filters and joins."""
    return revenue_bill_audit(Tables(spark, source_dir))


def revenue_doc_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """People/company split of each city's monthly billing, over every month."""
    return revenue_doc_share(loadable_revenue(Tables(spark, source_dir)))
