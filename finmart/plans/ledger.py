"""Ledger: workbook rows -> classified income-statement entries ``fato_dre``.

One map-only plan carries every ledger row through the stages, with its source file and row:

1. consolidate -- text cleanup every text column gets (null as '', one trailing '.0' off);
2. clean       -- account and city normalised, warehouse city looked up, known unmatched
   cities dropped, entry date parsed into calendar parts;
3. classify    -- income-statement line, sub-line and nature from the chart of accounts;
4. bridge      -- city-to-region version valid on the entry date;
5. prepare     -- surrogate keys of the four account dimensions and the calendar.

All lookups are validated together first (one small job) and are broadcast after their size
is checked, so the ledger itself is never shuffled before the write. Rows with any null key
are quarantined with the reason instead of being loaded.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.functions import (city_key, collapse_whitespace, dimension_key,
                               month_name, parse_ledger_date, strip_float_suffix, value_alias)
from finmart.operators import lookups
from finmart.operators.bridge import overlap_count
from finmart.rules import ACCOUNT_DIMENSIONS, LedgerRules
from finmart.schemas import LEDGER_FACT_COLUMNS, LEDGER_FACT_KEYS, MONEY, SOURCES
from finmart.sources import sinks
from finmart.sources.tables import Tables
from finmart.plans.calendar import calendar_dimension

DEFAULT_RULES = LedgerRules()
log = logging.getLogger("finmart.load")
TEXT_COLUMNS = tuple(f.name for f in SOURCES["lancamentos"].fields
                     if f.dataType.typeName() == "string")


def consolidate(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Null text becomes '' and one trailing '.0' is removed; other columns pass, and so do
    those named in ``carry``, which are not part of the ledger."""
    return rows.select(*[strip_float_suffix(F.col(c)).alias(c) if c in TEXT_COLUMNS
                         else F.col(c) for c in SOURCES["lancamentos"].fieldNames()], *carry)


def resolve_chart(chart: DataFrame) -> DataFrame:
    """One classification per white-space-collapsed account text; the greatest sheet row
    wins. Flags accounts listed with conflicting classifications."""
    norm = chart.select("linha", collapse_whitespace(F.col("conta")).alias("conta"),
                        collapse_whitespace(F.col("item")).alias("item"),
                        collapse_whitespace(F.col("detalhe")).alias("detalhe"),
                        collapse_whitespace(F.col("natureza")).alias("natureza"))
    cls = F.struct("item", "detalhe", "natureza")
    return (norm.groupBy("conta")
            .agg(F.max_by(cls, F.col("linha")).alias("w"), F.max("linha").alias("linha"),
                 F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct(cls) > 1).alias("conflicting"))
            .select("conta", "w.item", "w.detalhe", "w.natureza", "linha", "n_rows",
                    "conflicting"))


def city_name_frame(dim_cidades: DataFrame) -> DataFrame:
    """dim_cidades keyed by its normalised name (no alias replacements on this side)."""
    return dim_cidades.select(city_key(F.col("nome_cidade")).alias("city_key"), "id_cidade")


def account_member_frame(dim_contabil: DataFrame, dimension: str) -> DataFrame:
    """Members of one account dimension keyed by upper-case, white-space-collapsed name."""
    return (dim_contabil.where(F.col("dimensao") == F.lit(dimension))
            .select(dimension_key(F.col("nome")).alias("member_key"),
                    F.col("id_membro")))


@dataclass
class LedgerDimensions:
    """The validated lookups of the ledger job, fixed for a run."""

    city: lookups.Dimension
    chart: lookups.Dimension
    bridge: lookups.Dimension
    accounts: dict[str, lookups.Dimension]
    calendar: lookups.Dimension


def city_lookup(t: Tables) -> lookups.Dimension:
    return lookups.Dimension("city_name", city_name_frame(t.dim_cidades), ("city_key",))


def chart_lookup(t: Tables) -> lookups.Dimension:
    return lookups.Dimension("chart", resolve_chart(t.plano_contas), ("conta",))


def bridge_lookups(t: Tables) -> list[lookups.Dimension]:
    """The bridge by version, which the as-of lookup joins, and by current version, whose key
    must not repeat either."""
    bridge = t.dim_regional_cidade.select("id_regcid", "id_cidade", "id_regional",
                                          "vigente_de", "vigente_ate")
    return [lookups.Dimension("bridge_version", bridge, ("id_cidade", "vigente_de")),
            lookups.Dimension("bridge_current", bridge.where(F.col("vigente_ate").isNull()),
                              ("id_cidade",))]


def ledger_dimensions(t: Tables, refuse_repeats: bool = True,
                      rules: LedgerRules = DEFAULT_RULES) -> LedgerDimensions:
    """Build and validate every ledger lookup in one job.

    Refuses when a normalised city name, a bridge version (city, start), a current bridge
    version, or an account member key repeats, or when bridge versions overlap: each would
    multiply ledger rows."""
    dims = [city_lookup(t), chart_lookup(t), *bridge_lookups(t)]
    accounts = {d: lookups.Dimension(d, account_member_frame(t.dim_contabil, d),
                                     ("member_key",))
                for d, _ in ACCOUNT_DIMENSIONS}
    calendar = lookups.Dimension(
        "calendar", calendar_dimension(t.spark, rules.calendar.start, rules.calendar.end)
        .select("data", "id_tempo"), ("data",))
    lookups.validate(dims + list(accounts.values()) + [calendar], refuse_repeats,
                     extra=overlap_count(dims[2].frame))
    return LedgerDimensions(dims[0], dims[1], dims[2], accounts, calendar)


def clean_rows(rows: DataFrame, city: lookups.Dimension, rules: LedgerRules = DEFAULT_RULES,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows with clean texts, their warehouse city and date parts, and ``excluded``."""
    c = consolidate(rows, carry).withColumnRenamed("data", "data_texto")
    c = (c.withColumn("conta", collapse_whitespace(F.col("conta")))
         .withColumn("cidade", value_alias(city_key(F.col("cidade_apos_rateio")),
                                           rules.city_aliases))
         .withColumn("data", parse_ledger_date(F.col("data_texto"))))
    c = lookups.lookup(c, city, [(F.col("cidade"), "city_key")], [F.col("id_cidade")])
    return (c.withColumn("excluded", F.col("id_cidade").isNull()
                         & F.col("cidade").isin(*rules.known_unmatched_cities))
            .withColumn("mes", F.month("data")).withColumn("ano", F.year("data"))
            .withColumn("nome_mes", month_name(F.col("mes"))))


def classify_rows(clean: DataFrame, chart: lookups.Dimension) -> DataFrame:
    """Clean rows with their place in the income statement and the amount in cents."""
    c = lookups.lookup(clean, chart, [(F.col("conta"), "conta")],
                       [F.col("item"), F.col("detalhe"), F.col("natureza")])
    return c.withColumn("valor", F.round(F.col("total_re"), 2).cast(MONEY))


def with_bridge(classified: DataFrame, bridge: lookups.Dimension) -> DataFrame:
    """Rows with the city-to-region version valid on their day."""
    day = F.to_date(F.col("data"))
    side = bridge.side().select(F.col("id_cidade").alias("b_cidade"), "id_regcid",
                                "id_regional", "vigente_de", "vigente_ate")
    cond = ((F.col("id_cidade") == F.col("b_cidade")) & (day >= F.col("vigente_de"))
            & (F.col("vigente_ate").isNull() | (day < F.col("vigente_ate"))))
    return classified.join(side, cond, "left").drop("b_cidade", "vigente_de", "vigente_ate")


def trace(rows: DataFrame, dims: LedgerDimensions, rules: LedgerRules = DEFAULT_RULES,
          carry: tuple[str, ...] = ()) -> DataFrame:
    """Every ledger row with the columns of every stage, plus ``excluded`` and ``loadable``.

    ``rows`` has the lancamentos schema (a table, a stream batch or a subset); columns of it
    named in ``carry`` pass through unchanged."""
    c = classify_rows(clean_rows(rows, dims.city, rules, carry), dims.chart)
    c = with_bridge(c.withColumn("__dia", F.to_date(F.col("data"))), dims.bridge)
    for dim_name, key_col in ACCOUNT_DIMENSIONS:
        c = c.withColumn(f"k_{dim_name}", dimension_key(F.col(dim_name)))
        c = lookups.lookup(c, dims.accounts[dim_name], [(F.col(f"k_{dim_name}"), "member_key")],
                           [F.col("id_membro").alias(key_col)])
    calendar = dims.calendar.side().select(F.col("data").alias("cal_data"),
                                           F.col("id_tempo"))
    c = c.join(calendar, F.col("__dia") == F.col("cal_data"), "left").drop("cal_data")
    loadable = F.lit(True)
    for k in LEDGER_FACT_KEYS:
        loadable = loadable & F.col(k).isNotNull()
    missing = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in LEDGER_FACT_KEYS])
    return c.withColumn("loadable", loadable).withColumn("missing", missing).drop("__dia")


def ledger_trace(t: Tables, rules: LedgerRules = DEFAULT_RULES, rows: DataFrame | None = None,
                 dims: LedgerDimensions | None = None) -> DataFrame:
    return trace(t.lancamentos if rows is None else rows, dims or ledger_dimensions(t), rules)


CLEAN_COLUMNS = ("arquivo", "linha", "data", "conta", "cidade", "id_cidade", "mes", "ano",
                 "nome_mes", "total_re")
CLASSIFY_COLUMNS = ("arquivo", "linha", "data", "conta", "cidade", "id_cidade", "item",
                    "detalhe", "natureza", "valor")
BRIDGE_COLUMNS = ("arquivo", "linha", "data", "conta", "id_cidade", "id_regcid", "id_regional",
                  "item", "detalhe", "natureza", "valor")


def clean_view(tr: DataFrame) -> DataFrame:
    return tr.where(~F.col("excluded")).select(*CLEAN_COLUMNS)


def classify_view(tr: DataFrame) -> DataFrame:
    return tr.where(~F.col("excluded")).select(*CLASSIFY_COLUMNS)


def bridge_view(tr: DataFrame) -> DataFrame:
    return tr.where(~F.col("excluded")).select(*BRIDGE_COLUMNS)


def prepared_view(tr: DataFrame) -> DataFrame:
    return tr.where(~F.col("excluded")).select(*LEDGER_FACT_COLUMNS)


def fact_view(tr: DataFrame) -> DataFrame:
    return tr.where(~F.col("excluded") & F.col("loadable")).select(*LEDGER_FACT_COLUMNS)


def quarantine_view(tr: DataFrame) -> DataFrame:
    return tr.where(~F.col("excluded") & ~F.col("loadable")).select(*LEDGER_FACT_COLUMNS,
                                                                    "missing")


@dataclass
class LedgerLoad:
    loaded: DataFrame
    quarantine: DataFrame
    rows_loaded: int
    rows_quarantined: int
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached rows behind ``loaded`` and ``quarantine``."""
        if self.cached is not None:
            self.cached.unpersist()


def load_ledger(spark: SparkSession, tr: DataFrame, fact_path: str | None = None,
                quarantine_path: str | None = None) -> LedgerLoad:
    """Replace ``fato_dre`` (partitioned by ``ano``) and its quarantine with this input.

    The kept rows are persisted once, so both writes share one pass over the input."""
    fact_path = fact_path or fs.table_path(spark, "fato_dre")
    quarantine_path = quarantine_path or fs.table_path(spark, "fato_dre_quarentena")
    # Persisted once: both writes and the returned rows read it (callers done with the
    # result call ``LedgerLoad.release()``).
    kept = (tr.where(~F.col("excluded"))
            .select(*LEDGER_FACT_COLUMNS, "loadable", "missing").persist())
    n_q = sinks.write_counted(kept.where(~F.col("loadable")).select(
        *LEDGER_FACT_COLUMNS, "missing"), quarantine_path)
    n_l = sinks.write_counted(
        kept.where(F.col("loadable")).select(
            *LEDGER_FACT_COLUMNS, F.floor(F.col("id_tempo") / 10000).cast("int").alias("ano")),
        fact_path, partition_by=["ano"])
    log.info("fato_dre: %d rows loaded; fato_dre_quarentena: %d rows quarantined", n_l, n_q)
    return LedgerLoad(kept.where(F.col("loadable")).select(*LEDGER_FACT_COLUMNS),
                      kept.where(~F.col("loadable")).select(*LEDGER_FACT_COLUMNS, "missing"),
                      n_l, n_q, kept)


def _round_cents(c: Column) -> Column:
    return F.round(c, 2).cast(MONEY)


def reconciliation(tr: DataFrame) -> DataFrame:
    """Per workbook: rows and amounts in, excluded, loaded and quarantined."""
    amount = _round_cents(F.col("total_re"))
    ex, ld = F.col("excluded"), F.col("loadable")
    groups = {"in": F.lit(True), "excluded": ex, "loaded": ~ex & ld, "quarantined": ~ex & ~ld}
    aggs = []
    for name, cond in groups.items():
        aggs.append(F.count_if(cond).alias(f"rows_{name}"))
    for name, cond in groups.items():
        aggs.append(F.coalesce(F.sum(F.when(cond, amount)), F.lit(0)).cast("decimal(24,2)")
                    .alias(f"amount_{name}"))
    return tr.groupBy("arquivo").agg(*aggs)


def unmatched_keys(tr: DataFrame) -> DataFrame:
    """Per lookup, every missed value and the rows it affected (excluded rows not listed)."""
    kept = tr.where(~F.col("excluded"))
    entries = [
        ("city", F.col("id_cidade").isNull(), F.col("cidade")),
        ("bridge", F.col("id_cidade").isNotNull() & F.col("id_regcid").isNull(),
         F.col("id_cidade").cast("string")),
        ("chart", F.col("item").isNull(), F.col("conta")),
    ]
    for dim_name, key_col in ACCOUNT_DIMENSIONS:
        entries.append((dim_name, F.col(key_col).isNull(), F.col(f"k_{dim_name}")))
    entries.append(("calendar", F.col("id_tempo").isNull(), F.col("data_texto")))
    misses = kept.select(F.explode(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("lookup"), value.alias("value")))
        for name, cond, value in entries])).alias("m")).where(F.col("m").isNotNull())
    return misses.groupBy("m.lookup", "m.value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("lookup"), F.col("value"), "rows")


def stage_row_audit(tr: DataFrame) -> DataFrame:
    """Rows at each stage and at each kind of lookup miss, over the whole input."""
    ex = F.col("excluded")
    kept = ~ex
    stages = [
        ("input", F.lit(True)),
        ("excluded", ex),
        ("city_unmatched", kept & F.col("id_cidade").isNull()),
        ("bridge_unmatched", kept & F.col("id_cidade").isNotNull() & F.col("id_regcid").isNull()),
        ("unclassified", kept & F.col("item").isNull()),
        ("date_unparsed", kept & F.col("data").isNull()),
        ("outside_calendar", kept & F.col("data").isNotNull() & F.col("id_tempo").isNull()),
        ("loaded", kept & F.col("loadable")),
        ("quarantined", kept & ~F.col("loadable")),
    ]
    wide = tr.agg(*[F.count_if(cond).alias(name) for name, cond in stages])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).cast("long").alias("rows"))
        for name, _ in stages])).alias("s")).select("s.stage", "s.rows")


def competencia(arquivo: Column) -> Column:
    """The yyyyMM period in a workbook name such as ``razao_202401_u003.xlsx``."""
    return F.regexp_extract(arquivo, r"([0-9]{6})", 1).try_cast("int")


def date_parse_audit(rows: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per workbook: dates parsed, unparsed, outside the calendar, late and ahead."""
    c = consolidate(rows)
    day = F.to_date(parse_ledger_date(F.col("data")))
    comp = competencia(F.col("arquivo"))
    first = F.concat_ws("-", F.floor(comp / 100).cast("string"), F.lpad((comp % 100).cast("string"), 2, "0"),
                        F.lit("01")).try_cast("date")  # a name may carry an impossible month
    last = F.last_day(first)
    inside = (day >= F.lit(rules.calendar.start)) & (day <= F.lit(rules.calendar.end))
    out = (c.groupBy("arquivo")
           .agg(F.count(F.lit(1)).alias("rows"), F.count(day).alias("parsed"),
                F.count_if(day.isNotNull() & ~inside).alias("outside_calendar"),
                F.count_if(day < first).alias("late"), F.count_if(day > last).alias("ahead")))
    return out.select("arquivo", competencia(F.col("arquivo")).alias("competencia"), "rows",
                      "parsed", (F.col("rows") - F.col("parsed")).alias("unparsed"),
                      (F.col("parsed") == 0).alias("none_parsed"), "outside_calendar", "late",
                      "ahead")


def repeated_rows(rows: DataFrame) -> DataFrame:
    """(arquivo, linha) pairs delivered more than once, and whether the copies are identical.

    Identity is ``min(row) <=> max(row)`` over the whole row as a struct, a mergeable
    aggregate, so a hot pair never has to be collected into one task."""
    whole = F.struct(*[F.col(c) for c in rows.columns])
    return (rows.groupBy("arquivo", "linha")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("lo"),
                 F.max(whole).alias("hi"))
            .where(F.col("copies") > 1)
            .select("arquivo", "linha", "copies",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
                    F.when(F.col("lo").eqNullSafe(F.col("hi")), F.col("lo.total_re"))
                    .alias("amount")))


def city_normalize(t: Tables, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Every distinct raw ledger city with its key, warehouse city and exclusion status.

    Rows are counted per raw value first; normalisation then runs once per distinct value."""
    dims = [lookups.Dimension("city_name", city_name_frame(t.dim_cidades), ("city_key",))]
    lookups.validate(dims)
    raw = t.lancamentos.groupBy(F.col("cidade_apos_rateio").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    n = raw.withColumn("cidade", value_alias(city_key(strip_float_suffix(F.col("raw"))),
                                             rules.city_aliases))
    n = lookups.lookup(n, dims[0], [(F.col("cidade"), "city_key")], [F.col("id_cidade")])
    return n.select("raw", "cidade", "id_cidade",
                    (F.col("id_cidade").isNull()
                     & F.col("cidade").isin(*rules.known_unmatched_cities)).alias("excluded"),
                    "rows")


def numeric_inference(t: Tables, key_columns=("conta", "cidade_apos_rateio")) -> DataFrame:
    """Per text column of the workbook tables: is it really numeric?"""
    parts = []
    for table in ("lancamentos", "plano_contas"):
        df = t.get(table)
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        aggs = []
        for i, c in enumerate(cols):
            v = F.regexp_replace(F.col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
            present = F.col(c).isNotNull() & (v != "")
            aggs += [F.count_if(present).alias(f"v{i}"),
                     F.count_if(present & v.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")).alias(f"n{i}"),
                     F.count_if(present & v.rlike(r"^[+-]?[0-9]+(\.0+)?$")).alias(f"i{i}")]
        wide = df.agg(*aggs)
        parts.append(wide.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("tabela"), F.lit(c).alias("coluna"),
                     F.col(f"v{i}").alias("values"), F.col(f"n{i}").alias("numeric"),
                     F.col(f"i{i}").alias("integral")) for i, c in enumerate(cols)])).alias("s"))
                     .select("s.*"))
    out = parts[0].unionByName(parts[1])
    v, n, i = F.col("values"), F.col("numeric"), F.col("integral")
    inferred = (F.when(F.col("coluna").isin(*key_columns), "string")
                .when((v > 0) & (n == v) & (i == v), "bigint")
                .when((v > 0) & (n == v), "double").otherwise("string"))
    return out.withColumn("inferred", inferred)


# ---- jobs: (spark, source_dir) entry points ----

def ledger_consolidate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return consolidate(Tables(spark, source_dir).lancamentos)


def ledger_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    [city] = lookups.validate([city_lookup(t)])
    return clean_view(clean_rows(t.lancamentos, city))


def chart_of_accounts_resolve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve_chart(Tables(spark, source_dir).plano_contas)


def ledger_classify_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    city, chart = lookups.validate([city_lookup(t), chart_lookup(t)])
    return classify_view(classify_rows(clean_rows(t.lancamentos, city), chart))


def bridge_asof_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    dims = [city_lookup(t), chart_lookup(t), *bridge_lookups(t)]
    city, chart, bridge, _ = lookups.validate(dims, extra=overlap_count(dims[2].frame))
    return bridge_view(with_bridge(classify_rows(clean_rows(t.lancamentos, city), chart), bridge))


def ledger_prepare_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepared_view(ledger_trace(Tables(spark, source_dir)))


def ledger_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace fato_dre and its quarantine from every ledger row; returns the loaded rows."""
    return load_ledger(spark, ledger_trace(Tables(spark, source_dir))).loaded


def ledger_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refused ledger rows with the names of their null keys, written as a table."""
    tr = ledger_trace(Tables(spark, source_dir))
    q = quarantine_view(tr)
    sinks.write_counted(q, fs.table_path(spark, "fato_dre_quarentena"))
    return q


def ledger_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation(ledger_trace(Tables(spark, source_dir)))


def ledger_unmatched_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_keys(ledger_trace(Tables(spark, source_dir)))


def ledger_date_parse_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_parse_audit(Tables(spark, source_dir).lancamentos)


def ledger_stage_row_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_row_audit(ledger_trace(Tables(spark, source_dir)))


def ledger_repeated_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_rows(Tables(spark, source_dir).lancamentos)


def ledger_city_normalize_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_normalize(Tables(spark, source_dir))


def numeric_column_inference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return numeric_inference(Tables(spark, source_dir))
