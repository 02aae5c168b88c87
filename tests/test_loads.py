"""Load laws: what is loaded plus what is quarantined accounts for every prepared row."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from finmart.jobs import JOBS
from finmart.plans import customers, revenue
from finmart.sources.tables import Tables


def test_revenue_load_accounts_for_every_bill(spark, sf001):
    t = Tables(spark, sf001)
    window = revenue.month_window(revenue.parse_day("2024-03-15"))
    res = revenue.load_revenue(spark, t, window)
    docs = (res.loaded.agg(F.sum("qtd_docs")).first()[0] or 0) + (
        res.quarantine.agg(F.sum("qtd_docs")).first()[0] or 0)
    bills = revenue.enriched_bills(t, window).select("id").distinct().count()
    assert docs == bills
    assert res.rows_loaded == res.loaded.count()
    prepared = JOBS["revenue_prepare_fact"](spark, sf001).collect()
    assert Counter(map(tuple, res.loaded.collect())) + Counter(
        map(tuple, res.quarantine.collect())) == Counter(map(tuple, prepared))


def test_empty_month_loads_nothing_with_full_schema(spark, sf001):
    t = Tables(spark, sf001)
    res = revenue.load_revenue(spark, t, revenue.month_window(revenue.parse_day("1990-01-15")))
    assert res.loaded.count() == 0 and res.rows_loaded == 0
    assert res.loaded.columns == ["id_tempo", "id_regional", "id_cidade", "tipo_documento",
                                  "qtd_docs", "valor_total"]


def test_customer_load_laws(spark, sf001):
    loaded = JOBS["customer_base_fact"](spark, sf001).collect()
    prepared = JOBS["customer_prepare_fact"](spark, sf001).collect()
    assert all(r.total_clientes_ativos <= r.qtde_contratos for r in loaded)
    assert len(loaded) <= len(prepared)
    keys = Counter((r.id_tempo, r.id_regional, r.id_cidade, r.tipo_documento) for r in loaded)
    assert max(keys.values()) == 1


def test_customer_stage_audit_laws(spark, sf001):
    rows = JOBS["customer_stage_row_audit"](spark, sf001).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.dataposicao, {})[r.stage] = r.rows
    for day, s in by_day.items():
        assert s["loaded"] + s["quarantined"] == s["kept"]
        assert s["kept"] <= s["pivoted"] <= s["keys_complete"] <= s["deduplicated"] <= s["extract"]


def test_backfill_equals_single_days(spark, sf001):
    backfill = JOBS["customer_base_backfill"](spark, sf001)
    day = JOBS["customer_base_fact"](spark, sf001).collect()
    same_day = backfill.where(F.col("id_tempo") == 20250115).collect()
    assert Counter(map(tuple, day)) == Counter(map(tuple, same_day))


def joins_packages_by_sorting(df) -> bool:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin [idcontrato" in plan and "BroadcastHashJoin [idcontrato" not in plan


def test_trend_never_broadcasts_the_packages(spark, sf0001):
    assert joins_packages_by_sorting(JOBS["customer_base_trend"](spark, sf0001))


def test_upsert_never_broadcasts_the_packages(spark, sf0001, monkeypatch):
    seen = []
    monkeypatch.setattr(customers, "merge_into",
                        lambda spark, updates, *_: seen.append(joins_packages_by_sorting(updates)))
    JOBS["fact_upsert"](spark, sf0001)
    assert seen == [True]


def test_unit_economics_never_broadcast_the_packages(spark, sf0001):
    assert joins_packages_by_sorting(JOBS["region_unit_economics"](spark, sf0001))


def test_month_end_never_broadcasts_the_packages(spark, sf0001):
    assert joins_packages_by_sorting(JOBS["customer_base_month_end"](spark, sf0001))
