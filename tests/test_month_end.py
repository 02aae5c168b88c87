"""Month-end reports, budget and refresh: built rows with known results, and totals that must
agree with the facts they come from."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finmart.errors import GateError
from finmart.operators.lookups import Dimension
from finmart.plans import audits, budget, closing, ledger, refresh
from finmart.sources import sinks
from finmart.sources.tables import Tables

D = Decimal
NATURES = [(1, "Receita"), (2, "Custo")]


def _natures(spark):
    return Dimension("natures", spark.createDataFrame(
        NATURES, "id_natureza bigint, natureza string"), ("id_natureza",), rows=2)


def _as_set(df):
    return Counter(map(tuple, df.collect()))


def test_close_lists_every_nature_and_skips_absent_periods(spark):
    entries = spark.createDataFrame(
        [(202411, 1, D("10.00")), (202411, 1, D("10.00")), (202501, 2, D("-4.00")),
         (202501, 1, None), (None, 1, D("7.00"))],
        "competencia int, id_natureza bigint, valor decimal(14,2)")
    got = _as_set(closing.month_close(entries, _natures(spark)))
    assert got == Counter([
        (202411, 1, "Receita", 2, D("20.00"), None, None),
        (202411, 2, "Custo", 0, D("0.00"), None, None),
        (202501, 1, "Receita", 1, D("0.00"), D("20.00"), D("-20.00")),
        (202501, 2, "Custo", 1, D("-4.00"), D("0.00"), D("-4.00")),
        (None, 1, "Receita", 1, D("7.00"), None, None),
        (None, 2, "Custo", 0, D("0.00"), None, None)])


def test_billed_and_booked_keep_months_of_either_side(spark):
    billed = spark.createDataFrame([(20250101, D("90.00")), (20250201, D("5.00"))],
                                   "id_tempo int, valor_total decimal(24,2)")
    fact = spark.createDataFrame(
        [(20250103, 1, D("120.00")), (20250131, 1, D("-20.00")), (20250105, 2, D("-50.00")),
         (20250301, 1, D("-8.00")), (20250401, 2, D("-1.00"))],
        "id_tempo int, id_natureza bigint, valor decimal(14,2)")
    got = _as_set(closing.billed_against_booked(billed, fact, _natures(spark)))
    assert got == Counter([(2025, 1, D("90.00"), D("100.00"), D("-10.00"), -0.1),
                           (2025, 2, D("5.00"), D("0.00"), D("5.00"), None),
                           (2025, 3, D("0.00"), D("-8.00"), D("8.00"), 1.0)])


def test_unit_economics_follow_the_customer_base(spark):
    base = spark.createDataFrame([(202501, 7, 3), (202501, 7, 1), (202501, 8, 0)],
                                 "mes int, id_regional bigint, total_clientes_ativos bigint")
    billed = spark.createDataFrame([(20250101, 7, D("100.00")), (20250201, 7, D("9.00"))],
                                   "id_tempo int, id_regional bigint, valor_total decimal(24,2)")
    costs = spark.createDataFrame([(2025, 1, 7, D("-60.00")), (2025, 1, 8, D("-5.00"))],
                                  "ano int, mes int, id_regional bigint, custo decimal(24,2)")
    got = _as_set(closing.unit_economics(base, billed, costs))
    assert got == Counter([
        (202501, 7, 4, D("100.00"), D("60.00"), D("40.00"), 25.0, 15.0, 10.0),
        (202501, 8, 0, D("0.00"), D("5.00"), D("-5.00"), None, None, None)])


def test_outlook_accumulates_and_projects(spark):
    columns = "id_tempo int, id_item bigint, valor decimal(24,2)"
    actual = spark.createDataFrame([(20241115, 1, D("10.00")), (20250120, 1, D("30.00"))], columns)
    planned = spark.createDataFrame([(20250101, 1, D("20.00")), (20251201, 1, D("5.00")),
                                     (20250201, 2, D("4.00")), (20270101, 3, D("1.00"))], columns)
    zero = D("0.00")
    assert _as_set(budget.budget_outlook(actual, planned)) == Counter([
        (2024, 11, 1, D("10.00"), zero, D("10.00"), None, zero, D("10.00")),
        (2024, 12, 1, D("10.00"), zero, D("10.00"), None, zero, D("10.00")),
        (2025, 1, 1, D("30.00"), D("20.00"), D("10.00"), 0.5, D("25.00"), D("35.00")),
        (2025, 1, 2, zero, zero, zero, None, D("4.00"), D("4.00"))])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_budget_accounts_for_every_planned_amount(spark, sf001, folder):
    t = Tables(spark, f"{sf001.rsplit('/', 1)[0]}/{folder}")
    lines = [r.asDict() for r in t.orcamento.collect()]
    newest = {}
    for r in lines:
        sheet = (r["ano"], r["unidade"])
        newest[sheet] = max(newest.get(sheet, 0), r["versao"])
    planned = [r[m] for r in lines if r["versao"] == newest[(r["ano"], r["unidade"])]
               for m in budget.BUDGET_MONTHS if r[m] is not None]
    entries = budget.budget_trace(t, ledger.ledger_dimensions(t)).persist()
    fact = budget.budget_fact(entries)
    loaded = fact.agg(F.sum("valor"), F.sum("entradas")).first()
    left = entries.where(F.col("excluded") | ~F.col("loadable")).agg(
        F.sum("valor"), F.count(F.lit(1))).first()
    assert (loaded[0] or 0) + (left[0] or 0) == sum(planned)
    assert (loaded[1] or 0) + left[1] == len(planned)
    entries.unpersist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retry_ends_where_a_load_from_scratch_does(spark, sf001, folder, tmp_path):
    t = Tables(spark, f"{sf001.rsplit('/', 1)[0]}/{folder}")
    fact_path, pending_path = str(tmp_path / "fact"), str(tmp_path / "pending")
    refresh.load_keeping_sources(spark, t, ledger.ledger_dimensions(t), t.lancamentos, 0,
                                 fact_path, pending_path)
    completed = t.replacing("dim_contabil", audits.dimension_member_upsert(t))
    scratch = ledger.ledger_trace(completed).persist()
    wanted, refused = _as_set(ledger.fact_view(scratch)), _as_set(ledger.quarantine_view(scratch))

    def fact():
        return _as_set(spark.read.parquet(fact_path).select(*ledger.LEDGER_FACT_COLUMNS))

    tried = _as_set(refresh.retry_refused(spark, completed, fact_path, pending_path))
    assert fact() == wanted
    assert Counter({r: n for r, n in tried.items() if r[-1] is not None}) == refused
    again = _as_set(refresh.retry_refused(spark, completed, fact_path, pending_path))
    assert again == refused and fact() == wanted
    scratch.unpersist()


def test_a_retry_that_stops_loses_and_doubles_nothing(spark, sf0001, tmp_path, monkeypatch):
    t = Tables(spark, sf0001)
    fact_path, pending_path = str(tmp_path / "fact"), str(tmp_path / "pending")
    refresh.load_keeping_sources(spark, t, ledger.ledger_dimensions(t), t.lancamentos, 0,
                                 fact_path, pending_path)
    before = _as_set(refresh.refused_rows(spark, pending_path)[1])
    completed = t.replacing("dim_contabil", audits.dimension_member_upsert(t))
    write = sinks.write_counted

    def stopping(df, path, *args, **kwargs):
        rows = write(df, path, *args, **kwargs)
        if path.startswith(pending_path):
            raise RuntimeError("stopped after writing the rows still refused")
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_counted", stopping)
        with pytest.raises(RuntimeError):
            refresh.retry_refused(spark, completed, fact_path, pending_path)
    assert refresh.refused_rows(spark, pending_path)[0] == 0
    assert _as_set(refresh.refused_rows(spark, pending_path)[1]) == before
    refresh.retry_refused(spark, completed, fact_path, pending_path)
    loaded = _as_set(spark.read.parquet(fact_path).select(*ledger.LEDGER_FACT_COLUMNS))
    assert loaded == _as_set(ledger.fact_view(ledger.ledger_trace(completed)))


def test_refresh_publishes_all_or_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = _as_set(refresh.refresh(spark, sf0001, root, f"{root}/first"))
    assert len(first) == 7 and refresh.current_release(spark, root) == f"{root}/first"
    assert _as_set(refresh.refresh(spark, sf0001, root, f"{root}/second")) == first
    assert refresh.current_release(spark, root) == f"{root}/second"
    with pytest.raises(GateError):  # a folder without any table lacks every column
        refresh.refresh(spark, f"{root}/empty", root, f"{root}/third")
    assert refresh.current_release(spark, root) == f"{root}/second"
    assert sinks.partition_layout(spark, f"{root}/second/fato_dre") == ["ano"]
