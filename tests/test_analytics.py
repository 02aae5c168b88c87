"""Analytics over small ledger facts with results worked out by hand: gaps, ties, zero budgets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from finmart.plans import analytics

D = Decimal
FACT = "id_tempo int, id_item bigint, id_conta bigint, valor decimal(14,2)"


def _as_set(df):
    return Counter(map(tuple, df.collect()))


def test_budget_is_last_year_raised_and_keeps_either_side(spark):
    fact = spark.createDataFrame(
        [(20240110, 1, 0, D("60.00")), (20240120, 1, 0, D("40.10")), (20250105, 1, 0, D("90.00")),
         (20240210, 2, 0, D("5.00")), (20240211, 2, 0, D("-5.00")), (20250201, 2, 0, D("8.00")),
         (20250301, 3, 0, None), (20240301, 3, 0, D("-20.00"))], FACT)
    zero = D("0.00")
    got = {r[:3]: r[3:] for r in map(tuple, analytics.budget_vs_actual(fact).collect())}
    assert got == {
        (2024, 1, 1): (D("100.10"), zero, D("100.10"), None),
        (2025, 1, 1): (D("90.00"), D("105.11"), D("-15.11"), pytest.approx(-15.11 / 105.11)),
        (2026, 1, 1): (zero, D("94.50"), D("-94.50"), -1.0),
        (2024, 2, 2): (zero, zero, zero, None),
        (2025, 2, 2): (D("8.00"), zero, D("8.00"), None),  # last year's entries cancel out
        (2026, 2, 2): (zero, D("8.40"), D("-8.40"), -1.0),
        (2024, 3, 3): (D("-20.00"), zero, D("-20.00"), None),
        (2025, 3, 3): (zero, D("-21.00"), D("21.00"), 1.0),
        (2026, 3, 3): (zero, zero, zero, None)}


def test_pareto_includes_the_account_that_crosses(spark):
    fact = spark.createDataFrame(
        [(20240101, 0, 9, D("-30.00")), (20240301, 0, 9, D("-20.00")), (20240101, 0, 4, D("-25.00")),
         (20240101, 0, 3, D("-25.00")), (20240101, 0, 5, D("70.00")), (20240102, 0, 6, None),
         (20250101, 0, 3, D("-1.00")), (20250101, 0, 8, D("-5.00")), (20250102, 0, 8, D("5.00"))], FACT)
    assert _as_set(analytics.cost_pareto(fact)) == Counter([
        (2024, 9, D("50.00"), 1, 0.5, 0.5), (2024, 3, D("25.00"), 2, 0.25, 0.75),
        (2024, 4, D("25.00"), 3, 0.25, 1.0), (2025, 3, D("1.00"), 1, 1.0, 1.0)])


def test_features_fill_months_without_entries(spark):
    fact = spark.createDataFrame(
        [(20231115, 1, 0, D("3.00")), (20240120, 1, 0, D("6.00")), (20240121, 1, 0, D("1.00")),
         (20241101, 1, 0, D("2.00")), (20240201, 2, 0, D("9.00"))], FACT)
    rows = {(r.id_item, r.mes): tuple(r)[2:] for r in analytics.monthly_features(fact).collect()}
    zero = D("0.00")
    assert len(rows) == 2 * 13
    assert rows[1, dt.date(2023, 11, 1)] == (D("3.00"), None, None, None, D("3.00"))
    assert rows[1, dt.date(2023, 12, 1)] == (zero, D("3.00"), None, None, D("3.00"))
    assert rows[1, dt.date(2024, 1, 1)] == (D("7.00"), zero, None, pytest.approx(10 / 3), D("7.00"))
    assert rows[1, dt.date(2024, 11, 1)] == (D("2.00"), zero, D("3.00"), pytest.approx(2 / 3), D("9.00"))
    assert rows[2, dt.date(2023, 11, 1)] == (zero, None, None, None, zero)


def test_forecast_continues_trend_and_calendar_months(spark):
    """A line that grows by 10 a month is met exactly; one with entries in a single month is level."""
    months = [(2024 + m // 12, m % 12 + 1) for m in range(14)]
    fact = spark.createDataFrame(
        [(y * 10000 + m * 100 + 5, 1, 0, D(100 + 10 * i)) for i, (y, m) in enumerate(months)]
        + [(20250105, 2, 0, D("4.00"))], FACT)
    rows = {(r.id_item, r.mes): tuple(r)[2:] for r in analytics.forecast(fact).collect()}
    assert len(rows) == 24
    for i in range(12):
        forecast, actual, error = rows[1, dt.date(2025, i + 1, 1)]
        assert forecast == pytest.approx(220 + 10 * i)
        assert (actual, error) == ((D(220 + 10 * i), pytest.approx(0, abs=1e-9)) if i < 2 else (None, None))
    assert rows[2, dt.date(2025, 1, 1)] == (0.0, D("4.00"), -4.0)


def test_analytics_of_an_empty_fact_are_empty(spark):
    fact = spark.createDataFrame([], FACT)
    for job in (analytics.budget_vs_actual, analytics.cost_pareto, analytics.monthly_features,
                analytics.forecast, analytics.forecast_retrain):
        assert job(fact).count() == 0
