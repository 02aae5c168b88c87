"""Late postings and cost shares against plain Python, on entries made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from finmart.plans import accruals, ledger
from finmart.sources.jdbc import JdbcSource, bounds_query, read_options
from finmart.sources.tables import Tables


def test_late_postings_follow_past_growth(spark):
    rng = np.random.default_rng(6)
    start = 2024 * 12
    rows = [(int(rng.integers(3)), Decimal(int(rng.integers(-900, 100))), start + m, start + min(9, m + int(rng.choice([-1, 0, 0, 0, 1, 2, 3, 5]))))
            for m in range(-2, 10) for _ in range(12)]
    rows = [r for r in rows if r[3] >= start] + [(7, Decimal(5), start + 9, start + 9), (8, None, start + 9, start + 9)]
    got = {(r.id_item, r.mes): r for r in accruals.late_posting_accrual(spark.createDataFrame(
        rows, "id_item long, valor decimal(14,2), month int, period int")).collect()}
    first, last = min(r[3] for r in rows), max(r[3] for r in rows)
    total = lambda item, m, k: sum(v or 0 for i, v, month, period in rows if i == item and month == m and period - month <= k)
    assert len(got) == 3 * len({r[0] for r in rows})
    for item in {r[0] for r in rows}:
        growth = {}
        for k in (1, 2, 3):
            after, before = (sum(total(item, m, j) for m in range(first, last - k + 1)) for j in (k, k - 1))
            growth[k] = float(after) / float(before) if before else 1.0
        for age in range(3):
            r = got[item, dt.date((last - age) // 12, (last - age) % 12 + 1, 1)]
            factor = np.prod([growth[k] for k in (1, 2, 3) if k > age])
            assert r.postado == total(item, last - age, age) and r.fator == pytest.approx(factor)
            assert r.provisao == pytest.approx(float(r.postado) * (factor - 1))


def test_shares_add_up_to_the_cent(spark):
    costs = [(2024, 1, 1, "-100.00"), (2024, 1, 2, "-0.02"), (2024, 1, 3, "0.00"), (2024, 2, 1, "-7.00"), (2024, 1, 4, "-123456789012.34")]
    revenue = [(2024, 1, 1, "10.00"), (2024, 1, 2, "10.00"), (2024, 1, 3, "10.00"), (2024, 1, 4, "0.01")]
    money = lambda rows: [(*r[:3], Decimal(r[3])) for r in rows]
    got = defaultdict(dict)
    for r in accruals.spread_by_revenue(spark.createDataFrame(money(costs), "ano int, mes int, id_item long, valor decimal(24,2)"),
                                        spark.createDataFrame(money(revenue), "ano int, mes int, id_regional long, receita decimal(24,2)")).collect():
        got[r.mes, r.id_item][r.id_regional] = r.rateio
    assert {key: sum(shares.values()) for key, shares in got.items()} == {(m, i): Decimal(v) for _, m, i, v in costs}
    assert got[1, 1] == {1: Decimal("-33.32"), 2: Decimal("-33.32"), 3: Decimal("-33.32"), 4: Decimal("-0.04")}
    assert got[1, 2] == {1: Decimal("-0.01"), 2: Decimal("-0.01"), 3: 0, 4: 0}
    assert got[1, 3] == dict.fromkeys((1, 2, 3, 4), Decimal(0)) and got[2, 1] == {None: Decimal("-7.00")}


def test_allocated_costs_equal_the_ledgers(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = ledger.ledger_trace(t).where("NOT excluded AND (loadable OR missing = 'id_regcid') AND upper(natureza) IN ('CUSTO', 'DESPESA')")
    total = accruals.regional_cost_allocation(t).agg(F.sum("total"), F.sum("rateio")).first()
    assert tuple(total) == tuple(rows.agg(F.sum("valor"), F.sum(F.when(~F.col("loadable"), F.col("valor")))).first())


def test_large_tables_are_read_in_ranges():
    source = JdbcSource("jdbc:made-up", {"user": "u"}, "crm")
    where = "dataposicao = DATE '2025-01-15'"
    options = read_options(source, "pacotesdiarios", where, (5, 1000), 8)
    assert options["dbtable"].endswith(f"FROM crm.pacotesdiarios WHERE {where}) t") and options["user"] == "u"
    assert (options["partitionColumn"], options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("idcontrato", "5", "1001", "8")
    assert read_options(source, "docreceber", None, (7, 7), 8)["numPartitions"] == "1"
    assert "partitionColumn" not in read_options(source, "cidade")
    assert bounds_query(source, "docreceber") == "SELECT min(id) AS low, max(id) AS high FROM crm.docreceber"
