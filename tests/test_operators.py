"""Operators and gates on small rows built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finmart.errors import GateError
from finmart.operators import bridge as bridge_ops
from finmart.operators import lookups
from finmart.operators.quality import null_counts, top_groups
from finmart.plans import customers, ledger, warehouse
from finmart.session import fresh_path

D = dt.date


def bridge_frame(spark, rows):
    return spark.createDataFrame(rows, "id_regcid long, id_cidade long, id_regional long, "
                                       "id_tempo int, vigente_de date, vigente_ate date, "
                                       "flag_atual boolean")


def test_validate_refuses_repeated_keys(spark):
    dim = spark.createDataFrame([("A", 1), ("A", 2), (None, 3), (None, 4)], "k string, v long")
    with pytest.raises(GateError):
        lookups.validate([lookups.Dimension("d", dim, ("k",))])
    ok = spark.createDataFrame([("A", 1), (None, 3), (None, 4)], "k string, v long")
    (d,) = lookups.validate([lookups.Dimension("d", ok, ("k",))])
    assert d.rows == 3


def test_only_dimensions_of_a_small_size_are_broadcast(spark, monkeypatch):
    frame = spark.createDataFrame([(1, "x" * 1000), (2, None)], "k long, text string")
    (d,) = lookups.validate([lookups.Dimension("d", frame, ("k",))])
    assert d.size == 2 * (16 + 2 * 8) + 1000
    assert d.side() is not d.frame
    monkeypatch.setattr(lookups, "BROADCAST_MAX_BYTES", d.size - 1)
    assert d.side() is d.frame


def test_lookup_keeps_fact_rows(spark):
    fact = spark.createDataFrame([("A",), ("B",), (None,), ("A",)], "k string")
    dim = lookups.validate([lookups.Dimension(
        "d", spark.createDataFrame([("A", 10)], "key string, v long"), ("key",))])[0]
    out = lookups.lookup(fact, dim, [(F.col("k"), "key")], [F.col("v")]).collect()
    assert Counter(map(tuple, out)) == Counter({("A", 10): 2, ("B", None): 1, (None, None): 1})


def test_bridge_check_findings(spark):
    b = bridge_frame(spark, [
        (1, 10, 1, 20200101, D(2020, 1, 1), D(2024, 7, 1), False),
        (2, 10, 2, 20240701, D(2024, 6, 1), None, True),        # overlaps 1
        (3, 11, 1, 20200101, D(2020, 1, 1), D(2021, 1, 1), False),
        (4, 11, 2, 20210201, D(2021, 2, 1), None, True),        # gap after 3
        (5, 12, 1, 20200101, D(2020, 1, 1), D(2020, 1, 1), True),  # inverted, flag wrong
        (6, 13, 1, 20200101, D(2020, 1, 1), None, True),
        (7, 13, 2, 20220101, D(2022, 1, 1), None, True),        # two current, overlap
    ])
    cities = spark.createDataFrame([(10,), (11,), (12,), (13,), (14,)], "id_cidade long")
    got = Counter(tuple(r) for r in bridge_ops.history_check(b, cities).collect())
    assert got == Counter({("overlap", 10, 1, 2): 1, ("gap", 11, 3, None): 1,
                           ("inverted", 12, 5, None): 1, ("flag", 12, 5, None): 1,
                           ("several_current", 13, 6, None): 1, ("overlap", 13, 6, 7): 1,
                           ("no_version", 14, None, None): 1})
    counted = bridge_ops.overlap_count(b).collect()[0]
    assert counted["repeated"] == 2


def test_bridge_update_closes_and_opens(spark):
    b = bridge_frame(spark, [
        (1, 10, 1, 20200101, D(2020, 1, 1), None, True),
        (2, 11, 1, 20200101, D(2020, 1, 1), None, True),
    ])
    now = spark.createDataFrame([(10, 2), (11, 1), (12, 3), (13, None)],
                                "id_cidade long, id_regional long")
    out = {r.id_regcid: tuple(r) for r in
           bridge_ops.history_update(b, now, D(2025, 1, 1)).collect()}
    assert out[1] == (1, 10, 1, 20200101, D(2020, 1, 1), D(2025, 1, 1), False)
    assert out[2] == (2, 11, 1, 20200101, D(2020, 1, 1), None, True)
    assert out[3] == (3, 10, 2, 20250101, D(2025, 1, 1), None, True)
    assert out[4] == (4, 12, 3, 20250101, D(2025, 1, 1), None, True)
    assert len(out) == 4


def test_chart_resolution_last_row_wins(spark):
    chart = spark.createDataFrame([
        (2, "Aluguel", "A", "x", "Custo"), (5, " Aluguel ", "B", None, "Custo"),
        (3, "ALUGUEL", "C", "y", None), (4, "Luz", "D", "z", "Custo"),
        (6, "Luz", "D", "z", "Custo")], "linha long, conta string, item string, "
                                        "detalhe string, natureza string")
    got = {r.conta: tuple(r) for r in ledger.resolve_chart(chart).collect()}
    assert got["Aluguel"] == ("Aluguel", "B", "", "Custo", 5, 2, True)
    assert got["ALUGUEL"] == ("ALUGUEL", "C", "y", "", 3, 1, False)
    assert got["Luz"] == ("Luz", "D", "z", "Custo", 6, 2, False)


def test_repeated_rows_identity(spark):
    rows = spark.createDataFrame([
        ("a", 1, "x", None, 1.0), ("a", 1, "x", None, 1.0), ("a", 2, "x", "m", 1.0),
        ("a", 2, "y", "m", 1.0), ("a", 3, "x", "m", 2.0)],
        "arquivo string, linha long, conta string, historico string, total_re double")
    got = {r.linha: tuple(r) for r in ledger.repeated_rows(rows).collect()}
    assert got == {1: ("a", 1, 2, True, 1.0), 2: ("a", 2, 2, False, None)}


def test_status_pivot_zero_fills_and_drops_null_keys(spark):
    ex = spark.createDataFrame([
        (D(2025, 1, 1), 1, "R", 2, "C", "Outro", "CPF", 3, None),
        (D(2025, 1, 1), 1, "R", 2, "C", "Cancelado", "CPF", 1, None),
        (D(2025, 1, 1), None, None, 2, "C", "Cancelado", "CPF", 5, None),
        (D(2025, 1, 1), 1, "R", 3, "D", "Outro", "CNPJ", 4, None),
    ], "data_posicao date, id_regional_imanager long, regional string, "
       "id_cidade_imanager long, cidade string, descricaosituacaocontrato string, "
       "tipo_documento string, contratos long, valor decimal(24,2)")
    piv = customers.with_totals(customers.status_pivot(ex)["pivoted"]).collect()
    by_city = {r.cidade: r for r in piv}
    assert set(by_city) == {"C", "D"}
    assert by_city["C"].cancelado == 1 and by_city["C"].qtde_contratos == 1
    assert by_city["D"].qtde_contratos == 0 and by_city["D"].total_clientes_ativos == 0


def test_status_totals(spark):
    one = spark.createDataFrame([tuple(range(1, 8))], ", ".join(
        f"{c} long" for c in customers.STATUS_FIELDS))
    r = customers.with_totals(one).collect()[0]
    assert (r.total_clientes_ativos, r.qtde_contratos) == (18, 28)


def test_merge_by_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    merged = customers.merge_by_key(target, updates, ["k"])
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "B"), (3, "C")]
    again = customers.merge_by_key(merged, updates, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    with pytest.raises(GateError):
        customers.merge_by_key(target, updates.unionByName(updates), ["k"])


def test_year_partitions_and_layout_check(spark):
    fact = spark.createDataFrame([(20241231, 1), (20250101, 2), (20250101, 3)],
                                 "id_tempo int, valor long")
    target = fresh_path(spark, "years")
    assert warehouse.year_partitioned_append(spark, fact, target) == 3
    assert warehouse.year_partitioned_append(spark, fact.limit(0), target) == 0
    back = spark.read.parquet(target)
    assert sorted((r.ano, r.id_tempo) for r in back.collect()) == [
        (2024, 20241231), (2025, 20250101), (2025, 20250101)]
    other = fresh_path(spark, "by_month")
    fact.withColumn("mes", F.lit(1)).write.partitionBy("mes").parquet(other)
    with pytest.raises(GateError):
        warehouse.year_partitioned_append(spark, fact, other)


def test_replace_periods_is_idempotent(spark):
    target = fresh_path(spark, "periods")
    base = spark.createDataFrame([(202501, 1), (202502, 2), (202503, 3)], "p int, v long")
    base.write.partitionBy("p").parquet(target)
    batch = spark.createDataFrame([(202502, 20), (202503, 30), (202503, 31)], "p int, v long")
    for _ in range(2):
        warehouse.replace_periods(spark, batch, target, ["p"])
        got = sorted((r.p, r.v) for r in spark.read.parquet(target).collect())
        assert got == [(202501, 1), (202502, 20), (202503, 30), (202503, 31)]


def test_null_counts_and_top_groups(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (None, "a")], "x long, y string")
    assert {r.coluna: (r.rows, r.nulls) for r in null_counts(df).collect()} == {
        "x": (3, 2), "y": (3, 1)}
    ranked = top_groups(df, ["y"], n=1).collect()
    assert [(r.y, r.registros, r.posicao) for r in ranked] == [("a", 2, 1)]


def test_crm_id_spellings_are_resolved(spark, sf001):
    from finmart.plans import revenue
    from finmart.sources.tables import Tables

    t = Tables(spark, sf001)
    window = revenue.month_window(revenue.parse_day("2024-03-15"))
    want = sorted(map(tuple, revenue.revenue_prepare_fact(t, window).collect()), key=str)
    alt = t.replacing("dim_regionais", t.raw("dim_regionais").withColumnRenamed(
        "id_regional_imanager", "id_regional_imananger"))
    got = sorted(map(tuple, revenue.revenue_prepare_fact(alt, window).collect()), key=str)
    assert got == want
    bad = t.replacing("dim_regionais", t.raw("dim_regionais").drop("id_regional_imanager"))
    with pytest.raises(GateError):
        revenue.revenue_prepare_fact(bad, window)
