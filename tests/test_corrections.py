"""Reloads after corrections leave nothing of the earlier load behind."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.errors import GateError
from finmart.plans import customers, revenue
from finmart.plans.corrections import FactPaths, reload_crm_facts
from finmart.sources.sinks import stored_table
from finmart.sources.tables import Tables


def places(spark) -> list[FactPaths]:
    return [FactPaths(fs.fresh_path(spark, "fato"), fs.fresh_path(spark, "quarentena")) for _ in range(2)]


def contents(spark, paths: list[FactPaths]) -> list[Counter]:
    tables = [stored_table(spark, p) for fp in paths for p in (fp.fact, fp.quarantine)]
    return [Counter(map(tuple, df.select(sorted(df.columns)).collect())) if df else Counter() for df in tables]


def test_reload_equals_a_first_load(spark, sf0001):
    t = Tables(spark, sf0001)
    last = t.pacotesdiarios.agg(F.max("dataposicao")).first()[0]
    fixed = (t.replacing("dim_cidades", t.dim_cidades.withColumn(  # some cities lose their id, others keep it
                "id_cidade_imanager", F.when(F.col("id_cidade") % 3 != 0, F.col("id_cidade_imanager"))))
             .replacing("pacotesdiarios", t.pacotesdiarios.where(F.col("dataposicao") != last)))
    used, new = places(spark), places(spark)
    reload_crm_facts(spark, t, *used)
    first = contents(spark, used)
    report = reload_crm_facts(spark, fixed, *used).collect()
    reload_crm_facts(spark, fixed, *new)
    assert contents(spark, used) == contents(spark, new) != first
    gone = [r for r in report if r.fato == "fato_clientes" and r.periodo == last]
    assert gone[0].linhas_antes > 0 and gone[0].linhas_depois == gone[0].quarentena_depois == 0
    assert all(r.linhas_antes + r.quarentena_antes == r.linhas_depois + r.quarentena_depois for r in report if r not in gone)
    again = reload_crm_facts(spark, fixed, *used).collect()
    assert contents(spark, used) == contents(spark, new)
    assert all((r.linhas_antes, r.quarentena_antes) == (r.linhas_depois, r.quarentena_depois) for r in again)

    reload_crm_facts(spark, t, *used)  # and back
    assert contents(spark, used) == first

    repeated = t.replacing("dim_regionais", t.dim_regionais.union(t.dim_regionais))
    with pytest.raises(GateError):
        reload_crm_facts(spark, repeated, *used)
    assert contents(spark, used) == first


def test_loading_one_period_leaves_the_others(spark, sf0001):
    t = Tables(spark, sf0001)
    (clientes, receita) = places(spark)
    customers.load_customers(spark, t, None, fact_path=clientes.fact, quarantine_path=clientes.quarantine).release()
    revenue.load_revenue(spark, t, None, fact_path=receita.fact, quarantine_path=receita.quarantine).release()
    day, month = dt.date(2025, 1, 15), dt.date(2024, 3, 1)
    before = contents(spark, [clientes, receita])
    bare = t.replacing("pacotesdiarios", t.pacotesdiarios.limit(0)).replacing("docreceber", t.docreceber.limit(0))
    customers.load_customers(spark, bare, day, fact_path=clientes.fact, quarantine_path=clientes.quarantine).release()
    revenue.load_revenue(spark, bare, revenue.month_window(month), fact_path=receita.fact,
                         quarantine_path=receita.quarantine).release()
    for path, key in ((clientes.fact, 20250115), (receita.fact, 20240301)):
        assert spark.read.parquet(path).where(F.col("id_tempo") == key).count() == 0
    after = contents(spark, [clientes, receita])
    assert all(not a - b for a, b in zip(after, before)) and sum(map(len, after)) > len(after)


@pytest.mark.parametrize("window, months", [
    (("2024-03-01", "2024-04-01"), ["2024-03-01"]),
    (("2024-11-15", "2025-02-02"), ["2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01"])])
def test_months_of_a_window(window, months):
    assert [m.isoformat() for m in revenue.months_of(tuple(map(dt.date.fromisoformat, window)))] == months
