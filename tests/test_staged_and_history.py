"""Type checks of staged ledger rows, and the package history, on rows built for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from finmart import session as fs
from finmart.errors import GateError
from finmart.plans import package_history as ph
from finmart.plans.staged_ledger import load_staged, type_check
from finmart.schemas import LEDGER_FACT_COLUMNS
from finmart.sources.sinks import stored_table

SCHEMA = ", ".join(f"{c} string" for c in LEDGER_FACT_COLUMNS)


def staged(spark, **changed):
    """Readable rows with one column after another replaced by the given texts."""
    good = dict.fromkeys(LEDGER_FACT_COLUMNS, " 7\t") | {"id_tempo": "20240229", "valor": "-1.5E3"}
    rows = [good] + [good | {c: v} for c, values in changed.items() for v in values]
    return spark.createDataFrame([tuple(r[c] for c in LEDGER_FACT_COLUMNS) for r in rows], SCHEMA)


def test_blank_and_unreadable_values_are_counted(spark):
    odd = staged(spark, id_tempo=["20240230", "2024-02-01", " ", None], id_item=["9223372036854775808", "+5", "1.0", "x", ""],
                 valor=["999999999999.994", "999999999999.995", "NaN", "Infinity", None, "1,5", " 0.005 "])
    got = {r.coluna: (r.linhas, r.vazios, r.ilegiveis) for r in type_check(odd).collect()}
    expected = dict.fromkeys(LEDGER_FACT_COLUMNS, (17, 0, 0))
    assert got == expected | {"id_tempo": (17, 2, 2), "id_item": (17, 1, 3), "valor": (17, 1, 4)}
    assert {tuple(r)[1:] for r in type_check(odd.limit(0)).collect()} == {(0, 0, 0)}


def test_a_refused_load_names_columns_and_writes_nothing(spark):
    target = fs.fresh_path(spark, "fato_dre")
    with pytest.raises(GateError, match="id_item: 1 blank, 2 unreadable of 4"):
        load_staged(spark, staged(spark, id_item=["x", "y", " "]), target)
    assert stored_table(spark, target) is None
    assert load_staged(spark, staged(spark, valor=[None, " "]), target) == 3
    assert sorted(str(r.valor) for r in stored_table(spark, target).collect()) == ["-1500.00", "None", "None"]


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


@pytest.fixture(scope="module")
def packages(spark):
    """Days 1, 2, 4 and 5 (3 is missing): a steady package, one that changes and changes back, one
    that pauses, one with nulls, and one that is new on the last day."""
    rows = [(day(d), 1, 1, "A", 10) for d in (1, 2, 4, 5)] + [(day(1), 1, 1, "A", 10)]
    rows += [(day(1), 2, 2, "A", 10), (day(2), 2, 2, "A ", 10), (day(4), 2, 2, "A", 10), (day(5), 2, 2, "A", 11)]
    rows += [(day(d), 3, 3, "A", 5) for d in (1, 4)] + [(day(d), 4, 4, None, None) for d in (2, 4, 5)] + [(day(5), 5, 5, "A", 1)]
    return spark.createDataFrame(rows, "dataposicao date, idcontrato long, idpacote long, descricaosituacaocontrato string, "
                                       "valorpacotedesconto int").selectExpr("* EXCEPT (valorpacotedesconto)",
                                                                             "CAST(valorpacotedesconto AS decimal(14,2)) AS valorpacotedesconto")


def test_runs_of_unchanged_days(packages):
    got = sorted((r.idpacote, r.vigente_de.day, r.vigente_ate and r.vigente_ate.day, r.flag_atual, r.dias)
                 for r in ph.package_history(packages).collect())
    assert got == [(1, 1, None, True, 4), (2, 1, 2, False, 1), (2, 2, 4, False, 1), (2, 4, 5, False, 1), (2, 5, None, True, 1),
                   (3, 1, 2, False, 1), (3, 4, 5, False, 1), (4, 2, None, True, 3), (5, 5, None, True, 1)]


def test_adding_days_gives_the_same_history_and_keeps_old_files(spark, packages):
    path = fs.fresh_path(spark, "historico")
    ph.write_history(packages.where("dataposicao < '2025-01-04'"), path)
    ph.add_day(spark, packages, day(4), path)
    old = {f for f in spark.read.parquet(path).inputFiles() if "aberto" not in f}
    for _ in range(2):  # adding a day again changes nothing
        ph.add_day(spark, packages, day(5), path)
        stored = spark.read.parquet(path)
        columns = [*ph.HISTORY_COLUMNS, "ultimo_dia"]
        assert Counter(map(tuple, stored.select(columns).collect())) == Counter(
            map(tuple, ph.package_history(packages).select(columns).collect()))
    assert old <= set(stored.inputFiles())
    with pytest.raises(GateError):
        ph.add_day(spark, packages, day(2), path)
    for d in (1, 2, 4, 5):
        that_day = packages.where(f"dataposicao = '{day(d)}'").select("idpacote", *ph.STATE).distinct()
        assert Counter(map(tuple, ph.packages_on(stored, day(d)).collect())) == Counter(map(tuple, that_day.collect()))
