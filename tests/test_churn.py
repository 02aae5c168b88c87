"""Contract churn by region on built rows: bridged days, label variants, mixed packages."""

from __future__ import annotations

import datetime as dt

from finmart.plans.customers import churn_by_region
from finmart.sources.tables import Tables

D1, D2, D4 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 4)


def _none_last(row):
    return tuple((x is None, x) for x in row)


def _tables(spark):
    packages = spark.createDataFrame(
        [
            (D1, 1, 1, "Conectado/Ativo"), (D1, 1, 1, "Conectado/Ativo"),  # double load
            (D2, 1, 1, "Cancelado"),
            (D2, 2, 2, "Inadimplente"), (D4, 2, 2, " cancelado "),  # 2025-01-03 is missing
            (D1, 3, 3, "Conectado/Ativo"), (D2, 3, 3, "Cancelado"), (D2, 3, 4, "Pausado"),
            (D2, 3, 5, "Conectado/Inadimplente Total"),  # still active on another package
            (D1, 4, 6, "Conectado/Ativo"), (D2, 4, 6, "Cancelado"),  # contract not in the CRM
            (D1, 5, 7, "Conectado/Ativo"), (D2, 5, 7, "Cancelado"),  # house account
            (D1, 6, 8, "Conectado/Ativo"), (D4, 6, 8, "Cancelado"),  # skips a snapshot day
            (D1, 7, 9, None), (D2, 7, 9, "Cancelado"),  # unknown status is not active
            (D1, None, 10, "Conectado/Ativo"),
        ],
        "dataposicao date, idcontrato bigint, idpacote bigint, descricaosituacaocontrato string")
    contracts = spark.createDataFrame(
        [(1, 1, 11), (2, 1, 12), (3, 1, 13), (5, 1, 15), (6, 2, 16), (7, 1, 17)],
        "id bigint, cidade bigint, codigodocliente bigint")
    cities = spark.createDataFrame([(1, "Cidade Um", 10), (2, "Cidade Dois", 20)],
                                   "codigodacidade bigint, nomedacidade string, "
                                   "codigo_regional bigint")
    regions = spark.createDataFrame([(10, 101, "Alfa"), (20, 102, "Beta")],
                                    "codigo bigint, id bigint, descricao string")
    # Customer names are made up for the test.
    customers = spark.createDataFrame(
        [(1, 11, "Ana"), (1, 12, "Bia"), (1, 13, "Caio"), (1, 15, "Conta Master"),
         (2, 16, "Davi"), (1, 17, "Eva")],
        "cidade bigint, codigocliente bigint, nome string")
    return Tables(spark, "", overrides={"pacotesdiarios": packages, "contratos": contracts,
                                        "cidade": cities, "regional": regions,
                                        "clientes": customers})


def test_churn_counts_active_to_cancelled_on_consecutive_days(spark):
    rows = churn_by_region(_tables(spark)).collect()
    got = [(r.dataposicao, r.dia_anterior, r.id_regional_imanager, r.regional,
            r.ativos_dia_anterior, r.cancelados) for r in rows]
    want = [
        (D2, D1, 101, "Alfa", 2, 1),   # contract 1 churns; contract 3 stays active
        (D2, D1, 102, "Beta", 1, 0),   # contract 6 has no row on the next day
        (D2, D1, None, None, 1, 1),    # contract 4 is absent from the CRM
        (D4, D2, 101, "Alfa", 2, 1),   # contract 2 churns across the missing day
    ]
    assert sorted(got, key=_none_last) == sorted(want, key=_none_last)
    rates = {(r.dataposicao, r.id_regional_imanager): r.taxa_cancelamento for r in rows}
    assert rates[(D2, 101)] == 0.5 and rates[(D2, 102)] == 0.0
