"""The ledger jobs against a plain pandas version of the same rules, row for row."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from finmart.jobs import JOBS
from finmart.rules import LEDGER_CITY_ALIASES, LEDGER_KNOWN_UNMATCHED_CITIES

FOLDERS = ["sf0.01", "odd"]


def ws(s):
    return " ".join(("" if s is None or (isinstance(s, float) and pd.isna(s)) else s).split())


def strip(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def city(s):
    return strip(ws(s).upper()).strip()


def float_suffix(s):
    s = "" if s is None else s
    return s[:-2] if s.endswith(".0") else s


def parse(s):
    s = s.strip(" ")
    m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})(.*)", s)
    if m:
        s = f"{m.group(3)}-{m.group(2)}-{m.group(1)}{m.group(4)}"
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", s):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                continue
    return None


def cents(x):
    if x is None or pd.isna(x):
        return None
    return Decimal(repr(float(x))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def brute_force(folder):
    """Every ledger row through the documented stages, in pandas."""
    lanc = pd.read_parquet(f"{folder}/lancamentos.parquet")
    chart = pd.read_parquet(f"{folder}/plano_contas.parquet")
    cities = pd.read_parquet(f"{folder}/dim_cidades.parquet")
    bridge = pd.read_parquet(f"{folder}/dim_regional_cidade.parquet")
    accounts = pd.read_parquet(f"{folder}/dim_contabil.parquet")

    city_ids = {}
    for r in cities.itertuples():
        city_ids.setdefault(city(r.nome_cidade), []).append(int(r.id_cidade))
    resolved = {}
    for r in chart.sort_values("linha").itertuples():
        resolved[ws(r.conta)] = (ws(r.item), ws(r.detalhe), ws(r.natureza))
    members = {}
    for r in accounts.itertuples():
        members.setdefault((r.dimensao, ws(r.nome).upper()), []).append(int(r.id_membro))
    versions = {}
    for r in bridge.itertuples():
        versions.setdefault(int(r.id_cidade), []).append(r)

    out = []
    for r in lanc.itertuples():
        conta = ws(float_suffix(r.conta))
        c = city(float_suffix(r.cidade_apos_rateio))
        c = LEDGER_CITY_ALIASES.get(c, c)
        ids = city_ids.get(c)
        id_cidade = ids[0] if ids else None
        if id_cidade is None and c in LEDGER_KNOWN_UNMATCHED_CITIES:
            continue
        data = parse(float_suffix(r.data))
        item, detalhe, natureza = resolved.get(conta, (None, None, None))
        id_regcid = None
        if id_cidade is not None and data is not None:
            for v in versions.get(id_cidade, []):
                end = v.vigente_ate
                if v.vigente_de <= data.date() and (end is None or pd.isna(end)
                                                     or data.date() < end):
                    id_regcid = int(v.id_regcid)
        keys = {}
        for dim, text in (("item", item), ("natureza", natureza), ("detalhe", detalhe),
                          ("conta", conta)):
            found = members.get((dim, ws(text).upper()))
            keys[dim] = found[0] if found else None
        id_tempo = None
        if data is not None and dt.date(2020, 1, 1) <= data.date() <= dt.date(2026, 12, 31):
            id_tempo = int(data.strftime("%Y%m%d"))
        out.append((id_tempo, keys["item"], keys["natureza"], keys["detalhe"], keys["conta"],
                    id_regcid, cents(r.total_re)))
    return out


def as_counter(rows):
    return Counter(tuple(None if v is None else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepared_fact_matches_brute_force(spark, sf001, folder):
    base = sf001.rsplit("/", 1)[0] + "/" + folder
    got = as_counter(tuple(r) for r in JOBS["ledger_prepare_fact"](spark, base).collect())
    assert got == as_counter(brute_force(base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_loaded_plus_quarantined_is_prepared(spark, sf001, folder):
    base = sf001.rsplit("/", 1)[0] + "/" + folder
    loaded = JOBS["ledger_fact"](spark, base).collect()
    quarantined = JOBS["ledger_quarantine"](spark, base).collect()
    prepared = JOBS["ledger_prepare_fact"](spark, base).collect()
    assert len(loaded) + len(quarantined) == len(prepared)
    assert all(None not in tuple(r)[:6] for r in loaded)
    for r in quarantined:
        missing = [k for k, v in zip(("id_tempo", "id_item", "id_natureza", "id_detalhe",
                                      "id_conta", "id_regcid"), tuple(r)[:6]) if v is None]
        assert r["missing"] == ",".join(missing) and missing
    assert as_counter(tuple(r) for r in loaded) + as_counter(
        tuple(r)[:7] for r in quarantined) == as_counter(tuple(r) for r in prepared)


def test_reconciliation_and_stage_laws(spark, sf001):
    rec = JOBS["ledger_reconciliation"](spark, sf001).collect()
    for r in rec:
        assert r.rows_in == r.rows_excluded + r.rows_loaded + r.rows_quarantined
        assert r.amount_in == r.amount_excluded + r.amount_loaded + r.amount_quarantined
    stages = {r.stage: r.rows for r in JOBS["ledger_stage_row_audit"](spark, sf001).collect()}
    assert stages["input"] == stages["excluded"] + stages["loaded"] + stages["quarantined"]
    assert stages["input"] == sum(r.rows_in for r in rec)
    assert stages["loaded"] == sum(r.rows_loaded for r in rec)


def test_city_normalize_is_consistent(spark, sf001):
    rows = JOBS["ledger_city_normalize"](spark, sf001).collect()
    for r in rows:
        raw = "" if r.raw is None else r.raw
        c = city(float_suffix(raw))
        assert r.cidade == LEDGER_CITY_ALIASES.get(c, c)
    lanc = pd.read_parquet(f"{sf001}/lancamentos.parquet")
    assert sum(r.rows for r in rows) == len(lanc)
