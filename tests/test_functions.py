"""Column functions against plain-Python versions of the same rules, on built rows."""

from __future__ import annotations

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finmart.functions import (calendar_key, city_key, clean_text, collapse_whitespace,
                               default_tax_type, dimension_key, parse_ledger_date,
                               strip_accents, strip_float_suffix, tax_id_type, value_alias)
from finmart.rules import LEDGER_CITY_ALIASES


def py_ws(s):
    return " ".join((s or "").split())


def py_strip(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s or "")
                   if not unicodedata.combining(c))


def py_city(s):
    return py_strip(py_ws(s).upper()).strip()


def py_clean(s):
    if s is None:
        return None
    t = re.sub(r"[^A-Za-z0-9\s]", "", py_strip(s))
    return " ".join(t.split()).upper()


def run(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [tuple(r) for r in df.select(*[e(F.col("s")) for e in exprs]).collect()]


# Latin-1 and Latin Extended-A, where Java and Python agree on case mappings.
LATIN = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x17F,
                                       blacklist_categories=("Cs",)), max_size=30)
SPACES = st.sampled_from([" ", "\t", " ", " ", "\n", "  "])
TEXT = st.lists(st.one_of(LATIN, SPACES), max_size=6).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_normalisers_match_python(spark, values):
    got = run(spark, values, collapse_whitespace, strip_accents, city_key, clean_text)
    want = [(py_ws(v), py_strip(v), py_city(v), py_clean(v)) for v in values]
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_normalisers_are_idempotent(spark, values):
    once = run(spark, values, clean_text, dimension_key)
    df = spark.createDataFrame(once, "b string, c string")
    twice = [tuple(r) for r in df.select(clean_text(F.col("b")),
                                         dimension_key(F.col("c"))).collect()]
    assert twice == once


def test_city_key_and_aliases(spark):
    values = [" itajubá  regional", "São Paulo", "Sapucaí Mirim", "Caxambu Regional", None]
    got = run(spark, values, lambda c: value_alias(city_key(c), LEDGER_CITY_ALIASES))
    assert [g[0] for g in got] == ["ITAJUBA", "TAUBATE", "SAPUCAI-MIRIM", "CAXAMBU REGIONAL",
                                   ""]


def test_dimension_key_keeps_accents(spark):
    assert run(spark, [" Manutenção ", None], dimension_key) == [("MANUTENÇÃO",), ("",)]


def test_clean_text(spark):
    assert run(spark, ["Sapucaí-Mirim!", None], clean_text) == [("SAPUCAIMIRIM",), (None,)]


def test_strip_float_suffix(spark):
    got = run(spark, ["3110.0", "3110.00", "v1.0", None], strip_float_suffix)
    assert [g[0] for g in got] == ["3110", "3110.00", "v1", ""]


def test_strip_accents_compatibility_characters(spark):
    values = ["ﬁnal", "½", "Ǆ", "ª", "á", "ß", "Œ"]
    assert [g[0] for g in run(spark, values, strip_accents)] == [py_strip(v) for v in values]


def test_tax_id_rules(spark):
    values = ["123.456.789-01", "123456789012", None, "abc", "ISENTO", " cnpj ", "RG"]
    got = run(spark, values, tax_id_type, default_tax_type)
    assert [g[0] for g in got] == ["CPF", "CNPJ", "CPF", "CPF", "CPF", "CPF", "CPF"]
    assert [g[1] for g in got] == ["CPF", "CPF", "CPF", "CPF", "CPF", "CNPJ", "CPF"]


@pytest.mark.parametrize("text,expected", [
    ("03/02/2025", "2025-02-03"), ("31/02/2025", None), ("2025-03-05 14:00:00", "2025-03-05"),
    ("2025-1-5", None), ("45321", None), ("sem data", None), ("", None), (None, None),
    (" 2024-01-05 ", "2024-01-05"), ("2224-03-05", "2224-03-05"), ("2023-02-29", None),
])
def test_parse_ledger_date(spark, text, expected):
    got = run(spark, [text], lambda c: F.to_date(parse_ledger_date(c)).cast("string"))
    assert got[0][0] == expected


def test_calendar_key_bounds(spark):
    df = spark.createDataFrame([("2020-01-01",), ("2026-12-31",), ("2019-12-31",), ("2224-03-05",),
                                (None,)], "s string")
    got = [r[0] for r in df.select(calendar_key(F.to_date("s"))).collect()]
    assert got == [20200101, 20261231, None, None, None]
