"""Inputs that must be refused, ignored or normalised, each on rows built here."""

from __future__ import annotations

import datetime as dt
import shutil
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finmart.errors import GateError
from finmart.functions import dates, text
from finmart.jobs import JOBS
from finmart.operators import bridge
from finmart.plans import ledger
from finmart.sources.tables import Tables


def test_missing_required_column_is_named(spark, tmp_path):
    spark.createDataFrame([("a", "b", "2024-01-01")], "conta string, cidade_apos_rateio string, data string").write.parquet(
        f"{tmp_path}/lancamentos.parquet")
    with pytest.raises(GateError, match="total_re"):
        Tables(spark, str(tmp_path)).lancamentos


def test_accents_match_unicode_for_every_character(spark):
    chars = [chr(c) for c in range(0x21, 0x30000)
             if not 0xD800 <= c < 0xE000 and not 0xAC00 <= c < 0xD7A4 and unicodedata.category(chr(c)) != "Cn"]
    want = {c: "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x)) for c in chars}
    frame = spark.createDataFrame([(c,) for c in chars], "c string")
    got = {r.c: r.s for r in frame.select("c", text.strip_accents(F.col("c")).alias("s")).collect()}
    assert {c: (got[c], want[c]) for c in chars if got[c] != want[c]} == {}


def test_only_a_final_float_suffix_goes(spark):
    frame = spark.createDataFrame([("3110.0",), ("3110.0\n",), ("v1.0.0",)], "c string")
    assert [r[0] for r in frame.select(text.strip_float_suffix(F.col("c"))).collect()] == ["3110", "3110.0\n", "v1.0"]


def test_day_argument_needs_full_shape():
    assert dates.parse_day("2025-01-05") == dt.date(2025, 1, 5)
    for bad in ("2025-1-5", "2025-02-30", "05/01/2025", ""):
        with pytest.raises(ValueError):
            dates.parse_day(bad)


def test_empty_bridge_version_overlaps_nothing(spark):
    day = dt.date
    rows = [(1, 7, day(2024, 1, 1), None), (2, 7, day(2024, 3, 1), day(2024, 3, 1)), (3, 7, day(2024, 5, 1), day(2024, 4, 1))]
    versions = spark.createDataFrame(rows, "id_regcid long, id_cidade long, vigente_de date, vigente_ate date")
    assert bridge.overlapping_versions(versions).count() == 0
    assert bridge.overlap_count(versions).first()["repeated"] == 0


@pytest.mark.parametrize(("job", "view", "tables"), [
    ("ledger_clean", ledger.clean_view, ["dim_cidades"]),
    ("ledger_classify", ledger.classify_view, ["dim_cidades", "plano_contas"]),
    ("bridge_asof_lookup", ledger.bridge_view, ["dim_cidades", "plano_contas", "dim_regional_cidade"])])
def test_ledger_stage_needs_only_its_own_lookups(spark, sf0001, tmp_path, job, view, tables):
    for name in ["lancamentos", *tables]:
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    got = JOBS[job](spark, str(tmp_path))
    want = view(ledger.ledger_trace(Tables(spark, sf0001)))
    assert got.schema == want.schema
    assert Counter(map(repr, got.collect())) == Counter(map(repr, want.collect()))
