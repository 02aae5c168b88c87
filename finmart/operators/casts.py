"""Counts of staged text values that a table's column types cannot hold.

A load that casts leniently turns such values into nulls without a word. ``cast_report`` counts
them for all columns in one aggregation, before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.errors import GateError

BLANK = r"(?U)^\s*$"
_EDGES = r"(?U)^\s+|\s+$"


def trimmed(text: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(text, _EDGES, "")


def as_whole_number(text: Column) -> Column:
    """Digits with an optional sign, within bigint; else null."""
    text = trimmed(text)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def as_date_key(text: Column) -> Column:
    """A real date written yyyyMMdd, as a number; else null."""
    text = trimmed(text)
    real = text.rlike(r"^[0-9]{8}$") & F.try_to_date(text, "yyyyMMdd").isNotNull()
    return F.when(real, text.try_cast("int"))


def as_money(text: Column) -> Column:
    """A finite number that fits decimal(14,2) once rounded to cents; else null."""
    text = trimmed(text)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("decimal(14,2)"))


def cast_report(staged: DataFrame, readers: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Per column: staged rows (``linhas``), null or blank values (``vazios``) and other values
    that its reader cannot read (``ilegiveis``). Without rows all counts are 0."""
    counts = [F.count("*").alias("linhas")]
    for name, read in readers.items():
        blank = F.col(name).isNull() | F.col(name).rlike(BLANK)
        counts.append(F.struct(F.lit(name).alias("coluna"), F.count_if(blank).alias("vazios"),
                               F.count_if(~blank & read(F.col(name)).isNull()).alias("ilegiveis")).alias(f"c_{name}"))
    return (staged.agg(*counts)
            .select("linhas", F.explode(F.array(*[f"c_{name}" for name in readers])).alias("c"))
            .select("c.coluna", "linhas", "c.vazios", "c.ilegiveis"))


def require_castable(report: DataFrame, may_be_blank: tuple[str, ...] = ()) -> None:
    """Refuse, naming columns and counts, when a value is unreadable or a required one is blank."""
    bad = [r for r in report.collect() if r.ilegiveis or (r.vazios and r.coluna not in may_be_blank)]
    if bad:
        raise GateError("values that the table cannot hold: " + "; ".join(
            f"{r.coluna}: {r.vazios} blank, {r.ilegiveis} unreadable of {r.linhas}" for r in bad), bad)
