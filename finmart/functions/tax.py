"""Taxpayer-type rules for CRM tax ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart.rules import PERSON_MAX_DIGITS, TAX_TYPES


def tax_id_digits(c: Column) -> Column:
    """The ASCII digits of a tax id; '' when null."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")


def tax_id_type(c: Column) -> Column:
    """CPF (person) when the id has at most 11 digits, else CNPJ (company)."""
    return F.when(F.length(tax_id_digits(c)) <= PERSON_MAX_DIGITS, F.lit("CPF")).otherwise(
        F.lit("CNPJ"))


def normalise_tax_type(c: Column) -> Column:
    """Trimmed, upper-cased taxpayer type."""
    return F.upper(F.trim(c))


def default_tax_type(c: Column) -> Column:
    """Trimmed, upper-cased type; anything but CPF or CNPJ, null included, becomes CPF."""
    n = normalise_tax_type(c)
    return F.when(n.isin(*TAX_TYPES), n).otherwise(F.lit("CPF"))
