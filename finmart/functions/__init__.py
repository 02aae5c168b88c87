"""Column expressions used by the jobs."""

from finmart.functions.dates import (calendar_key, date_key, key_month, key_to_date, key_year,
                                     month_name, month_start, month_window, parse_day,
                                     parse_ledger_date)
from finmart.functions.tax import (default_tax_type, normalise_tax_type, tax_id_digits,
                                   tax_id_type)
from finmart.functions.text import (city_key, clean_text, collapse_whitespace, contains_any_ci,
                                    dimension_key, strip_accents, strip_float_suffix, value_alias)

__all__ = [
    "calendar_key", "city_key", "clean_text", "collapse_whitespace", "contains_any_ci",
    "date_key", "default_tax_type", "dimension_key", "key_month", "key_to_date", "key_year",
    "month_name", "month_start", "month_window", "normalise_tax_type", "parse_day",
    "parse_ledger_date", "strip_accents", "strip_float_suffix", "tax_id_digits", "tax_id_type",
    "value_alias",
]
