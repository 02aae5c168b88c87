"""Date expressions: lenient ledger date parsing, calendar parts and date keys."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart.rules import DEFAULT_CALENDAR, MONTH_NAMES, Calendar

_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_ledger_date(c: Column) -> Column:
    """Parse typed entry dates into ``timestamp_ntz``.

    Accepted, after trimming: ``yyyy-MM-dd`` or ``dd/MM/yyyy``, optionally followed by
    ``' HH:mm:ss'``. Day-first text is rewritten to ISO order first, so it is never read
    month-first. The shape is checked exactly; impossible dates such as 31/02 fail the
    cast. Anything else -- day serials, junk -- gives null.
    """
    iso = F.regexp_replace(F.trim(c), _DAY_FIRST, "$3-$2-$1")
    return F.when(iso.rlike(_ISO_SHAPE), iso.try_cast("timestamp_ntz"))


def month_name(month: Column) -> Column:
    """Portuguese month name of a month number 1..12."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` integer of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_key(d: Column, calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Calendar dimension key of a date, null when the calendar does not hold the date.

    The calendar is every day of a closed span, so membership is a range test rather than a
    join; ``finmart.plans.calendar.calendar_dimension`` materialises the same rows.
    """
    day = d.cast("date")
    inside = day.between(F.lit(calendar.start), F.lit(calendar.end))
    return F.when(inside, F.date_format(day, "yyyyMMdd").cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(d, "month")


def key_year(id_tempo: Column) -> Column:
    """Year of a ``yyyyMMdd`` key (``id_tempo div 10000``)."""
    return F.floor(id_tempo / 10000).cast("int")


def key_month(id_tempo: Column) -> Column:
    """Month 1..12 of a ``yyyyMMdd`` key."""
    return (F.floor(id_tempo / 100) % 100).cast("int")


def key_to_date(id_tempo: Column) -> Column:
    """Date of a ``yyyyMMdd`` key."""
    return F.make_date(key_year(id_tempo), key_month(id_tempo), (id_tempo % 100).cast("int"))


def month_window(reference: _dt.date) -> tuple[_dt.date, _dt.date]:
    """``[first day of the month, first day of the next month)`` around a date."""
    start = reference.replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start, nxt


def parse_day(text: str) -> _dt.date:
    """Validate a ``yyyy-MM-dd`` argument."""
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(text)):
            raise ValueError("wrong shape")
        return _dt.date.fromisoformat(str(text))
    except ValueError as exc:
        raise ValueError(f"date must be yyyy-MM-dd, got {text!r}") from exc
