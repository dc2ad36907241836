"""Calendar expressions for ``YYYYMMDD`` integer date keys and month labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting calendar spans these days; keys outside it resolve to no date.
CALENDAR_START = _dt.date(2022, 1, 1)
CALENDAR_END = _dt.date(2027, 12, 31)

# The expiry date of a version that is still open.
OPEN_END = _dt.date(9999, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_to_date(key) -> Column:
    """The date an integer key spells as ``YYYYMMDD``; NULL when it spells none.

    Parsing goes through the strict date parser and is checked by formatting the
    result back, so ``20250230`` or a nine-digit number gives NULL, never a
    neighbouring day.
    """
    text = _col(key).cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(F.date_format(parsed, "yyyyMMdd") == text, parsed)


def key_to_report_date(key, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> Column:
    """``key_to_date`` restricted to the reporting calendar."""
    d = key_to_date(key)
    return F.when(d.between(F.lit(start), F.lit(end)), d)


def date_key(value) -> Column:
    """``YYYYMMDD`` integer key of a date or timestamp."""
    return F.date_format(_col(value), "yyyyMMdd").cast("int")


def month_text(value) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(_col(value), "yyyy-MM")


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal built from its text, so no session or process time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(value) -> Column:
    """A zone-less timestamp truncated to its hour, built from its fields (no session-zone round trip)."""
    t = _col(value)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
