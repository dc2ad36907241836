"""Parsing of free-text reading values.

A blood pressure reads ``systolic/diastolic`` (spaces anywhere are ignored); any
other reading is one decimal number with an optional minus sign.  Everything
else (``n/a``, empty text, ``37,2`` with a decimal comma, pasted notes) parses to
NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.text import norm_text

BLOOD_PRESSURE = "blood pressure"

PRESSURE_PATTERN = r"^([0-9]+)/([0-9]+)\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def pressure_parts(value) -> tuple[Column, Column]:
    """Systolic and diastolic integers of a pressure text, or NULLs (both, if either does not fit)."""
    squeezed = F.regexp_replace(F.col(value) if isinstance(value, str) else value, " ", "")
    shaped = squeezed.rlike(PRESSURE_PATTERN)
    high = F.regexp_extract(squeezed, PRESSURE_PATTERN, 1).try_cast("int")
    low = F.regexp_extract(squeezed, PRESSURE_PATTERN, 2).try_cast("int")
    ok = shaped & high.isNotNull() & low.isNotNull()
    return F.when(ok, high), F.when(ok, low)


def number_value(value) -> Column:
    """The decimal number a text holds after trimming, or NULL."""
    trimmed = F.trim(F.col(value) if isinstance(value, str) else value)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def parsed_reading_columns(type_col: str = "type", value_col: str = "value") -> dict[str, Column]:
    """Columns ``observation_type, systolic, diastolic, numeric_value, parsed``."""
    kind = norm_text(type_col)
    is_bp = kind == F.lit(BLOOD_PRESSURE)
    systolic, diastolic = pressure_parts(value_col)
    number = number_value(value_col)
    sys_c = F.when(is_bp, systolic)
    dia_c = F.when(is_bp, diastolic)
    num_c = F.when(~is_bp, number)
    parsed = F.when(is_bp, systolic.isNotNull() & diastolic.isNotNull()).otherwise(number.isNotNull())
    return {
        "observation_type": kind,
        "systolic": sys_c,
        "diastolic": dia_c,
        "numeric_value": num_c,
        "parsed": F.coalesce(parsed, F.lit(False)),
    }
