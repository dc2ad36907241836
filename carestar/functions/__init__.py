"""Reusable column expressions.  All are Spark built-ins, so they stay in codegen."""

from carestar.functions.dates import date_key, key_to_date, key_to_report_date, month_text
from carestar.functions.ids import content_uuid, lower_id
from carestar.functions.numbers import rounded_ratio, rounded_mean_tenths, tenths_decimal
from carestar.functions.text import full_name, norm_text

__all__ = [
    "content_uuid",
    "date_key",
    "full_name",
    "key_to_date",
    "key_to_report_date",
    "lower_id",
    "month_text",
    "norm_text",
    "rounded_mean_tenths",
    "rounded_ratio",
    "tenths_decimal",
]
