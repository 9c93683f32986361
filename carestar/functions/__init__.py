"""Column expressions: each is a built-in Spark expression, so it stays inside code generation."""

from carestar.functions.calendar import calendar_columns, iso_weekday, month_start, stay_days
from carestar.functions.hashing import record_hash
from carestar.functions.parse import money, parse_date, whole_number
from carestar.functions.text import (
    canonical_name,
    is_null_token,
    normalize_gender,
    null_token,
    trim_spaces,
)

__all__ = [
    "calendar_columns",
    "canonical_name",
    "is_null_token",
    "iso_weekday",
    "money",
    "month_start",
    "normalize_gender",
    "null_token",
    "parse_date",
    "record_hash",
    "stay_days",
    "trim_spaces",
    "whole_number",
]
