"""Column expressions built from Spark's own functions (no Python UDFs)."""

from starloom.functions.calendar import CALENDAR_ATTRIBUTES, calendar_attributes
from starloom.functions.text import (
    EMAIL_PATTERN,
    is_valid_email,
    parse_day_month_year,
    parse_timestamp,
    strip_spaces,
    title_case,
)

__all__ = [
    "CALENDAR_ATTRIBUTES",
    "EMAIL_PATTERN",
    "calendar_attributes",
    "is_valid_email",
    "parse_day_month_year",
    "parse_timestamp",
    "strip_spaces",
    "title_case",
]
