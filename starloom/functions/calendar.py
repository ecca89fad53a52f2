"""Calendar attributes of a date, shared by the date dimension and the reports.

The reports never join a fact to a generated calendar table: an inner join to a
one-row-per-day calendar is a range filter on the date plus these expressions, and
the filter then reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date dimension's attribute columns, in their published order after `date`.
CALENDAR_ATTRIBUTES = (
    "year",
    "month",
    "month_name",
    "month_short",
    "quarter",
    "day_of_week",
    "day_of_week_name",
    "day_of_week_short",
    "day_of_month",
    "day_of_year",
    "week_of_year",
    "fiscal_year",
    "fiscal_quarter",
    "is_weekend",
    "is_weekday",
    "is_first_day_of_month",
    "is_last_day_of_month",
    "year_month",
)


def calendar_attributes(d: Column | str, names=CALENDAR_ATTRIBUTES) -> list[Column]:
    """Attribute columns of date ``d``, aliased, for the requested names.

    Day of week runs from 1 (Sunday) to 7 (Saturday). The week number is the ISO
    week set beside the calendar year, so 2024-12-30 is year 2024, week 1. The
    fiscal year starts in January.
    """
    d = F.col(d) if isinstance(d, str) else d
    weekend = F.dayofweek(d).isin(1, 7)
    exprs = {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_short": F.date_format(d, "MMM"),
        "quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
        "day_of_week_name": F.date_format(d, "EEEE"),
        "day_of_week_short": F.date_format(d, "EEE"),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "fiscal_year": F.year(d),
        "fiscal_quarter": F.quarter(d),
        "is_weekend": weekend,
        "is_weekday": ~weekend,
        "is_first_day_of_month": F.dayofmonth(d) == 1,
        "is_last_day_of_month": d == F.last_day(d),
        "year_month": F.date_format(d, "yyyy-MM"),
    }
    return [exprs[n].alias(n) for n in names]
