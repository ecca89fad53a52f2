"""Generated calendar: the date spine, the date dimension and its coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import CALENDAR_ATTRIBUTES, calendar_attributes

# The calendar the gold layers publish unless told otherwise.
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2026-12-31"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``date``.

    The spine is generated from a one-row relation with ``sequence``, so its size is
    fixed by the bounds, not by any data.
    """
    s, e = _as_date(start), _as_date(end)
    if e < s:
        raise ValueError(f"calendar end {e} is before start {s}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def dim_date(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The 19-column date dimension: ``date`` plus its calendar attributes."""
    return date_spine(spark, start, end).select("date", *calendar_attributes("date"))


def calendar_coverage(calendar: DataFrame, column: str = "date") -> DataFrame:
    """``first_date``, ``last_date`` and ``total_days`` of a calendar."""
    return calendar.agg(
        F.min(column).alias("first_date"),
        F.max(column).alias("last_date"),
        F.count(F.lit(1)).alias("total_days"),
    )


def order_coverage(orders: DataFrame, calendar: DataFrame, column: str = "date") -> DataFrame:
    """``calendar_coverage`` beside the distinct orders whose date it covers, misses, or that have none.

    Orders are counted per date before the calendar is joined, so the join moves dates.
    """
    dated = orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    per_date = dated.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    days = calendar.select(F.col(column).alias("order_date"), F.lit(True).alias("covered"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("orders"))), F.lit(0))

    counted = per_date.join(days, "order_date", "left").agg(
        total(F.col("covered")).alias("orders_covered"),
        total(F.col("covered").isNull() & F.col("order_date").isNotNull()).alias("orders_outside"),
        total(F.col("order_date").isNull()).alias("orders_undated"),
    )
    # Both sides are one row.
    return calendar_coverage(calendar, column).withColumn("_one", F.lit(1)).join(
        counted.withColumn("_one", F.lit(1)), "_one").drop("_one")


def in_calendar(date_col: Column | str, start=DEFAULT_START, end=DEFAULT_END) -> Column:
    """Predicate equal to an inner join with ``dim_date(start, end)`` on ``date_col``."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d.between(F.lit(_as_date(start)), F.lit(_as_date(end)))


def with_calendar(df: DataFrame, date_col: str = "order_date", attributes=("year",),
                  start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rows of ``df`` whose date lies in the calendar, with the requested attributes added.

    Equivalent to ``df.join(dim_date(start, end), df[date_col] == date)`` followed by a
    projection, but expressed as a filter that Parquet pushdown can use and as
    expressions that stay in generated code.
    """
    unknown = set(attributes) - set(CALENDAR_ATTRIBUTES)
    if unknown:
        raise ValueError(f"unknown calendar attributes: {sorted(unknown)}")
    return df.filter(in_calendar(date_col, start, end)).select(
        "*", *calendar_attributes(date_col, attributes)
    )
