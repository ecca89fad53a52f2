"""Cleaning, validation and quality reporting for the customer change feed.

A bronze feed row holds six raw text columns and its ``insert_timestamp``. Cleaning
is one projection of built-in expressions; the quality gate is one predicate; the
quality report is computed by two aggregations over the cleaned rows (per key, then
global), so a key carrying a large share of the rows is combined map-side before the
only shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_valid_email, parse_day_month_year, parse_timestamp, strip_spaces, title_case

KEY = "customer_id"
RAW_COLUMNS = ("customer_id", "first_name", "email", "city", "registration_date", "last_updated_ts")
CLEANED_COLUMNS = RAW_COLUMNS + ("insert_timestamp",)
# Attributes whose change makes a new Type 2 version, in report order.
TRACKED_COLUMNS = ("first_name", "email", "city", "registration_date", "last_updated_ts")
# The eleven quality metrics, in report order.
QUALITY_METRICS = (
    "rows_read",
    "null_keys",
    "duplicate_keys",
    "invalid_emails",
    "null_first_name",
    "null_email",
    "null_registration_date",
    "null_last_updated_ts",
    "future_dates",
    "rows_kept",
    "rows_rejected",
)
# Rejection reasons of the gate, in the order they are tested.
REJECT_REASONS = ("null_key", "null_first_name", "null_email", "invalid_email")


def as_timestamp(value) -> dt.datetime:
    """A UTC ``datetime`` from a ``datetime``, a ``date`` or ISO text; malformed text raises."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value).strip())
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def collected_times(df: DataFrame, column: str = "insert_timestamp") -> list[dt.datetime]:
    """The distinct times in ``column``, ascending, as UTC ``datetime`` values.

    Spark hands out collected timestamps in the zone of the driver's clock; counting
    microseconds keeps them independent of it.
    """
    rows = df.select(F.unix_micros(column).alias("at")).distinct().filter("at IS NOT NULL").orderBy("at").collect()
    return [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=r["at"]) for r in rows]


def stamp_arrival(df: DataFrame, at=None, column: str = "insert_timestamp") -> DataFrame:
    """Add the processing time (or the given ``at``) as ``column``."""
    value = F.current_timestamp() if at is None else F.lit(as_timestamp(at))
    return df.withColumn(column, value)


def rows_since(df: DataFrame, column: str = "insert_timestamp", since=None, until=None) -> DataFrame:
    """Rows with ``column`` strictly after ``since``; all rows when ``since`` is blank.

    ``until`` (inclusive) bounds the slice from above, for replaying a bronze table as
    it stood at an earlier run. Both bounds are plain comparisons, so they reach the
    Parquet scan as pushed filters.
    """
    out = df
    if since is not None and str(since).strip():
        out = out.filter(F.col(column) > F.lit(as_timestamp(since)))
    if until is not None:
        out = out.filter(F.col(column) <= F.lit(as_timestamp(until)))
    return out


def standardize(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven cleaned columns of each bronze row; no row is dropped and none raises.

    ``first_name`` loses leading and trailing spaces and is title-cased per word,
    ``email`` is lower-cased (not trimmed), ``registration_date`` is parsed from
    ``dd-MMM-yyyy`` and ``last_updated_ts`` from ``yyyy-MM-dd HH:mm:ss``; text that does
    not parse becomes NULL. ``customer_id``, ``city`` and ``insert_timestamp`` pass through,
    as do the ``keep`` columns, appended after them.
    """
    return bronze.select(
        F.col("customer_id"),
        title_case(strip_spaces("first_name")).alias("first_name"),
        F.lower("email").alias("email"),
        F.col("city"),
        parse_day_month_year("registration_date").alias("registration_date"),
        parse_timestamp("last_updated_ts").alias("last_updated_ts"),
        F.col("insert_timestamp"),
        *keep,
    )


def gate_condition() -> Column:
    """True for a row with a key, a first name and a valid email; never NULL."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("email").isNotNull()
        & F.coalesce(is_valid_email("email"), F.lit(False))
    )


def reject_reason() -> Column:
    """The first gate rule a cleaned row breaks, or NULL when it passes."""
    return (
        F.when(F.col("customer_id").isNull(), "null_key")
        .when(F.col("first_name").isNull(), "null_first_name")
        .when(F.col("email").isNull(), "null_email")
        .when(~is_valid_email("email"), "invalid_email")
    )


def quality_gate(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that pass the gate, repeats kept."""
    return cleaned.filter(gate_condition())


def quarantine(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows the gate rejects, each with ``reason``, the first rule it breaks."""
    return cleaned.select("*", reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_keys(df: DataFrame, keys=(KEY,)) -> DataFrame:
    """Keys found on more than one row with ``row_count``; NULL keys form one group."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def null_key_count(df: DataFrame, keys=(KEY,)) -> DataFrame:
    """One row, ``null_keys``: rows with a NULL in any key column."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.agg(F.count_if(any_null).alias("null_keys"))


def pattern_violations(df: DataFrame, column: str = "email") -> DataFrame:
    """One row, ``invalid_emails``: non-NULL values that fail the email pattern."""
    return df.agg(F.count_if(F.col(column).isNotNull() & ~is_valid_email(column)).alias("invalid_emails"))


def null_profile(df: DataFrame, columns=("first_name", "email", "registration_date", "last_updated_ts")) -> DataFrame:
    """One row per column, ``column`` and ``null_count``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column", "null_count")


def future_date_count(df: DataFrame, at=None, columns=("registration_date", "last_updated_ts")) -> DataFrame:
    """One row, ``future_dates``: rows where any of ``columns`` is strictly after ``at`` (default now)."""
    clock = F.current_timestamp() if at is None else F.lit(as_timestamp(at))
    future = reduce(lambda a, b: a | b, [F.col(c) > clock for c in columns])
    return df.agg(F.count_if(F.coalesce(future, F.lit(False))).alias("future_dates"))


def gate_summary(cleaned: DataFrame) -> DataFrame:
    """One row: ``rows_kept`` and ``rows_rejected`` by the quality gate."""
    return cleaned.agg(
        F.count_if(gate_condition()).alias("rows_kept"),
        (F.count(F.lit(1)) - F.count_if(gate_condition())).alias("rows_rejected"),
    )


# Metrics that count rows one by one.
ROW_METRICS = ("null_keys", "invalid_emails", "null_first_name", "null_email", "null_registration_date",
               "null_last_updated_ts", "future_dates", "rows_kept")


def _metric_flags(at: Column) -> dict[str, Column]:
    """Per-row 0/1 indicators whose sums give the row-level metrics."""
    future = (F.col("registration_date") > at) | (F.col("last_updated_ts") > at)
    flags = {
        "null_keys": F.col("customer_id").isNull(),
        "invalid_emails": F.col("email").isNotNull() & ~is_valid_email("email"),
        "null_first_name": F.col("first_name").isNull(),
        "null_email": F.col("email").isNull(),
        "null_registration_date": F.col("registration_date").isNull(),
        "null_last_updated_ts": F.col("last_updated_ts").isNull(),
        "future_dates": F.coalesce(future, F.lit(False)),
        "rows_kept": gate_condition(),
    }
    return {name: flag.cast("bigint") for name, flag in flags.items()}


def quality_metrics(cleaned: DataFrame, at=None, by: tuple[str, ...] = (), at_column: str | None = None) -> DataFrame:
    """All eleven quality metrics as columns, one row per group of ``by`` (one row if empty).

    ``at`` is the clock for ``future_dates`` (default: now); ``at_column`` takes the
    clock from a column instead, for per-file reports clocked at each file's arrival.
    Rows are first reduced per (group, key), which also yields ``duplicate_keys``.
    """
    if at_column is not None:
        clock = F.col(at_column)
    elif at is None:
        clock = F.current_timestamp()
    else:
        clock = F.lit(as_timestamp(at))
    return metric_totals(metrics_per_key(cleaned, clock, by), by)


def metrics_per_key(cleaned: DataFrame, clock: Column, by: tuple[str, ...] = (), *others: Column) -> DataFrame:
    """What ``metric_totals`` adds up: row-level metrics per (group, key).

    ``others`` are further aggregates of a key's rows, which also see each row's metrics by name.
    """
    flags = _metric_flags(clock)
    return cleaned.select("*", *[v.alias(k) for k, v in flags.items()]).groupBy(*by, KEY).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(k).alias(k) for k in flags], *others
    )


def metric_totals(per_key: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All eleven quality metrics, one row per group of ``by``, from those per (group, key)."""
    totals = per_key.groupBy(*by).agg(
        F.sum("_rows").alias("rows_read"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_keys"),
        *[F.sum(k).alias(k) for k in ROW_METRICS],
    )
    return totals.select(
        *by,
        *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in QUALITY_METRICS if m != "rows_rejected"],
        F.coalesce(F.col("rows_read") - F.col("rows_kept"), F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def quality_report(cleaned: DataFrame, at=None, by: tuple[str, ...] = (), at_column: str | None = None) -> DataFrame:
    """The quality metrics as rows: ``by`` columns, ``metric`` and ``value``."""
    wide = quality_metrics(cleaned, at, by, at_column)
    return wide.unpivot(list(by), list(QUALITY_METRICS), "metric", "value")


def quality_by_file(bronze_with_file: DataFrame, file_column: str = "feed_file") -> DataFrame:
    """The quality report per delivered file, clocked at the file's arrival time."""
    cleaned = standardize(bronze_with_file, keep=(file_column,))
    return quality_report(cleaned, by=(file_column,), at_column="insert_timestamp")


def rejections_by_file(bronze_with_file: DataFrame, file_column: str = "feed_file") -> DataFrame:
    """Per delivered file and gate rule: the rows rejected for that rule first.

    Columns: ``file_column``, ``landed_at``, ``reason``, ``rows_rejected``, the file's
    ``rows_read`` and ``rejected_share`` (rejected over read). One aggregation per file
    counts every reason at once; reasons with no rows are left out, so a clean file
    gives no rows.
    """
    cleaned = standardize(bronze_with_file, keep=(file_column,))
    reason = reject_reason()
    per_file = cleaned.groupBy(file_column, F.col("insert_timestamp").alias("landed_at")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(reason == F.lit(r)).alias(r) for r in REJECT_REASONS],
    )
    long = per_file.unpivot([file_column, "landed_at", "rows_read"], list(REJECT_REASONS), "reason", "rows_rejected")
    return long.filter(F.col("rows_rejected") > 0).select(
        file_column, "landed_at", "reason", "rows_rejected", "rows_read",
        (F.col("rows_rejected") / F.col("rows_read")).alias("rejected_share"),
    )


def latest_rows(bronze: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently ingested rows; ties by the raw columns, NULLs first."""
    order = [F.col("insert_timestamp").desc()] + [F.col(c).asc_nulls_first() for c in RAW_COLUMNS]
    return bronze.select(*CLEANED_COLUMNS).orderBy(*order).limit(n)


def stale_updates(gated: DataFrame) -> DataFrame:
    """Rows whose ``last_updated_ts`` is older than one an earlier arrival already carried.

    ``previous_max`` is the greatest update time over the same key's rows with an
    earlier ``insert_timestamp``. Rows are first reduced to one per (key, arrival), so
    the running maximum runs over arrivals, not rows, and a hot key stays cheap.
    """
    from pyspark.sql import Window

    rows = gated.filter(F.col("last_updated_ts").isNotNull()).select(KEY, "insert_timestamp", "last_updated_ts")
    per_arrival = rows.groupBy(KEY, "insert_timestamp").agg(F.max("last_updated_ts").alias("_max"))
    earlier = Window.partitionBy(KEY).orderBy("insert_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    running = per_arrival.select(KEY, "insert_timestamp", F.max("_max").over(earlier).alias("previous_max"))
    return (
        rows.join(running, [KEY, "insert_timestamp"])
        .filter(F.col("last_updated_ts") < F.col("previous_max"))
        .select(KEY, "insert_timestamp", "last_updated_ts", "previous_max")
    )
