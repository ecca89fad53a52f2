"""Published tables that are kept current: named dimensions, the monthly fact and the versioned star."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators import feed
from starloom.plans import monthly_fact, retail, versioned_star
from starloom.session import scratch_dir
from tests.compare import assert_same_rows

BRONZE = ", ".join(f"{c} string" for c in feed.RAW_COLUMNS) + ", insert_timestamp timestamp"


def _day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def _record(key, city, day, email="a@example.test"):
    """A made-up customer record."""
    return (key, "ann", email, city, "05-Mar-2021", f"2024-01-{day:02d} 08:00:00", _day(day))


ROWS = [_record("C1", "rome", 1), _record("C2", "oslo", 1), _record("C1", "bonn", 8), _record("C3", "lima", 8),
        _record("C1", "kyiv", 15), _record("C2", "oslo", 15, "not an address"), _record("C2", "bern", 22)]


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_repeated_months_replace_only_their_partition(spark):
    headers = spark.createDataFrame([(1, "a", dt.date(2024, 1, 5)), (2, "a", dt.date(2024, 2, 5)), (2, "a", dt.date(2024, 2, 5)), (3, "b", None),
                                     (4, "b", dt.date(2024, 3, 1))], "order_id long, customer_id string, order_date date")
    headers = headers.select("*", F.lit("Completed").alias("order_status"), F.lit(7).cast("long").alias("payment_id"), F.lit(9.0).alias("order_total"))
    lines = spark.createDataFrame([(10 + n, n, 5, 1, 2.0, 0.0, 2.0) for n in (1, 1, 2, 3, 5)], "order_item_id long, order_id long, product_id long, "
                                  "quantity int, unit_price double, discount_amount double, line_total double")
    table, location = "t_monthly.fact_sales", scratch_dir(spark, "t-monthly")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    months = monthly_fact.load_months(headers)
    assert months == ["2024-01", "2024-02", "2024-03", None]
    for month in months:
        monthly_fact.load_month(headers, lines, table, location, month)
    before, rows = _files(location), spark.table(table).collect()
    assert len(rows) == 5
    monthly_fact.load_month(headers, lines, table, location, "2024-02")
    after = _files(location)
    assert_same_rows(spark.table(table).collect(), rows)
    assert {f for f in before if "2024-02" not in f} == {f for f in after if "2024-02" not in f}
    assert all(after[f] == t for f, t in before.items() if "2024-02" not in f)


def test_month_run_reads_only_its_lines(spark):
    lines = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (3, 30), (4, 40)], "order_id long, order_item_id long")
    months = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, None)], "order_id long, load_month string")
    laid = monthly_fact.sorted_by_month(lines, months)
    for month, items in (("2024-01", [10]), ("2024-02", [20, 21]), (None, [30])):
        rows = laid.filter(F.col("load_month").eqNullSafe(F.lit(month)))
        assert sorted(r.order_item_id for r in rows.collect()) == items
    assert "PartitionFilters: [isnotnull(load_month" in laid.filter("load_month = '2024-02'")._jdf.queryExecution().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versioned_star_loses_no_sale(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    for _ in range(2):  # a rebuild replaces the tables
        sales = versioned_star.publish_versioned_star(spark, folder)
    columns = ["order_id", "order_item_id", "order_date", "line_total"]
    assert_same_rows(sales.select(*columns).collect(), retail.fact(spark, folder).select(*columns).collect())
    assert sales.filter((F.col("customer_key") == -1) != F.col("customer_since").isNull()).count() == 0
    known = sales.filter("customer_key > 0").groupBy("customer_city").agg(F.count("order_item_id").alias("lines"))
    assert_same_rows(known.collect(), retail.sales_by_customer_version_city(spark, folder).select("city", "lines").collect())
