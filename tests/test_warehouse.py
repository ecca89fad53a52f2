"""CSV silver loads, gold publications and plan shape of the reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starloom.operators.calendar import calendar_coverage, date_spine, dim_date
from starloom.operators import reports
from starloom.plans import retail
from starloom.plans.warehouse import load_csv_directory


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_directory_load_replaces_and_ignores_other_names(spark, tmp_path):
    folder = str(tmp_path / "exports")
    _write(folder, "brands.csv", "brand_id,brand_name\n1,Acme\n2,acme\n2,acme\n")
    _write(folder, "notes.CSV", "x\n1\n")
    _write(folder, "readme.txt", "not data\n")
    first = {r.table_name: r.row_count for r in load_csv_directory(spark, folder, "t_silver", str(tmp_path / "w")).collect()}
    again = {r.table_name: r.row_count for r in load_csv_directory(spark, folder, "t_silver", str(tmp_path / "w")).collect()}
    assert first == again == {"brands": 3}
    assert dict(spark.table("t_silver.brands").dtypes) == {"brand_id": "int", "brand_name": "string"}


def test_csv_directory_load_rejects_invalid_names(spark, tmp_path):
    folder = str(tmp_path / "bad")
    _write(folder, "order-lines.csv", "a\n1\n")
    with pytest.raises(ValueError):
        load_csv_directory(spark, folder, "t_silver_bad", str(tmp_path / "w"))


def test_calendar(spark):
    cov = calendar_coverage(dim_date(spark)).first()
    assert cov.total_days == 1096 and str(cov.first_date) == "2024-01-01" and str(cov.last_date) == "2026-12-31"
    row = dim_date(spark, "2024-12-30", "2024-12-30").first()
    assert (row.year, row.week_of_year, row.day_of_week, row.is_weekend) == (2024, 1, 2, False)
    with pytest.raises(ValueError):
        date_spine(spark, "2025-01-02", "2025-01-01")


def test_every_calendar_attribute(spark):
    for row in dim_date(spark, "2023-12-30", "2028-03-01").collect():
        d = row.date
        weekend, month_end = d.isoweekday() > 5, (d + dt.timedelta(days=1)).day == 1
        assert row.asDict() == {
            "date": d, "year": d.year, "month": d.month, "month_name": d.strftime("%B"), "month_short": d.strftime("%b"),
            "quarter": (d.month + 2) // 3, "day_of_week": d.isoweekday() % 7 + 1, "day_of_week_name": d.strftime("%A"),
            "day_of_week_short": d.strftime("%a"), "day_of_month": d.day, "day_of_year": d.timetuple().tm_yday,
            "week_of_year": d.isocalendar().week, "fiscal_year": d.year, "fiscal_quarter": (d.month + 2) // 3,
            "is_weekend": weekend, "is_weekday": not weekend, "is_first_day_of_month": d.day == 1,
            "is_last_day_of_month": month_end, "year_month": d.strftime("%Y-%m"),
        }


def test_reports_come_sorted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sales = [(r.year, -r.total_sales) for r in retail.sales_by_year_category(spark, folder).collect()]
    places = [(r.country_name, r.fiscal_year) for r in retail.sales_by_country_fiscal_year(spark, folder).collect()]
    assert sales == sorted(sales) and places == sorted(places)


@pytest.mark.parametrize("job", [retail.sales_by_year_category, retail.sales_by_brand_year])
def test_product_reports_shuffle_lines_twice_at_most(spark, data_dir, job):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not [line for line in shuffles if "year" in line and "order_id" in line]


def test_weekend_report_does_not_copy_sales(spark, data_dir):
    df = retail.sales_weekend_weekday(spark, os.path.join(data_dir, "sf0.001"))
    assert "Expand" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [retail.sales_by_year_category, retail.sales_by_country_fiscal_year,
                                 retail.sales_rollup_geography, retail.product_pair_support])
def test_report_plans_have_no_python_or_cartesian(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_calendar_filter_reaches_the_scan(spark, data_dir):
    df = retail.sales_by_month(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2024-01-01), LessThanOrEqual(order_date," in plan


def test_gold_rebuilds_are_idempotent(spark, data_dir):
    from starloom.plans.warehouse import publish_snowflake, publish_star

    folder = os.path.join(data_dir, "sf0.001")
    for publish in (publish_star, publish_snowflake):
        first = sorted(tuple(r) for r in publish(spark, folder).collect())
        second = sorted(tuple(r) for r in publish(spark, folder).collect())
        assert first == second


def test_star_and_snowflake_revenue_agree_without_orphans(spark):
    """Both reports sum the same lines when every key has its parent (made-up rows)."""
    from pyspark.sql import functions as F

    from starloom.operators import model

    headers = spark.createDataFrame(
        [(1, "A", "2024-03-01", "Completed", 10, 5.0), (2, "B", "2025-07-04", "Shipped", 11, 7.0)],
        "order_id bigint, customer_id string, order_date string, order_status string, payment_id bigint, "
        "order_total double").withColumn("order_date", F.to_date("order_date"))
    lines = spark.createDataFrame(
        [(1, 1, 100, 1, 2.0, 0.0, 2.0), (2, 1, 101, 2, 1.5, 0.0, 3.0), (3, 2, 100, 1, 7.0, 0.5, 6.5)],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double, "
        "discount_amount double, line_total double")
    customers = spark.createDataFrame([("A", 1), ("B", 2)], "customer_id string, city_id bigint")
    cities = spark.createDataFrame([(1, "Lyon", 1), (2, "Oslo", 2)], "city_id bigint, city_name string, state_id bigint")
    states = spark.createDataFrame([(1, "Rhone", 1), (2, "Oslo", 2)], "state_id bigint, state_name string, country_id bigint")
    countries = spark.createDataFrame([(1, "France"), (2, "Norway")], "country_id bigint, country_name string")
    products = spark.createDataFrame([(100, "p", 1, 1, 2.0, True), (101, "q", 1, 1, 1.5, False)],
                                     "product_id bigint, product_name string, subcategory_id bigint, brand_id bigint, "
                                     "unit_price double, is_active boolean")
    brands = spark.createDataFrame([(1, "b", None)], "brand_id bigint, brand_name string, brand_description string")
    subcategories = spark.createDataFrame([(1, "s", 1)], "subcategory_id bigint, subcategory_name string, category_id bigint")
    categories = spark.createDataFrame([(1, "c", None)], "category_id bigint, category_name string, category_description string")
    fact = model.fact_sales(headers, lines)
    geo = model.dim_geography(cities, states, countries)
    snow = reports.sales_by_country_fiscal_year(fact, customers, geo).agg(F.sum("total_sales_amount")).first()[0]
    star = reports.sales_by_year_category(fact, model.dim_product_star(products, brands, subcategories, categories)) \
        .agg(F.sum("total_sales")).first()[0]
    assert snow == star == 11.5


def test_per_category_top_k_limits_before_the_shuffle(spark, data_dir):
    df = retail.top_products_by_category(spark, os.path.join(data_dir, "sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_sales_follow_the_customer_version_of_their_day(spark):
    history = spark.sql("""SELECT * FROM VALUES
        ('C1', 'rome', TIMESTAMP '2024-01-01 09:00:00', TIMESTAMP '2024-02-01 00:00:00'),
        ('C1', 'oslo', TIMESTAMP '2024-02-01 00:00:00', NULL), ('C2', NULL, TIMESTAMP '2024-01-01 00:00:00', NULL)
        AS t(customer_id, city, effective_from, effective_to)""")
    fact = spark.sql("""SELECT * FROM VALUES (1, 'C1', DATE '2024-01-01', 10, 1.0D), (2, 'C1', DATE '2024-01-31', 11, 2.0D),
        (2, 'C1', DATE '2024-01-31', NULL, 3.0D), (3, 'C1', DATE '2024-02-01', 12, 4.0D), (4, 'C2', DATE '2024-03-01', 13, NULL),
        (5, NULL, DATE '2024-03-01', 14, 5.0D), (6, 'C2', NULL, 15, 6.0D), (7, 'C3', DATE '2024-03-01', 16, 7.0D)
        AS t(order_id, customer_id, order_date, order_item_id, line_total)""")
    got = {tuple(r) for r in reports.sales_by_version_city(fact, history).collect()}
    assert got == {("rome", 5.0, 1, 1), ("oslo", 4.0, 1, 1), (None, None, 1, 1)}


def test_sales_by_version_city_over_tables(spark, data_dir):
    assert retail.sales_by_customer_version_city(spark, os.path.join(data_dir, "sf0.001")).count() > 1
