"""Retail jobs over a folder of source tables: model builds, reports and audits.

Every function takes a session and the folder holding ``<table>.parquet`` datasets
and returns a lazy DataFrame; only the columns a job needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import audit, basket, customer_value, feed, model, reports, scd
from starloom.operators.calendar import DEFAULT_END, DEFAULT_START
from starloom.operators.topk import preview
from starloom.sources.tables import RETAIL_TABLES, feed_bronze, read_table


# A task that groups or sorts order lines gets about so many at most, however many there are.
LINES_PER_TASK = 1_000_000


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The line-grain sales fact."""
    return model.fact_sales(_t(spark, folder, "order_headers"), _t(spark, folder, "order_lines"))


def geography(spark: SparkSession, folder: str) -> DataFrame:
    """City with its state and country names."""
    return model.dim_geography(_t(spark, folder, "cities"), _t(spark, folder, "states"),
                               _t(spark, folder, "countries"))


def customer_star(spark: SparkSession, folder: str) -> DataFrame:
    """Star customer dimension."""
    return model.dim_customer_star(_t(spark, folder, "customers"), geography(spark, folder))


def product_star(spark: SparkSession, folder: str) -> DataFrame:
    """Star product dimension."""
    return model.dim_product_star(_t(spark, folder, "products"), _t(spark, folder, "brands"),
                                  _t(spark, folder, "subcategories"), _t(spark, folder, "categories"))


def fact_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with the category and brand of each line's product.

    Products join the lines before the headers do. The fact is then partitioned by order, so
    counting distinct orders needs no further shuffle of lines. A task's memory stays bounded as lines grow in number: products
    are what a task looks up, so lines need no sorting by product, and large tables are dealt over more tasks.
    """
    names = ("category_name", "brand_name")
    lines = _t(spark, folder, "order_lines")
    tasks = lines.count() // LINES_PER_TASK
    lines = lines.join(product_star(spark, folder).select("product_id", *names).hint("shuffle_hash"), "product_id")
    if tasks > spark.sparkContext.defaultParallelism:
        # A number that is asked for stays: adaptive execution would join small partitions into large ones, about one per core.
        lines = lines.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "order_id")
    return model.fact_sales(_t(spark, folder, "order_headers"), lines, line_columns=(*model.FACT_LINE_COLUMNS, *names))


def _place_args(spark, folder):
    return fact(spark, folder), _t(spark, folder, "customers"), geography(spark, folder)


def sales_by_country_fiscal_year(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Snowflake report: revenue, distinct orders and lines by customer country and fiscal year."""
    return reports.sales_by_country_fiscal_year(*_place_args(spark, folder), start, end)


def sales_by_state_fiscal_year(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Revenue, distinct orders and lines by country, state name and fiscal year."""
    return reports.sales_by_state_fiscal_year(*_place_args(spark, folder), start, end)


def approx_customers_by_country_year(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Estimated distinct buying customers per country and fiscal year."""
    return reports.approx_customers_by_country_year(*_place_args(spark, folder), start, end)


def running_revenue_by_country(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Monthly revenue per customer country with its running total."""
    return reports.running_revenue_by_country(*_place_args(spark, folder), start, end)


def sales_rollup_geography(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Revenue and distinct orders with country, state and city subtotals and a grand total."""
    return reports.sales_rollup_geography(*_place_args(spark, folder), start, end)


def sales_by_year_category(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Star report: orders, lines, units, revenue, discounts, mean line and date range by year and category."""
    return reports.sales_by_year_category(fact_with_products(spark, folder), start=start, end=end)


def category_revenue_growth(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Year-over-year revenue growth per category from the star report."""
    return reports.category_revenue_growth(sales_by_year_category(spark, folder, start, end))


def sales_by_brand_year(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Revenue, discounts, units and distinct orders by brand name and year."""
    return reports.sales_by_brand_year(fact_with_products(spark, folder), start=start, end=end)


def top_products_by_category(spark, folder, n=5, start=DEFAULT_START, end=DEFAULT_END):
    """The best-selling products by revenue within each category."""
    return reports.top_products_by_category(fact(spark, folder), product_star(spark, folder), n, start, end)


def approx_line_value_quantiles(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Approximate median, 90th and 99th percentile of line value per category."""
    return reports.approx_line_value_quantiles(fact(spark, folder), product_star(spark, folder), start, end)


def sales_by_month(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Monthly revenue, distinct orders, lines and units over the calendar."""
    return reports.sales_by_month(fact(spark, folder), start, end)


def sales_weekend_weekday(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Weekend against weekday revenue, orders, lines and selling days per year."""
    return reports.sales_weekend_weekday(fact(spark, folder), start, end)


def sales_by_iso_week(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Revenue and distinct orders by calendar year and ISO week."""
    return reports.sales_by_iso_week(fact(spark, folder), start, end)


def sales_by_order_status(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Revenue, distinct orders and lines by raw order status and year."""
    return reports.sales_by_order_status(fact(spark, folder), start, end)


def sales_by_payment_method(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Revenue and distinct orders by payment method, payment status and year."""
    return reports.sales_by_payment_method(fact(spark, folder), _t(spark, folder, "payments"), start, end)


def top_customers_by_revenue(spark, folder, n=100, start=DEFAULT_START, end=DEFAULT_END):
    """The customers with the highest revenue over the calendar, ranked."""
    return reports.top_customers_by_revenue(fact(spark, folder), n, start, end)


def sales_by_registration_year(spark, folder):
    """Buying customers, orders, lines and revenue by the year customers registered."""
    fact_rows = model.fact_sales(_t(spark, folder, "order_headers"), _t(spark, folder, "order_lines"),
                                 ("order_id", "customer_id"), ("order_item_id", "line_total"))
    return reports.sales_by_registration_year(fact_rows, _t(spark, folder, "customers"))


def order_total_reconciliation(spark, folder):
    """Orders whose recorded total disagrees with the sum of their lines."""
    return audit.order_total_reconciliation(_t(spark, folder, "order_headers"), _t(spark, folder, "order_lines"))


def orders_without_lines(spark, folder):
    """Orders that no line references, which every sales fact drops."""
    return audit.orders_without_lines(_t(spark, folder, "order_headers"), _t(spark, folder, "order_lines"))


def orphan_key_audit(spark, folder):
    """Per foreign key of the retail model: child rows, NULL keys and keys without a parent."""
    return audit.orphan_key_audit({name: _t(spark, folder, name) for name in RETAIL_TABLES})


def inactive_product_sales(spark, folder):
    """Lines, units and revenue of products flagged inactive."""
    return audit.inactive_product_sales(_t(spark, folder, "order_lines"), _t(spark, folder, "products"))


def customer_order_summary(spark, folder):
    """Per customer: first and last order date, distinct orders and revenue."""
    return audit.customer_order_summary(_t(spark, folder, "order_headers"), _t(spark, folder, "order_lines"))


def _customer_fact(spark, folder):
    return model.fact_sales(_t(spark, folder, "order_headers"), _t(spark, folder, "order_lines"),
                            ("order_id", "customer_id", "order_date"), ("line_total",))


def customer_month_snapshot(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Every customer's orders and revenue at each month's end, months without orders included."""
    return customer_value.customer_month_snapshot(_customer_fact(spark, folder), start, end)


def customer_rfm_scores(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Every buying customer scored from 1 to 5 on recency, frequency and revenue."""
    return customer_value.customer_rfm_scores(_customer_fact(spark, folder), start, end)


def monthly_cohort_retention(spark, folder):
    """Customers of each first-order-month cohort active in each later month."""
    return audit.monthly_cohort_retention(_t(spark, folder, "order_headers"))


def order_payment_mismatch(spark, folder):
    """Completed orders whose payment is missing or not completed."""
    return audit.order_payment_mismatch(_t(spark, folder, "order_headers"), _t(spark, folder, "payments"))


def product_pair_support(spark, folder, min_support=0.001, min_orders=2):
    """Product pairs bought in the same orders, with order counts and support."""
    return basket.product_pair_support(_t(spark, folder, "order_lines"), min_support, min_orders)


def order_lines_preview(spark, folder, n=5):
    """Any ``n`` rows of the order lines."""
    return preview(_t(spark, folder, "order_lines"), n)


def sales_by_customer_version_city(spark, folder):
    """Revenue and orders by the city where customers lived when they ordered, from the retail feed's history."""
    rows = feed.quality_gate(feed.standardize(feed_bronze(spark, folder, "retail_customer_feed")))
    return reports.sales_by_version_city(fact(spark, folder), scd.replay_scd2(rows))


def sales_report_reconciliation(spark, folder):
    """Every order line accounted for in both gold sales reports."""
    return audit.sales_report_reconciliation(
        _t(spark, folder, "order_lines"), _t(spark, folder, "order_headers"), _t(spark, folder, "customers"),
        geography(spark, folder), product_star(spark, folder))
