"""Integrity audits and customer analytics over the retail model.

These read the normalised tables directly. Each is a handful of joins and
aggregations; where a measure is additive it is reduced per key before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.calendar import DEFAULT_END, DEFAULT_START

# The foreign keys of the retail model: (child table, column, parent table, parent key).
RETAIL_FOREIGN_KEYS = (
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "payment_id", "payments", "payment_id"),
    ("customers", "city_id", "cities", "city_id"),
    ("cities", "state_id", "states", "state_id"),
    ("states", "country_id", "countries", "country_id"),
    ("products", "subcategory_id", "subcategories", "subcategory_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("subcategories", "category_id", "categories", "category_id"),
)


def order_total_reconciliation(order_headers: DataFrame, order_lines: DataFrame,
                               tolerance: float = 0.005) -> DataFrame:
    """Orders whose recorded total disagrees with the sum of their lines.

    Lines are summed per order before the join, so the join is one-to-one on
    ``order_id``; repeated header rows are copies and collapse to one.
    """
    headers = order_headers.groupBy("order_id").agg(F.first("order_total", ignorenulls=False).alias("header_total"))
    lines = order_lines.groupBy("order_id").agg(F.sum("line_total").alias("lines_total"))
    j = headers.join(lines, "order_id")
    diff = F.col("header_total") - F.col("lines_total")
    return (
        j.select("order_id", "header_total", "lines_total", diff.alias("difference"))
        .filter(F.col("difference").isNull() | (F.abs(F.col("difference")) > tolerance))
    )


def orders_without_lines(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct header rows that no order line references.

    The lines are reduced to distinct order ids map-side first, so an order with very
    many lines costs one row in the shuffle.
    """
    return (
        order_headers.select("order_id", "customer_id", "order_date", "order_status", "order_total")
        .join(order_lines.select("order_id").distinct(), "order_id", "left_anti")
        .dropDuplicates(["order_id"])
    )


def foreign_key_audit(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                      relationship: str) -> DataFrame:
    """``child_rows``, ``null_rows`` and ``orphan_rows`` of one foreign key.

    Child rows are counted per key before the lookup, so a key carried by a large
    share of the rows is combined map-side and reaches the join as a single row; the
    join is then one-to-one and both sides arrive partitioned on the key.
    """
    per_key = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_k")).distinct().withColumn("_found", F.lit(True))
    j = per_key.join(keys, "_k", "left")

    def total(condition=None):
        rows = F.col("_n") if condition is None else F.when(condition, F.col("_n"))
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return j.agg(
        F.lit(relationship).alias("relationship"),
        total().alias("child_rows"),
        total(F.col("_k").isNull()).alias("null_rows"),
        total(F.col("_k").isNotNull() & F.col("_found").isNull()).alias("orphan_rows"),
    )


def orphan_key_audit(tables: dict[str, DataFrame], foreign_keys=RETAIL_FOREIGN_KEYS) -> DataFrame:
    """One row per foreign key: all child rows, NULL keys and keys without a parent."""
    parts = [
        foreign_key_audit(tables[child], col, tables[parent], pkey, f"{child}.{col}")
        for child, col, parent, pkey in foreign_keys
    ]
    return reduce(DataFrame.unionByName, parts)


def inactive_product_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue of products flagged inactive (NULL is not inactive)."""
    per_product = order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
    )
    inactive = products.filter(F.col("is_active") == F.lit(False)).select("product_id", "product_name")
    return inactive.join(per_product, "product_id").select("product_id", "product_name", "lines", "units", "revenue")


def customer_order_summary(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per customer: first and last order date, distinct orders, and revenue of their lines.

    Lines are summed per order first; each header row then takes its order's sum (a
    header row pairs with all of its lines, as in the fact), and one aggregation by
    customer yields every measure. Orders without lines keep their dates and count.
    """
    headers = order_headers.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    line_sums = order_lines.groupBy("order_id").agg(F.sum("line_total").alias("_rev"))
    return headers.join(line_sums, "order_id", "left").groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("revenue"),
    )


def monthly_cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort active in each later month."""
    h = order_headers.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = h.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    counts = (
        active.join(first, "customer_id")
        .groupBy("cohort", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset", "cohort_size", "active_customers"
    )


def order_payment_mismatch(order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed orders whose payment is missing or not completed, with the issue found."""
    completed = F.lower(F.trim(F.col("order_status"))) == "completed"
    orders = order_headers.filter(completed).select("order_id", "payment_id").distinct()
    pay = payments.groupBy("payment_id").agg(
        F.min("payment_status").alias("payment_status"),
        F.max((F.lower(F.trim(F.col("payment_status"))) == "completed").cast("int")).alias("_ok"),
    )
    j = orders.join(pay, "payment_id", "left")
    issue = (
        F.when(F.col("payment_id").isNull(), "no_payment_id")
        .when(F.col("_ok").isNull(), "missing_payment")
        .when(F.col("_ok") == 0, "status_mismatch")
    )
    return j.select("order_id", "payment_id", "payment_status", issue.alias("issue")).filter(F.col("issue").isNotNull())



def sales_report_reconciliation(order_lines: DataFrame, order_headers: DataFrame, customers: DataFrame, geography: DataFrame,
                                products_star: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """What becomes of every order line in the reports by country and year and by year and category.

    Per ``report`` a line has one ``outcome``, the first that applies: ``no_order``, ``no_date``, ``outside_calendar``, then
    ``no_customer`` and ``no_place`` or else ``no_product``, and ``reported``. The outcome ``multiplied`` holds what a report counts
    again because header or customer rows repeat; rows of one order or customer are taken as copies. ``lines`` are
    rows and ``revenue`` sums their ``line_total``.

    Lines are first summed per order and product, so the joins move orders, not lines.
    """
    sums = order_lines.groupBy("order_id", "product_id").agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    orders = order_headers.groupBy("order_id").agg(
        F.count("*").alias("header_rows"), F.max("order_date").alias("order_date"), F.max("customer_id").alias("customer_id"))
    places = geography.select("city_id", F.lit(True).alias("placed"))
    buyers = customers.groupBy("customer_id").agg(F.count("*").alias("customer_rows"), F.max("city_id").alias("city_id"))
    buyers = buyers.join(places, "city_id", "left").drop("city_id")
    sold = products_star.select("product_id", F.lit(True).alias("known_product"))
    rows = sums.join(orders, "order_id", "left").join(buyers, "customer_id", "left").join(sold, "product_id", "left")

    dated = (F.when(F.col("header_rows").isNull(), "no_order").when(F.col("order_date").isNull(), "no_date")
             .when(~F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")), "outside_calendar"))
    by_country = dated.when(F.col("customer_rows").isNull(), "no_customer").when(F.col("placed").isNull(), "no_place").otherwise("reported")
    by_category = dated.when(F.col("known_product").isNull(), "no_product").otherwise("reported")
    found = [entry for report, outcome, times in (
        ("country_year", by_country, F.col("header_rows") * F.col("customer_rows")), ("year_category", by_category, F.col("header_rows")))
        for entry in (
            F.struct(F.lit(report).alias("report"), outcome.alias("outcome"), F.lit(1).cast("long").alias("times")),
            F.struct(F.lit(report).alias("report"), F.lit("multiplied").alias("outcome"),
                     F.when(outcome == "reported", times - 1).otherwise(0).alias("times")))]
    each = rows.select("lines", "revenue", F.inline(F.array(*found))).filter("times > 0")
    return each.groupBy("report", "outcome").agg(F.sum(F.col("lines") * F.col("times")).alias("lines"),
                                                 F.sum(F.col("revenue") * F.col("times")).alias("revenue"))
