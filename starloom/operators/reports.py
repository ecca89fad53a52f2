"""Sales reports over the line-grain fact.

Every report restricts sales to the calendar (an inner join with the date dimension,
written as a pushed-down range filter plus calendar expressions). Revenue is always
the sum of ``line_total``; ``order_total`` is never summed. Distinct order counts are
exact. Reports that reach the customer geography first reduce the fact to one row per
(customer, period) with its distinct orders, so the join to the customer side moves
customers, not orders or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import parse_registration_date
from starloom.operators.calendar import DEFAULT_END, DEFAULT_START, with_calendar
from starloom.operators.model import customer_places
from starloom.operators.topk import ranked_top_n, top_n_per_group


def _customer_period_totals(fact: DataFrame, periods: tuple[str, ...], start, end) -> DataFrame:
    """Per (customer, period attributes): revenue, line count and distinct orders."""
    f = with_calendar(
        fact.select("order_id", "customer_id", "order_date", "order_item_id", "line_total"),
        "order_date", periods, start, end,
    )
    return f.groupBy("customer_id", *periods).agg(
        F.sum("line_total").alias("revenue"),
        F.count("order_item_id").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def _sales_by_place(fact, customers, geography, periods, start, end) -> DataFrame:
    """Per (customer, place, period): revenue, lines and distinct orders.

    An order belongs to one customer, so the distinct orders of a group of customers
    are the sum of each customer's distinct orders, and the join to the customer side
    moves one row per customer and period instead of orders or lines. Repeated customer
    rows are copies: they are counted once per customer and multiply revenue and lines
    (every matching combination counts, as in a join) but not the orders.
    """
    totals = _customer_period_totals(fact, periods, start, end)
    places = customer_places(customers, geography).groupBy(
        "customer_id", "city_name", "state_name", "country_name"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    return totals.join(places, "customer_id").select(
        "customer_id", *periods, "city_name", "state_name", "country_name",
        (F.col("revenue") * F.col("_copies")).alias("revenue"),
        (F.col("lines") * F.col("_copies")).alias("lines"),
        "orders",
    )


def sales_by_country_fiscal_year(fact, customers, geography, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Snowflake report: revenue, distinct orders and lines by country and fiscal year."""
    j = _sales_by_place(fact, customers, geography, ("fiscal_year",), start, end)
    return (
        j.groupBy("country_name", "fiscal_year")
        .agg(
            F.sum("revenue").alias("total_sales_amount"),
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.sum("lines").cast("bigint").alias("total_items"),
        )
        .orderBy("country_name", "fiscal_year")
    )


def sales_by_state_fiscal_year(fact, customers, geography, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, distinct orders and lines by country, state name and fiscal year."""
    j = _sales_by_place(fact, customers, geography, ("fiscal_year",), start, end)
    return j.groupBy("country_name", "state_name", "fiscal_year").agg(
        F.sum("revenue").alias("total_sales_amount"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("lines").cast("bigint").alias("total_items"),
    )


def approx_customers_by_country_year(fact, customers, geography, start=DEFAULT_START, end=DEFAULT_END,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per country and fiscal year (HyperLogLog++)."""
    j = _sales_by_place(fact, customers, geography, ("fiscal_year",), start, end)
    return j.groupBy("country_name", "fiscal_year").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def running_revenue_by_country(fact, customers, geography, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly revenue per country with its running total over the country's months."""
    j = _sales_by_place(fact, customers, geography, ("year_month",), start, end)
    monthly = j.groupBy("country_name", "year_month").agg(F.sum("revenue").alias("revenue"))
    w = (Window.partitionBy("country_name").orderBy("year_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def sales_rollup_geography(fact, customers, geography, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue and distinct orders with subtotals along country > state > city and a total.

    An order belongs to one customer and so to one city, so summing the customers'
    distinct orders at any rollup level counts distinct orders. Customers are summed per
    city first: the rollup copies each of its rows once per level.
    """
    places = ("country_name", "state_name", "city_name")
    cities = _sales_by_place(fact, customers, geography, (), start, end).groupBy(*places).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    rolled = cities.rollup(*places).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state")
             .when(F.col("_gid") == 3, "country").otherwise("total"))
    return rolled.select(level.alias("level"), "country_name", "state_name", "city_name", "revenue", "orders")


def _product_sales(fact, products_star, periods, start, end, line_cols) -> DataFrame:
    """Sales in the calendar with their product's names; without ``products_star`` the fact must carry them."""
    if products_star is None:
        names = ("category_name", "brand_name")
        return with_calendar(fact.select("order_id", "order_date", *names, *line_cols), "order_date", periods, start, end)
    f = with_calendar(fact.select("order_id", "order_date", "product_id", *line_cols), "order_date", periods, start, end)
    return f.join(products_star.select("product_id", "product_name", "category_name", "brand_name"), "product_id")


def sales_by_year_category(fact, products_star=None, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Star report by calendar year and category, sorted by year then revenue descending."""
    j = _product_sales(fact, products_star, ("year",), start, end,
                       ("order_item_id", "quantity", "line_total", "discount_amount"))
    return (
        j.groupBy("year", "category_name")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count("order_item_id").alias("total_items_sold"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("line_total").alias("total_sales"),
            F.sum("discount_amount").alias("total_discounts"),
            F.avg("line_total").alias("avg_line_total"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
        )
        .orderBy(F.col("year").asc(), F.col("total_sales").desc())
    )


def category_revenue_growth(year_category: DataFrame) -> DataFrame:
    """Year-over-year revenue growth per category from the year-by-category report."""
    cur = year_category.select("year", "category_name", F.col("total_sales").alias("revenue"))
    prev = year_category.select(
        (F.col("year") + 1).alias("year"), "category_name", F.col("total_sales").alias("previous_revenue")
    )
    out = cur.join(prev, ["year", "category_name"], "left")
    growth = F.when(F.col("previous_revenue") != 0,
                    (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue"))
    return out.select("year", "category_name", "revenue", "previous_revenue", growth.alias("growth"))


def sales_by_brand_year(fact, products_star=None, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, discounts, units and distinct orders by brand name (as stored) and year."""
    j = _product_sales(fact, products_star, ("year",), start, end, ("quantity", "line_total", "discount_amount"))
    return j.groupBy("brand_name", "year").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("discount_amount").alias("discounts"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_products_by_category(fact, products_star, n: int = 5, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Top ``n`` products by revenue within each category (ties by product id; NULL last).

    Product ids are unique, so revenue is summed per product before the product
    dimension is joined: the join moves products, not lines, and a best-selling
    product is combined map-side.
    """
    f = with_calendar(fact.select("order_date", "product_id", "line_total"), "order_date", (), start, end)
    revenue = f.groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    per_product = revenue.join(products_star.select("product_id", "product_name", "category_name"), "product_id")
    ranked = top_n_per_group(
        per_product, ["category_name"],
        [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], n,
    )
    return ranked.select("category_name", "rank", "product_id", "product_name", "revenue")


def approx_line_value_quantiles(fact, products_star, start=DEFAULT_START, end=DEFAULT_END,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``line_total`` per category (rank error <= n / accuracy)."""
    j = _product_sales(fact, products_star, (), start, end, ("line_total",))
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    return j.groupBy("category_name").agg(q.alias("_q")).select(
        "category_name",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _calendar_sales(fact, attributes, start, end, extra=()) -> DataFrame:
    cols = ("order_id", "order_date", "order_item_id", "quantity", "line_total") + tuple(extra)
    return with_calendar(fact.select(*dict.fromkeys(cols)), "order_date", attributes, start, end)


def sales_by_month(fact, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, distinct orders, lines and units per ``yyyy-MM`` month."""
    return _calendar_sales(fact, ("year_month",), start, end).groupBy("year_month").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def sales_weekend_weekday(fact, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Weekend against weekday revenue, orders, lines and selling days per year.

    An order has one date, so the distinct orders of single days add up.
    """
    per_day = _calendar_sales(fact, (), start, end).groupBy("order_date").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
    )
    return with_calendar(per_day, "order_date", ("year", "is_weekend"), start, end).groupBy("year", "is_weekend").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("days_with_sales"),
    )


def sales_by_iso_week(fact, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue and distinct orders per calendar year and ISO week number."""
    return _calendar_sales(fact, ("year", "week_of_year"), start, end).groupBy("year", "week_of_year").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def sales_by_order_status(fact, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, distinct orders and lines per raw order status and year."""
    f = _calendar_sales(fact, ("year",), start, end, ("order_status",))
    return f.groupBy("order_status", "year").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
    )


def sales_by_payment_method(fact, payments, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue and distinct orders per payment method, payment status and year.

    An order carries one payment, so lines are first reduced to one row per (payment,
    year) with its distinct orders, and the join to the payments moves payments, not
    lines. Repeated payment rows multiply revenue (every matching combination counts,
    as in a join) but not the orders.
    """
    f = _calendar_sales(fact, ("year",), start, end, ("payment_id",)).filter(F.col("payment_id").isNotNull())
    per_payment = f.groupBy("payment_id", "year").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    pay = payments.groupBy("payment_id", "payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    j = per_payment.join(pay, "payment_id")
    return j.groupBy("payment_method", "payment_status", "year").agg(
        F.sum(F.col("revenue") * F.col("_copies")).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def top_customers_by_revenue(fact, n: int = 100, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The ``n`` customers with the highest revenue, ranked (ties by customer id)."""
    f = _calendar_sales(fact, (), start, end, ("customer_id",)).filter(F.col("customer_id").isNotNull())
    per_customer = f.groupBy("customer_id").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    ranked = ranked_top_n(per_customer, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()], n)
    return ranked.select("rank", "customer_id", "revenue", "orders")


def sales_by_registration_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers, distinct orders, lines and revenue by the year customers registered.

    A customer's registration day is the earliest one that parses among its rows
    (``M/d/yyyy`` or ``yyyy-MM-dd``), so repeated customer rows count once. Orders of a
    NULL or unknown customer, and customers whose date does not parse, fall under a
    NULL year, so the years add up to the whole fact. The fact is first reduced to one
    row per customer (its distinct orders deduplicated per (customer, order) before
    the shuffle on the customer), so a customer holding a large share of the orders
    reaches the join as one row.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
        F.sum("line_total").alias("revenue"),
    )
    registered = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(parse_registration_date("registration_date")).alias("registered_on"))
    )
    return (
        per_customer.join(registered, "customer_id", "left")
        .groupBy(F.year("registered_on").alias("registration_year"))
        .agg(
            F.count("customer_id").alias("buying_customers"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )


def sales_by_version_city(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines by the city of the customer version valid when the order's day began (UTC).

    Sales without a customer, a date or a version valid then drop out. An order has one
    customer and one date, so the fact is reduced to those before the history is joined:
    a customer with many orders and many versions meets them once per day.
    """
    per_day = fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
    )
    day = F.timestamp_seconds(F.unix_date("order_date") * F.lit(86_400).cast("long"))
    valid = (F.col("effective_from") <= day) & (F.col("effective_to").isNull() | (F.col("effective_to") > day))
    versions = history.select("customer_id", "city", "effective_from", "effective_to")
    return per_day.join(versions, "customer_id").filter(valid).groupBy("city").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))
