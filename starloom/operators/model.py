"""The retail model: the line-grain sales fact and the flattened dimensions.

All joins are inner equi-joins, so orphan and NULL keys drop out, and repeated rows
on either side multiply as a relational join does. Join strategy is left to Spark:
small hierarchies (cities, states, countries, brands, categories) are broadcast by
the size check of adaptive execution, the large sides shuffle on the key, and a hot
key on the fact side is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FACT_HEADER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "payment_id", "order_total")
FACT_LINE_COLUMNS = ("order_item_id", "product_id", "quantity", "unit_price", "discount_amount", "line_total")
FACT_COLUMNS = FACT_HEADER_COLUMNS + FACT_LINE_COLUMNS

GEOGRAPHY_COLUMNS = ("city_id", "city_name", "state_name", "country_name")
CUSTOMER_STAR_COLUMNS = (
    "customer_id", "customer_name", "email", "phone", "registration_date",
    "city_name", "state_name", "country_name",
)
PRODUCT_STAR_COLUMNS = (
    "product_id", "product_name", "unit_price", "is_active", "brand_name", "brand_description",
    "subcategory_name", "category_name", "category_description",
)


def fact_sales(order_headers: DataFrame, order_lines: DataFrame,
               header_columns=FACT_HEADER_COLUMNS, line_columns=FACT_LINE_COLUMNS) -> DataFrame:
    """One row per matching (header, line) pair: header columns then line columns.

    ``order_total`` is carried unchanged on every line of its order and is not a
    measure to add up; revenue is ``line_total``. Callers may narrow either column
    list to what a report reads, so the scans prune the rest.
    """
    headers = order_headers.select(*dict.fromkeys(("order_id",) + tuple(header_columns)))
    lines = order_lines.select("order_id", *[c for c in line_columns if c != "order_id"])
    out = [*dict.fromkeys(tuple(header_columns) + tuple(line_columns))]
    return headers.join(lines, "order_id").select(*out)


def dim_geography(cities: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """City with its state and country names; cities without a state or country drop out."""
    return (
        cities.select("city_id", "city_name", "state_id")
        .join(states.select("state_id", "state_name", "country_id"), "state_id")
        .join(countries.select("country_id", "country_name"), "country_id")
        .select(*GEOGRAPHY_COLUMNS)
    )


def dim_customer_star(customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Star customer dimension: customer attributes with city, state and country names."""
    return (
        customers.select("customer_id", "customer_name", "email", "phone", "registration_date", "city_id")
        .join(geography, "city_id")
        .select(*CUSTOMER_STAR_COLUMNS)
    )


def customer_places(customers: DataFrame, geography: DataFrame) -> DataFrame:
    """``customer_id`` with its place names, one row per customer row (copies kept)."""
    return (
        customers.select("customer_id", "city_id")
        .join(geography, "city_id")
        .select("customer_id", "city_name", "state_name", "country_name")
    )


def dim_product_star(products: DataFrame, brands: DataFrame, subcategories: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Star product dimension: product with brand, subcategory and category attributes.

    The small hierarchy (subcategory -> category) is flattened first, then joined
    once to the products together with the brands.
    """
    subcategory_tree = (
        subcategories.select("subcategory_id", "subcategory_name", "category_id")
        .join(categories.select("category_id", "category_name", "category_description"), "category_id")
    )
    return (
        products.select("product_id", "product_name", "unit_price", "is_active", "brand_id", "subcategory_id")
        .join(brands.select("brand_id", "brand_name", "brand_description"), "brand_id")
        .join(subcategory_tree, "subcategory_id")
        .select(*PRODUCT_STAR_COLUMNS)
    )
