"""A star schema whose fact points to the customer version that was valid at the sale.

Dimension rows get surrogate keys as they are written, from the task that writes them and their place in it, so numbering
needs no sort. Both dimensions have an unknown member, to which sales without a match point: no sale is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import feed, scd
from starloom.plans.retail import fact, product_star
from starloom.session import scratch_dir
from starloom.sources.catalog import publish_table
from starloom.sources.tables import feed_bronze

UNKNOWN = -1


def with_surrogate_keys(dimension: DataFrame, key: str) -> DataFrame:
    """``dimension`` with a positive, unique ``key`` and one more row for the unknown member, NULL but for its key.

    Keys are settled once the result is written; they differ from build to build.
    """
    numbered = dimension.select((F.monotonically_increasing_id() + 1).alias(key), "*")
    unknown = dimension.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} bigint")
    return numbered.unionByName(unknown, allowMissingColumns=True)


def keyed_fact(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every row of ``sales`` with its ``customer_key`` and ``product_key``.

    A customer version is valid for a sale if it had started when the order's day began (UTC) and not ended by then. It is looked
    up once per customer and day, so a customer with many orders and many versions doesn't multiply.
    """
    days = sales.select("customer_id", "order_date").distinct()
    day = F.timestamp_seconds(F.unix_date("order_date") * F.lit(86_400).cast("long"))
    valid = (F.col("effective_from") <= day) & (F.col("effective_to").isNull() | (F.col("effective_to") > day))
    versions = customers.select("customer_key", "customer_id", "effective_from", "effective_to")
    valid_on = days.join(versions, "customer_id").filter(valid).select("customer_id", "order_date", "customer_key")
    joined = sales.join(valid_on, ["customer_id", "order_date"], "left").join(products.select("product_id", "product_key"), "product_id", "left")
    return joined.select(*sales.columns, *[F.coalesce(k, F.lit(UNKNOWN).cast("long")).alias(k) for k in ("customer_key", "product_key")])


def publish_versioned_star(spark: SparkSession, folder: str, database: str = "gold_star_versions") -> DataFrame:
    """Publish both dimensions and the fact from a folder's tables; return the sales with what their keys point to."""
    location = scratch_dir(spark, "versioned-star")
    rows = feed.quality_gate(feed.standardize(feed_bronze(spark, folder, "retail_customer_feed")))
    publish_table(spark, with_surrogate_keys(scd.replay_scd2(rows), "customer_key"), database, "dim_customer", location)
    publish_table(spark, with_surrogate_keys(product_star(spark, folder), "product_key"), database, "dim_product", location)
    customers, products = spark.table(f"{database}.dim_customer"), spark.table(f"{database}.dim_product")
    publish_table(spark, keyed_fact(fact(spark, folder), customers, products), database, "fact_sales", location)
    return sales_with_dimensions(spark, database)


def sales_with_dimensions(spark: SparkSession, database: str) -> DataFrame:
    """The published fact joined to both dimensions by key: exactly one row per sale."""
    customers = spark.table(f"{database}.dim_customer").select(
        "customer_key", F.col("city").alias("customer_city"), F.col("effective_from").alias("customer_since"))
    products = spark.table(f"{database}.dim_product").select("product_key", "product_name", "category_name")
    return spark.table(f"{database}.fact_sales").join(customers, "customer_key").join(products, "product_key").select(
        "order_id", "order_item_id", "order_date", "line_total", "customer_key", "product_key", "customer_city", "customer_since",
        "product_name", "category_name")
