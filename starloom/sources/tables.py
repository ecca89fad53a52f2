"""Reading the source tables of a warehouse folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Reads are
lazy; each job selects only the columns it needs, so the scans prune columns and
receive pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RETAIL_TABLES = (
    "countries",
    "states",
    "cities",
    "categories",
    "subcategories",
    "brands",
    "products",
    "customers",
    "order_headers",
    "order_lines",
    "payments",
)

FEED_RAW_COLUMNS = ("customer_id", "first_name", "email", "city", "registration_date", "last_updated_ts")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full, lazy scan of table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feed_bronze(spark: SparkSession, folder: str, table: str = "customer_feed") -> DataFrame:
    """The customer change feed as a bronze table.

    Each delivered record keeps its six raw text columns; the time its drop landed
    becomes ``insert_timestamp``, the arrival stamp that bronze ingestion gives it.
    """
    feed = read_table(spark, folder, table)
    return feed.select(*FEED_RAW_COLUMNS, F.col("landed_at").alias("insert_timestamp"))
