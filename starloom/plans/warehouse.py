"""Silver loads from CSV exports and the star and snowflake gold publications.

Silver tables are catalog tables over Parquet files; gold tables are materialised
joins and the calendar; gold views are live ``SELECT *`` views over silver. Every
publication replaces what was there, so rebuilding is idempotent. Each job returns a
small DataFrame describing what it published, with row counts read back from the
catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.calendar import DEFAULT_END, DEFAULT_START, dim_date, order_coverage
from starloom.operators.model import dim_customer_star, dim_geography, dim_product_star, fact_sales
from starloom.sources.catalog import (
    check_identifier,
    create_schema,
    overwrite_table,
    publish_table,
    publish_view,
    register_external,
)
from starloom.session import scratch_dir
from starloom.sources.tables import RETAIL_TABLES, read_table


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Batch scan of headed CSV; column types are inferred unless ``schema`` is given."""
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def load_csv_directory(spark: SparkSession, folder: str, database: str, location: str) -> DataFrame:
    """Replace one silver table per ``*.csv`` entry of ``folder`` and report each row count.

    Only names ending in lower-case ``.csv`` are loaded; the table is the name without
    that suffix and must be a plain identifier. Data lands below ``location``.
    """
    create_schema(spark, database)
    loaded = []
    for entry in list_entries(spark, folder):
        if not entry.endswith(".csv"):
            continue
        table = check_identifier(entry[: -len(".csv")])
        df = read_csv(spark, f"{folder.rstrip('/')}/{entry}")
        overwrite_table(df, f"{database}.{table}", f"{location.rstrip('/')}/{database}/{table}")
        loaded.append((table, spark.table(f"{database}.{table}").count()))
    return spark.createDataFrame(loaded, "table_name string, row_count bigint")


def register_silver(spark: SparkSession, folder: str, database: str, tables) -> None:
    """Expose ``<folder>/<table>.parquet`` datasets as silver tables, without copying."""
    for t in tables:
        register_external(spark, database, t, f"{folder.rstrip('/')}/{t}.parquet")


def _published(spark: SparkSession, database: str, objects: list[tuple[str, str]]) -> DataFrame:
    rows = [(name, kind, spark.table(f"{database}.{name}").count()) for name, kind in objects]
    return spark.createDataFrame(rows, "object_name string, object_kind string, row_count bigint")


def build_snowflake(spark: SparkSession, silver: str, gold: str, location: str,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Publish the snowflake layer: fact, geography and calendar tables, six views over silver."""
    def t(name: str) -> DataFrame:
        return spark.table(f"{silver}.{name}")

    create_schema(spark, gold)
    tables = {
        "fact_sales": fact_sales(t("order_headers"), t("order_lines")),
        "dim_geography": dim_geography(t("cities"), t("states"), t("countries")),
        "dim_date": dim_date(spark, start, end),
    }
    for name, df in tables.items():
        publish_table(spark, df, gold, name, location)
    views = {
        "dim_customer": "customers",
        "dim_brand": "brands",
        "dim_product": "products",
        "dim_payment": "payments",
        "dim_category": "categories",
        "dim_subcategory": "subcategories",
    }
    for name, source in views.items():
        publish_view(spark, gold, name, f"{silver}.{source}")
    return _published(spark, gold, [(n, "table") for n in tables] + [(n, "view") for n in views])


def star_tables(spark: SparkSession, t, start=DEFAULT_START, end=DEFAULT_END) -> dict[str, DataFrame]:
    """The four tables of the star layer by name; ``t`` returns a silver table for its name."""
    geography = dim_geography(t("cities"), t("states"), t("countries"))
    return {
        "fact_sales": fact_sales(t("order_headers"), t("order_lines")),
        "dim_customer": dim_customer_star(t("customers"), geography),
        "dim_product": dim_product_star(t("products"), t("brands"), t("subcategories"), t("categories")),
        "dim_date": dim_date(spark, start, end),
    }


def build_star(spark: SparkSession, silver: str, gold: str, location: str,
               start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Publish the star layer: fact, flattened customer and product dimensions, calendar, payment view."""
    create_schema(spark, gold)
    tables = star_tables(spark, lambda name: spark.table(f"{silver}.{name}"), start, end)
    for name, df in tables.items():
        publish_table(spark, df, gold, name, location)
    publish_view(spark, gold, "dim_payment", f"{silver}.payments")
    return _published(spark, gold, [(n, "table") for n in tables] + [("dim_payment", "view")])


def publish_from_folder(spark: SparkSession, folder: str, layer: str, location: str,
                        silver: str = "silver", gold: str | None = None,
                        start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Register a folder's Parquet tables as silver, then publish the ``star`` or ``snowflake`` layer."""
    register_silver(spark, folder, silver, RETAIL_TABLES)
    if layer == "star":
        return build_star(spark, silver, gold or "gold_star", location, start, end)
    if layer == "snowflake":
        return build_snowflake(spark, silver, gold or "gold_snowflake", location, start, end)
    raise ValueError(f"unknown layer {layer!r}")


def publish_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star layer over a folder's tables into a fresh location; report its objects."""
    return publish_from_folder(spark, folder, "star", scratch_dir(spark, "gold-star"))


def publish_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the snowflake layer over a folder's tables into a fresh location; report its objects."""
    return publish_from_folder(spark, folder, "snowflake", scratch_dir(spark, "gold-snowflake"))


def star_calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star layer's calendar, read it back by name and count the orders that it covers and misses."""
    publish_table(spark, dim_date(spark), "gold_star", "dim_date", scratch_dir(spark, "gold-calendar"))
    return order_coverage(read_table(spark, folder, "order_headers"), spark.table("gold_star.dim_date"))
