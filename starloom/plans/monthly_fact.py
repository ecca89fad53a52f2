"""The published sales fact, kept current month by month.

Each run owns one partition of the fact, that of its month's orders, and replaces nothing else.
Repeating a run therefore adds nothing twice, and files of other months stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.model import FACT_COLUMNS, fact_sales
from starloom.session import scratch_dir
from starloom.sources.catalog import check_identifier, create_schema
from starloom.sources.tables import read_table


def load_months(order_headers: DataFrame) -> list[str | None]:
    """The months (``yyyy-MM``) with orders, ascending, then None if there are orders without a date."""
    months = order_headers.select(_month()).distinct().collect()
    return sorted((r[0] for r in months), key=lambda m: (m is None, m))


def _month():
    return F.date_format("order_date", "yyyy-MM").alias("load_month")


def load_month(order_headers: DataFrame, order_lines: DataFrame, table: str, location: str, month: str | None) -> None:
    """Write the fact rows of one month's orders into their partition of ``table``, which is created if missing.

    The month's range of order ids is looked up first, so that the scan of order lines skips what can't match.
    A month without order lines adds nothing.
    """
    spark = order_headers.sparkSession
    headers = order_headers.filter(_month().eqNullSafe(F.lit(month)))
    first, last = headers.agg(F.min("order_id"), F.max("order_id")).first()
    lines = order_lines.filter(F.col("order_id").between(first, last))
    rows = fact_sales(headers, lines).withColumn("load_month", F.lit(month).cast("string"))
    if not spark.catalog.tableExists(table):
        database, name = table.split(".")
        create_schema(spark, check_identifier(database))
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {database}.{check_identifier(name)} ({columns}) USING parquet PARTITIONED BY (load_month) LOCATION '{location}'")
    # Only partitions that the rows belong to are replaced.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(location)
    spark.catalog.recoverPartitions(table)


def sorted_by_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """``rows`` of orders laid down in one folder per ``load_month`` of their order, so that a run reads its month only.

    ``months`` has the pairs of ``order_id`` and ``load_month``; rows of other orders are left out.
    """
    spark, folder = rows.sparkSession, scratch_dir(rows.sparkSession, "by-month")
    dated = rows.join(months, "order_id").select(*rows.columns, "load_month")
    dated.hint("rebalance", "load_month").write.partitionBy("load_month").parquet(folder)
    return spark.read.schema(dated.schema).parquet(folder)


def fact_by_months(spark: SparkSession, folder: str, table: str = "gold_monthly.fact_sales") -> DataFrame:
    """Load every month's orders into a new published fact, repeat every run once, and read the fact back."""
    headers, lines = read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_lines")
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # the name only: the data of an external table stays
    location, months = scratch_dir(spark, "fact-by-months"), load_months(headers)
    lines = sorted_by_month(lines, headers.select("order_id", _month()).distinct())
    for month in months + months:
        load_month(headers, lines.filter(F.col("load_month").eqNullSafe(F.lit(month))), table, location, month)
    return spark.table(table).select(*FACT_COLUMNS, "load_month")
