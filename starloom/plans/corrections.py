"""Corrections of customer data that is already stored: erasing customers and withdrawing a faulty drop.

Bronze is kept by the UTC day on which its rows arrived, dimensions by a hash of the customer id. A correction
reads keys to find the partitions that it concerns, and rewrites only these. Both jobs can be repeated: what is
already corrected is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.feed import KEY, quality_gate, standardize
from starloom.operators.scd import HISTORY_COLUMNS, replay_scd1, replay_scd2
from starloom.session import scratch_dir
from starloom.sources.partitioned import PartitionedTable
from starloom.sources.tables import feed_bronze

DAY, PART = "landed_on", "part"
# How many partitions a dimension has. More make a correction of few customers cheaper, and files smaller.
PARTS = 32
REMOVALS = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"


def landing_day(column: str = "insert_timestamp") -> Column:
    """The UTC day of a time as ``yyyy-MM-dd``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int")).cast("string")


def customer_part(parts: int = PARTS) -> Column:
    """The partition that holds all rows of a customer."""
    return F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("string")


def store_customers(bronze: DataFrame, database: str, root: str, tables=("bronze", "type1", "type2")) -> dict[str, PartitionedTable]:
    """Store bronze and the dimensions that its batches lead to as ``tables`` of ``database``, with data below ``root``.

    Earlier tables of these names give way; their files stay.
    """
    spark, rows = bronze.sparkSession, quality_gate(standardize(bronze))
    content = {"bronze": (DAY, lambda: bronze.withColumn(DAY, landing_day())),
               "type1": (PART, lambda: replay_scd1(rows).withColumn(PART, customer_part())),
               "type2": (PART, lambda: replay_scd2(rows).withColumn(PART, customer_part()))}
    stored = {}
    for name in tables:
        column, made = content[name]
        stored[name] = PartitionedTable(spark, database, name, f"{root}/{name}", column)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        stored[name].create(made())
    return stored


def erase_customers(table: PartitionedTable, requests: DataFrame) -> tuple[int, int, int]:
    """Remove every row of the customers in ``requests``; return the table's rows before, the removed ones and those left.

    Ids are compared exactly. Rows without an id stay. Partitions without a requested customer are not rewritten.
    """
    asked = requests.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    before = table.rows().count()
    found = table.rows().join(asked, KEY, "left_semi").groupBy(table.column).count().collect()
    if found:
        partitions = [r[0] for r in found]
        table.replace(table.within(partitions).join(asked, KEY, "left_anti").select(*table.rows().columns), partitions)
    return before, sum(r["count"] for r in found), table.rows().count()


def erasure_report(tables: dict[str, PartitionedTable], requests: DataFrame) -> DataFrame:
    """Erase the requested customers from all ``tables``: one row per table with its rows before, removed and after."""
    counts = [(name, *erase_customers(table, requests)) for name, table in tables.items()]
    return requests.sparkSession.createDataFrame(counts, REMOVALS)


def withdraw_day(bronze: PartitionedTable, history: PartitionedTable, day: str) -> None:
    """Take back everything that landed on ``day`` and repair the Type 2 history as if it had never arrived.

    Only customers with a valid row of that day can have other versions without it. Their remaining rows are
    replayed; all other versions stay as they are. The day leaves bronze last, so that a run that fails before
    can be repeated.
    """
    withdrawn = quality_gate(standardize(bronze.within([day]))).select(KEY).distinct()
    partitions = [r[0] for r in withdrawn.select(customer_part()).distinct().collect()]
    if partitions:
        remaining = bronze.rows().filter(F.col(DAY) != day).join(withdrawn, KEY, "left_semi")
        replayed = replay_scd2(quality_gate(standardize(remaining))).withColumn(PART, customer_part())
        others = history.within(partitions).join(withdrawn, KEY, "left_anti")
        history.replace(others.select(*HISTORY_COLUMNS, PART).unionByName(replayed), partitions)
    bronze.drop([day])


def history_without_day(spark: SparkSession, folder: str, day: str = "2024-07-02") -> DataFrame:
    """The stored Type 2 history of the feed after the drop of ``day`` was withdrawn."""
    root = scratch_dir(spark, "withdrawal")
    stored = store_customers(feed_bronze(spark, folder), "withdrawals", root, ("bronze", "type2"))
    withdraw_day(stored["bronze"], stored["type2"], day)
    return stored["type2"].rows().select(*HISTORY_COLUMNS)
