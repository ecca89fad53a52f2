"""Silver tables in which every reference leads somewhere.

Each table is stored once, partitioned by what is wrong with a row. Its silver name shows the sound rows and its
quarantine name the others, with the foreign keys that failed, so a row can be followed up or loaded again later.
"""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.audit import RETAIL_FOREIGN_KEYS
from starloom.session import scratch_dir
from starloom.sources.catalog import create_schema, publish_table
from starloom.sources.tables import RETAIL_TABLES, read_table

FAILED = "failed_keys"


def with_failed_keys(rows: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``rows`` with ``failed_keys``: the columns, comma-separated, whose value no parent has, or NULL.

    ``references`` lists (column, parent rows, parent key). A NULL reference never fails. Parents are reduced to their
    distinct keys first, so no row is multiplied.
    """
    columns, flags = rows.columns, []
    for number, (column, parent, key) in enumerate(references):
        flag = f"_known_{number}"
        known = parent.select(F.col(key).alias(column)).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(known, column, "left")
        flags.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(column)))
    failed = F.nullif(F.concat_ws(",", *flags), F.lit("")) if flags else F.lit(None).cast("string")
    return rows.select(*columns, failed.alias(FAILED))


def load_referential(tables: dict[str, DataFrame], silver: str, quarantine: str, location: str,
                     foreign_keys=RETAIL_FOREIGN_KEYS) -> DataFrame:
    """Load ``tables`` below ``location``, parents first, and count what became of their rows.

    Rows that are equal in all columns become one. A row whose parent is missing or was itself quarantined is quarantined, so
    a missing country takes along its states, their cities and so on. ``silver`` and ``quarantine`` are the
    databases that get one view per table. Returns per table ``rows_read``, ``repeats_removed``, ``rows_quarantined``
    and ``rows_kept``.
    """
    spark = next(iter(tables.values())).sparkSession
    create_schema(spark, silver)
    create_schema(spark, quarantine)
    parents = {name: {p for child, _, p, _ in foreign_keys if child == name} for name in tables}
    counts = []
    for name in TopologicalSorter(parents).static_order():
        references = [(column, spark.table(f"{silver}.{parent}"), key) for child, column, parent, key in foreign_keys if child == name]
        stored = f"{name}_checked"
        publish_table(spark, with_failed_keys(tables[name].distinct(), references), silver, stored, location, (FAILED,))
        columns = ", ".join(f"`{c}`" for c in tables[name].columns)
        spark.sql(f"CREATE OR REPLACE VIEW {silver}.{name} AS SELECT {columns} FROM {silver}.{stored} WHERE {FAILED} IS NULL")
        spark.sql(f"CREATE OR REPLACE VIEW {quarantine}.{name} AS SELECT * FROM {silver}.{stored} WHERE {FAILED} IS NOT NULL")
        read = tables[name].agg(F.count("*").alias("rows_read"))
        kept = spark.table(f"{silver}.{stored}").agg(
            F.count_if(F.col(FAILED).isNotNull()).alias("rows_quarantined"), F.count_if(F.col(FAILED).isNull()).alias("rows_kept"))
        counts.append(read.crossJoin(kept).select(  # one row each
            F.lit(name).alias("table_name"), "rows_read",
            (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_kept")).alias("repeats_removed"), "rows_quarantined", "rows_kept"))
    return reduce(DataFrame.unionByName, counts)


def load_retail(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder's retail tables into ``silver_checked``, with what was set aside in ``silver_quarantine``."""
    tables = {name: read_table(spark, folder, name) for name in RETAIL_TABLES}
    return load_referential(tables, "silver_checked", "silver_quarantine", scratch_dir(spark, "referential"))
