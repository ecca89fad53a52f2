"""Star layers that are built aside, checked, and published only if they pass.

Every release has its own folder below each table. The published names read the release that one small view, ``live_release``,
names. Replacing that view switches all tables in a single step, so readers never see tables of two releases together, and a
refused release is never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.audit import foreign_key_audit
from starloom.plans.warehouse import star_tables
from starloom.sources.catalog import check_identifier, create_schema

LIVE = "live_release"
RELEASE_SCHEMA = "release int, customer_share double, product_share double, published boolean, live_fact_rows bigint"


def live_release(spark: SparkSession, database: str) -> int | None:
    """The number of the published release, or None."""
    return spark.table(f"{database}.{LIVE}").first()[0] if spark.catalog.tableExists(f"{database}.{LIVE}") else None


def matched_share(fact: DataFrame, dimension: DataFrame, key: str) -> float | None:
    """The share of fact rows whose ``key`` is in ``dimension``; NULL keys count as missing. None without fact rows."""
    found = foreign_key_audit(fact, key, dimension, key, key).first()
    return (found.child_rows - found.null_rows - found.orphan_rows) / found.child_rows if found.child_rows else None


def _switch(spark: SparkSession, database: str, release: int | None) -> None:
    number = "NULL" if release is None else release
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{LIVE} AS SELECT CAST({number} AS INT) AS release")


def publish_release(spark: SparkSession, silver, release: int, database: str, root: str, least_share: float = 0.8) -> DataFrame:
    """Build ``release`` below ``root`` and publish it in ``database`` if enough sales find their customer and product.

    ``silver`` returns a silver table for its name. Both shares must reach ``least_share``; a release without sales is refused.
    Returns one row: the release, both shares, whether it was published, and how many sales the published fact then has (0 if nothing
    was ever published). A refused or failed release may be built again under its number, the published one may not.
    """
    check_identifier(database)
    live = live_release(spark, database)
    if release == live:
        raise ValueError(f"release {release} is published and can't be replaced")
    built = {}
    for name, rows in star_tables(spark, silver).items():
        path = f"{root}/{name}/release={int(release)}"
        rows.write.mode("overwrite").parquet(path)
        built[name] = spark.read.schema(rows.schema).parquet(path)
    shares = [matched_share(built["fact_sales"], built[d], k) for d, k in (("dim_customer", "customer_id"), ("dim_product", "product_id"))]
    passed = all(share is not None and share >= least_share for share in shares)
    if passed:
        if live is None:
            create_schema(spark, database)
            _switch(spark, database, None)
            for name, rows in built.items():
                spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(rows.columns)} FROM parquet.`{root}/{name}` "
                          f"WHERE release = (SELECT release FROM {database}.{LIVE})")
        _switch(spark, database, release)
        live = release
    sales = 0 if live is None else spark.table(f"{database}.fact_sales").agg(F.count("*")).first()[0]
    return spark.createDataFrame([(release, *shares, passed, sales)], RELEASE_SCHEMA)
