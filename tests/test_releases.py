"""Releases of the star layer: refused ones stay invisible, accepted ones switch every table."""

from __future__ import annotations

import os

import pytest

from starloom.plans.releases import live_release, publish_release
from starloom.session import scratch_dir
from starloom.sources.tables import read_table


def test_only_sound_releases_are_published(spark, data_dir):
    root = scratch_dir(spark, "t-releases")
    database = root.rsplit("/", 1)[1].replace("-", "_")

    def publish(number, **changes):
        def silver(name):
            rows = read_table(spark, os.path.join(data_dir, "sf0.001"), name)
            return rows.filter(changes[name]) if name in changes else rows
        return publish_release(spark, silver, number, database, root).first()

    def seen():
        return {n: spark.table(f"{database}.{n}").count() for n in ("fact_sales", "dim_customer", "dim_product", "dim_date")}

    without_sales = publish(1, order_lines="false")
    assert tuple(without_sales) == (1, None, None, False, 0) and live_release(spark, database) is None
    first = publish(2, order_headers="order_date < DATE'2025-01-01'", customers="customer_id IS NOT NULL")
    assert first.published and first.live_fact_rows > 0
    before = seen()
    refused = publish(3, products="product_id % 2 = 0")
    assert not refused.published and refused.product_share < 0.8 <= refused.customer_share
    assert refused.live_fact_rows == first.live_fact_rows and seen() == before
    whole = publish(3)
    assert whole.published and whole.live_fact_rows > first.live_fact_rows and live_release(spark, database) == 3
    assert seen()["fact_sales"] == whole.live_fact_rows
    with pytest.raises(ValueError):
        publish(3)


def test_readers_scan_only_the_live_release(spark, data_dir):
    root = scratch_dir(spark, "t-release-scan")
    database = root.rsplit("/", 1)[1].replace("-", "_")
    for number in (1, 2):
        publish_release(spark, lambda name: read_table(spark, os.path.join(data_dir, "sf0.001"), name), number, database, root)
    files = {f.rsplit("/", 2)[1] for f in (r[0] for r in spark.table(f"{database}.dim_date").selectExpr("input_file_name()").distinct().collect())}
    assert files == {"release=2"}
