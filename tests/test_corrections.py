"""Erasing customers and withdrawing drops: results, repeated runs and the files that remain."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.operators import feed, scd
from starloom.plans import corrections
from starloom.session import scratch_dir
from starloom.sources.partitioned import PartitionedTable
from starloom.sources.tables import feed_bronze
from tests.compare import assert_same_rows
from tests.test_named_dimensions import BRONZE, ROWS


def _files(root):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet"))


def _customers_in_files(root):
    return {c for f in _files(root) for c in pq.ParquetFile(f).read(["customer_id"])["customer_id"].to_pylist()}


def test_erased_customers_leave_no_file(spark):
    nameless = (None, *ROWS[0][1:])  # made up, like all records here
    root, bronze = scratch_dir(spark, "t-erasure"), spark.createDataFrame([*ROWS, ROWS[0], nameless], BRONZE)
    tables = corrections.store_customers(bronze, "t_erasure", root)
    requests = spark.createDataFrame([("C1",), ("C1",), ("c2",), (None,)], "customer_id string")
    kept = {n: t.rows().filter("customer_id IS NULL OR customer_id <> 'C1'").collect() for n, t in tables.items()}
    untouched = {f for f in _files(root) if not _customers_in_files(f"{os.path.dirname(f)}") & {"C1"}}
    report = {r.table_name: tuple(r)[1:] for r in corrections.erasure_report(tables, requests).collect()}
    assert report == {"bronze": (9, 4, 5), "type1": (3, 1, 2), "type2": (6, 3, 3)}
    assert _customers_in_files(root) == {None, "C2", "C3"}
    assert untouched and untouched <= set(_files(root))
    for name, table in tables.items():
        assert_same_rows(table.rows().collect(), kept[name])
        assert not table.left_behind
    files = _files(root)
    again = {r.table_name: r.rows_removed for r in corrections.erasure_report(tables, requests).collect()}
    assert set(again.values()) == {0} and _files(root) == files


def test_files_of_earlier_runs_are_listed_not_removed(spark):
    root, bronze = scratch_dir(spark, "t-earlier"), spark.createDataFrame(ROWS, BRONZE)
    corrections.store_customers(bronze, "t_earlier", root, ("type1",))
    files = _files(root)
    later = PartitionedTable(spark, "t_earlier", "type1", f"{root}/type1", corrections.PART)
    corrections.erase_customers(later, spark.createDataFrame([("C1",)], "customer_id string"))
    assert {r.customer_id for r in later.rows().collect()} == {"C2", "C3"}
    assert len(later.left_behind) == 1 and set(files) <= set(_files(root))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_withdrawn_day_leaves_the_history_of_a_load_without_it(spark, data_dir, scale):
    bronze, day = feed_bronze(spark, os.path.join(data_dir, scale)), "2024-07-02"
    rest = bronze.filter(corrections.landing_day() != day)
    stored = corrections.store_customers(bronze, "t_withdrawal", scratch_dir(spark, "t-withdrawal"), ("bronze", "type2"))
    expected = scd.replay_scd2(feed.quality_gate(feed.standardize(rest))).collect()
    for _ in range(2):  # withdrawing the day again changes nothing
        corrections.withdraw_day(stored["bronze"], stored["type2"], day)
        assert_same_rows(stored["type2"].rows().select(*scd.HISTORY_COLUMNS).collect(), expected)
        assert stored["bronze"].rows().count() == rest.count()
    assert stored["bronze"].rows().filter(F.col(corrections.DAY) == day).count() == 0
