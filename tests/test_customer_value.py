"""Scores against plain counting, with many equal values."""

from __future__ import annotations

import random

import pytest

from starloom.operators.customer_value import fifths


@pytest.mark.parametrize("count", [1, 4, 7, 3000])
def test_fifths_are_exact_order_statistics(spark, count):
    pick = random.Random(count)
    rows = [("spread", pick.random() * 1e6) for _ in range(count)] + [("tied", float(pick.choice([1, 1, 1, 2, 9]))) for _ in range(count)]
    got = fifths(spark.createDataFrame(rows, "kind string, value double"), "kind", "value")
    for kind in ("spread", "tied"):
        ordered = sorted(v for k, v in rows if k == kind)
        assert got[kind] == [ordered[-(-count * k // 5) - 1] for k in range(1, 5)]


def test_no_rows_have_no_fifths(spark):
    assert fifths(spark.createDataFrame([], "kind string, value double"), "kind", "value") == {}
