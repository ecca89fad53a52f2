"""Neighbours found by walking graphs against a search of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, size string"


def _rows():
    draw = np.random.default_rng(1)
    rows = [(n, [float(x) for x in np.float32(draw.normal(size=8) * (1 + n % 3))]) for n in range(600)]
    rows += [(600 + n, [1.0, 2.0] + [0.0] * 6) for n in range(200)]  # equal vectors
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] + [1.0] * 7), (2004, []), (2005, [float("inf")] * 8)]
    rows += [(3000, [1.0, 2.0]), (3020, [3.0, 2.0]), (None, [1.0] * 8), (20, rows[20][1]), (20, rows[20][1])]
    return [(*r, "clash") for r in rows]


def _all_pairs(rows, most):
    sound = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    return {i: sorted((-float(v @ w), j) for j, w in sound.items() if j != i and len(w) == len(v))[:most] for i, v in sound.items() if i % 20 == 0}


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 150, "queries_at_once": 9}])
def test_nearly_all_true_neighbours_are_found(spark, sizes):
    found = neighbours.nearest_neighbours(spark.createDataFrame(_rows(), SCHEMA), F.col("vec_id") % 20 == 0, **sizes)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    want = {i: near for i, near in _all_pairs(_rows(), 20).items() if near}
    assert got.keys() == want.keys()
    for i, near in got.items():
        assert [r[0] for r in near] == [*range(1, 1 + len(want[i]))]
        assert [r[1:] for r in near] == sorted(r[1:] for r in near)
    recall = [len({r[2] for r in got[i]} & {j for _, j in want[i]}) / len(want[i]) for i in want]
    assert np.mean(recall) > 0.95
    assert [r[2] for r in got[600]] == [j for _, j in want[600]]


def test_every_vector_is_reached():
    vectors = np.random.default_rng(2).normal(size=(3000, 16))
    graph, order = neighbours.Graph.build(vectors)
    assert sorted(order.tolist()) == [*range(3000)]
    best = graph.search(vectors[order] / np.square(vectors[order]).sum(1, keepdims=True) ** .5, 64)
    assert np.mean([n in row for n, row in enumerate(best)]) > 0.97


def test_no_vectors(spark):
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
