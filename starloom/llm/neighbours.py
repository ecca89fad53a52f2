"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt over shards of bounded size, and each shard links its vectors in a graph of
several levels: all vectors lie on the lowest, and each level above holds a random part of the
one below. A search walks each level towards the query, from the top down, and keeps the best
vectors seen on the lowest. Every query searches every shard, and the shards' results are
merged.

A graph is a set of flat arrays. Vectors are sorted by their highest level, so that each level
is a prefix of the vectors and its links are one array. Vectors are added, and queries
searched, in batches that take each step together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import saved

LINKS = 16
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 50_000
BATCH = 256


def _best(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each row, in falling order."""
    if scores.shape[1] > most:
        top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    else:
        top = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)


class Graph:
    """Vectors with the links of each level.

    An extra component gives all vectors one length, so that those with the largest inner product
    are also the closest ones; queries have 0 there.
    """

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors = vectors
        self.levels = levels

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS, width: int = 64, seed: int = 42) -> tuple[Graph, np.ndarray]:
        """The graph of some distinct vectors, and the order in which it holds them."""
        n = len(vectors)
        height = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(np.int64)
        order = np.argsort(-height, kind="stable")
        height = height[order]
        squares = np.square(vectors[order]).sum(1)
        whole = np.column_stack([vectors[order], np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
        sizes = [int((height >= level).sum()) for level in range(int(height[0]) + 1)]
        graph = cls(whole, [np.full((size, links if level else 2 * links), -1, np.int32) for level, size in enumerate(sizes)])
        start = 1
        while start < n:
            # All vectors of a batch reach the same level and are searched for among those before them.
            end = min(n, 2 * start, start + BATCH, next((s for s in reversed(sizes) if s > start), n))
            graph._add(start, end, int(height[start]), links, width)
            start = end
        return graph, order

    def _add(self, start: int, end: int, highest: int, links: int, width: int) -> None:
        new = np.arange(start, end)
        mates = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(mates, -np.inf)
        for level, near, scores in self._descend(self.vectors[new], highest, width, start):
            close = _best(mates, min(links, len(new)))
            near = np.column_stack([near, new[close]])
            scores = np.column_stack([scores, np.take_along_axis(mates, close, 1)])
            near[np.isneginf(scores)] = -1
            chosen = self._spread_out(near, scores, links)
            self.levels[level][new, :links] = chosen
            self._link_back(level, new, chosen)

    def _spread_out(self, near: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each row's candidates: the closest ones that are closer to the row's vector than to each
        other, and then the closest of the rest."""
        order = np.argsort(-scores, axis=1, kind="stable")[:, :3 * most]
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        vectors = self.vectors[near]
        between = vectors @ vectors.transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (kept & (between[:, k] > scores[:, k, None])).any(1)
            kept[:, k] = ~hidden & (near[:, k] >= 0)
        rank = np.where(near < 0, 2, ~kept) * near.shape[1] + np.arange(near.shape[1])
        chosen = np.take_along_axis(near, np.argsort(rank, axis=1)[:, :most], 1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def _link_back(self, level: int, new: np.ndarray, chosen: np.ndarray) -> None:
        """Link the chosen vectors to the new ones as well; those with too many links keep the best spread."""
        table, most = self.levels[level], self.levels[level].shape[1]
        ends, starts = chosen.ravel(), np.repeat(new, chosen.shape[1])
        order = np.argsort(ends, kind="stable")
        order = order[ends[order] >= 0]
        owners, first, count = np.unique(ends[order], return_index=True, return_counts=True)
        added = np.full((len(owners), int(count.max(initial=0))), -1, np.int64)
        row = np.repeat(np.arange(len(owners)), count)
        added[row, np.arange(len(order)) - np.repeat(first, count)] = starts[order]
        # Vectors of one batch may have chosen each other.
        added[(added[:, :, None] == table[owners][:, None, :]).any(2)] = -1
        both = np.column_stack([table[owners], added])
        both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
        full = (both >= 0).sum(1) > most
        table[owners[~full]] = both[~full, :most]
        for at in range(0, len(rows := np.flatnonzero(full)), BATCH):
            some = rows[at:at + BATCH]
            scores = np.einsum("ijk,ik->ij", self.vectors[both[some]], self.vectors[owners[some]])
            table[owners[some]] = self._spread_out(both[some], np.where(both[some] < 0, -np.inf, scores), most)

    def _descend(self, queries: np.ndarray, lowest_greedy: int, width: int, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Search each level from the top; yield what is found from level ``lowest_greedy`` down."""
        near = np.zeros((len(queries), 1), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            near, scores = self._walk(queries, near, level, width if level <= lowest_greedy else 1, size)
            if level <= lowest_greedy:
                yield level, near, scores

    def _walk(self, queries: np.ndarray, entry: np.ndarray, level: int, width: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` vectors that each query meets on a level, walking from ``entry``; -1 where there are fewer."""
        table, all_rows = self.levels[level], np.arange(len(queries))
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for missing links
        seen[:, size] = True
        seen[all_rows[:, None], entry] = True
        near, scores = entry, np.einsum("ijk,ik->ij", self.vectors[entry], queries)
        scores = np.where(near < 0, -np.inf, scores)
        walked = near < 0
        rows = all_rows
        while len(rows):
            # Take the best vector of each query whose links are still to follow.
            open_scores = np.where(walked[rows], -np.inf, scores[rows])
            at = open_scores.argmax(1)
            going = ~np.isneginf(open_scores[np.arange(len(rows)), at])
            rows, at = rows[going], at[going]
            if not len(rows):
                break
            walked[rows, at] = True
            links = table[near[rows, at]].astype(np.int64)
            links[links < 0] = size
            fresh = ~seen[rows[:, None], links]
            seen[rows[:, None], links] = True
            links[~fresh] = -1
            found = np.where(fresh, np.einsum("ijk,ik->ij", self.vectors[links], queries[rows]), -np.inf)
            if near.shape[1] < width:
                room = min(width - near.shape[1], links.shape[1])
                pad = ((0, 0), (0, room))
                near, scores = np.pad(near, pad, constant_values=-1), np.pad(scores, pad, constant_values=-np.inf)
                walked = np.pad(walked, pad, constant_values=True)
            joined = np.column_stack([scores[rows], found])
            top = np.argpartition(-joined, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
            scores[rows] = np.take_along_axis(joined, top, 1)
            near[rows] = np.take_along_axis(np.column_stack([near[rows], links]), top, 1)
            walked[rows] = np.take_along_axis(np.column_stack([walked[rows], ~fresh]), top, 1)
        return near, scores

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Numbers of about the ``width`` vectors with the largest inner product with each query; -1 where there are fewer."""
        found = []
        for at in range(0, len(queries), BATCH):
            some = np.column_stack([queries[at:at + BATCH], np.zeros(len(queries[at:at + BATCH]))]).astype(np.float32)
            *_, (_, near, _) = self._descend(some, 0, width, len(self.vectors))
            found.append(np.pad(near, ((0, 0), (0, width - near.shape[1])), constant_values=-1))
        return np.concatenate(found)


def _to_bytes(graph: Graph, originals: np.ndarray, ids: np.ndarray, owners: np.ndarray) -> dict[str, bytes]:
    """The flat arrays of a shard: vectors as given, links of all levels, and the ids that go with each vector."""
    return {"vectors": originals.tobytes(), "levels": np.array([t.shape for t in graph.levels], "<i8").tobytes(),
            "links": b"".join(t.tobytes() for t in graph.levels), "ids": ids.tobytes(), "owners": owners.tobytes()}


def _from_bytes(row: dict, numbers: np.dtype) -> tuple[Graph, np.ndarray, np.ndarray, np.ndarray]:
    shapes = np.frombuffer(row["levels"], "<i8").reshape(-1, 2).tolist()
    flat, levels, at = np.frombuffer(row["links"], np.int32), [], 0
    for n, links in shapes:
        levels.append(flat[at:at + n * links].reshape(n, links))
        at += n * links
    originals = np.frombuffer(row["vectors"], numbers).reshape(shapes[0][0], -1)
    # A query's extra component is 0, so a search needs none of the vectors'.
    graph = Graph(np.column_stack([originals, np.zeros(len(originals))]).astype(np.float32), levels)
    return graph, originals.astype(np.float64), np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["owners"], "<i8")


def _shard_graphs(rows: DataFrame, shards: int, numbers: np.dtype) -> DataFrame:
    """One row of flat arrays per shard and vector length."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}

        def finished(key: tuple[int, int]) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(key)))
            vectors += 0.0  # one form of zero
            _, first, owners = np.unique(vectors.view(f"V{vectors.itemsize * key[1]}").ravel(), return_index=True, return_inverse=True)
            graph, order = Graph.build(vectors[first].astype(np.float64))
            place = np.argsort(order)[owners]
            ids, place = np.unique(np.stack([place, ids]), axis=1)[::-1]
            row = {"size": key[1]} | _to_bytes(graph, vectors[first][order], ids.astype("<i8"), place.astype("<i8"))
            return pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()})

        for batch in batches:
            ids, shard, size = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            starts = batch.column(3).offsets.to_numpy()
            flat = batch.column(3).values.to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(size) != 0)) + 1
            for a, z in zip([0, *cuts], [*cuts, len(ids)]):
                if z > a:
                    key = int(shard[a]), int(size[a])
                    if held and key not in held:
                        yield finished(next(iter(held)))
                    held.setdefault(key, []).append((ids[a:z], flat[starts[a]:starts[z]].reshape(z - a, -1).astype(numbers)))
        if held:
            yield finished(next(iter(held)))

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).select("id", "shard", F.size("vector").alias("size"), "vector")
    dealt = dealt.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "size")
    return dealt.mapInArrow(built, "size bigint, vectors binary, levels binary, links binary, ids binary, owners binary")


def _searched(graphs: DataFrame, queries: pa.Table, most: int, width: int, numbers: np.dtype) -> DataFrame:
    """The nearest vectors to each query among those of the shards that a task holds."""
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    sizes = np.array([len(v) for v in queries["vector"].to_pylist()])
    ids = queries["id"].to_numpy()
    for size in np.unique(sizes).tolist():
        mine = queries.filter(pa.array(sizes == size))["vector"].combine_chunks()
        held[size] = ids[sizes == size], mine.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    shared = graphs.sparkSession.sparkContext.broadcast(held)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for row in (row for batch in batches for n in range(batch.num_rows) for row in batch.slice(n, 1).to_pylist()):
            if row["size"] not in shared.value:
                continue
            asking, vectors = shared.value[row["size"]]
            graph, originals, named, owners = _from_bytes(row, numbers)
            first, last = (np.searchsorted(owners, np.arange(len(originals)), side) for side in ("left", "right"))
            for at in range(0, len(asking), BATCH):
                some = slice(at, at + BATCH)
                near = graph.search(vectors[some], width)
                query, place = np.nonzero(near >= 0)
                near = near[query, place]
                score = np.einsum("ij,ij->i", originals[near], vectors[some][query])
                each = (last - first)[near]
                nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                found = named[np.repeat(first[near], each) + nth]
                query, score = np.repeat(asking[some][query], each), np.repeat(score, each)
                other = found != query
                best = [np.append(old, new[other]) for old, new in zip(best, (query, found, score))]
                if len(best[0]) > 4 * most * len(asking):
                    best = _nearest(best, most)
            best = _nearest(best, most)
        yield pa.RecordBatch.from_arrays([pa.array(b) for b in best], ["query_id", "vec_id", "score"])

    return graphs.mapInArrow(walked, "query_id bigint, vec_id bigint, score double")


def _nearest(found: list[np.ndarray], most: int) -> list[np.ndarray]:
    """The ``most`` best (query, id, score) entries of each query, ties to the smaller id."""
    order = np.lexsort((found[1], -found[2], found[0]))
    query, ids, score = (f[order] for f in found)
    keep = np.ones(len(query), bool)
    keep[most:] = query[most:] != query[:-most]
    return [query[keep], ids[keep], score[keep]]


def nearest_neighbours(rows: DataFrame, is_query: Column, most: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
                       width: int = 128, shard_rows: int = SHARD_ROWS, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """For each row that ``is_query``, the ``most`` other rows whose vectors have the largest inner product with its own.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision; ties
    go to the smaller id. The search is approximate: ``width`` vectors are kept while walking a shard's graph, and a
    larger width finds more of the true neighbours. Every vector is in the index.

    Rows take no part if their id or vector is null, or if the vector is empty, all zeros or has null or non-finite
    components. Only vectors of equal length are compared. Repeated rows count once. An empty table gives an empty result.

    A shard has about ``shard_rows`` vectors. Queries are shared with all tasks, ``queries_at_once`` at a time.
    Of equal vectors only the ``most`` + 1 smallest ids can be among the nearest, so the others are left out before the shuffle.
    """
    numbers = np.dtype("<f4" if rows.schema[vector].dataType.simpleString() == "array<float>" else "<f8")
    kind = "array<float>" if numbers.itemsize == 4 else "array<double>"
    rows = rows.withColumn("_query", is_query).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"), "_query")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    shards = 1 + rows.count() // shard_rows
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidates = rows.select("id", "vector", copies.alias("_copy")).filter(F.col("_copy") <= most + 1)
    graphs = saved(_shard_graphs(candidates.drop("_copy"), shards, numbers), "neighbour-graphs")
    queries = rows.filter("_query").select("id", "vector").distinct()
    rounds = 1 + queries.count() // queries_at_once
    found = None
    for n in range(rounds):
        lot = queries.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == n).toArrow()
        near = _searched(graphs, lot, most, width, numbers)
        found = near if found is None else found.unionByName(near)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= most)
