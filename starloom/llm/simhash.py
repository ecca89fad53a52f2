"""Near-duplicate detection by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each set if it is set in the hashes of most of the text's word
shingles. Two texts are linked if their fingerprints differ in at most ``radius`` bits, and
linked texts form groups.

Links are searched per shard. Cut a fingerprint's bits into ``radius`` + 1 blocks: two
fingerprints within the radius agree on at least one whole block, so shards that hold the
fingerprints with equal bits in one block miss no link. Each shard arranges its fingerprints
in a BK-tree, whose children are keyed by their distance to the parent, and a search follows
only the edges within the radius of its own distance. A shard that grows too large is cut
again by its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved, with_group_minimum
from starloom.operators.graph import connected_components

BITS = 64
LARGEST_SHARD = 512
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = np.append(0, ends[:-1]), ends - 1
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n], ends[-n:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                      seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row; a null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [fingerprint(t.as_py() or b"", shingle, seed) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(doc_id, F.col(text).cast("string")).mapInArrow(hashed, f"doc {kind}, fingerprint bigint")
    return found.withColumnRenamed("doc", doc_id)


def tree_roots(prints: list[int], radius: int) -> list[int]:
    """For each of some distinct fingerprints the first one that it is linked to, by chains too."""
    children: list[dict[int, int]] = [{} for _ in prints]
    above = list(range(len(prints)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for i, mine in enumerate(prints[1:], 1):
        near = [0]
        while near:
            node = near.pop()
            far = (mine ^ prints[node]).bit_count()
            if far <= radius:
                a, b = top(i), top(node)
                above[max(a, b)] = min(a, b)
            near += [child for edge, child in children[node].items() if far - radius <= edge <= far + radius]
        node = 0
        while (edge := (mine ^ prints[node]).bit_count()) in children[node]:
            node = children[node][edge]
        children[node][edge] = i
    return [prints[top(i)] for i in range(len(prints))]


@lru_cache(maxsize=None)
def _finer(mask: int, blocks: int) -> list[int]:
    """Masks that each add one block of the bits that ``mask`` leaves free."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    cuts = [len(free) * k // blocks for k in range(blocks + 1)]
    return [mask | sum(1 << b for b in free[a:z]) for a, z in zip(cuts, cuts[1:])]


def _shards(prints: DataFrame, radius: int) -> DataFrame:
    """Each (fingerprint, mask) row once for every finer mask, with the bits that it keeps."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, masks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            for mask in np.unique(masks):
                some = own[masks == mask]
                for finer in np.array(_finer(int(mask) % (1 << BITS), radius + 1), np.uint64).view(np.int64):
                    columns = [some, np.full(len(some), finer), some & finer]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["fingerprint", "mask", "kept"])

    return prints.select("fingerprint", "mask").mapInArrow(spread, "fingerprint bigint, mask bigint, kept bigint")


def _tree_links(members: DataFrame, radius: int) -> DataFrame:
    """Links from each fingerprint to the first of its group in its shard."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3))))
        links: list[tuple[int, int]] = []
        for _, shard in groupby(rows, key=lambda row: row[1:]):
            prints = [row[0] for row in shard]
            if len(prints) > 1:
                unsigned = [p % (1 << BITS) for p in prints]
                first = dict(zip(unsigned, prints))
                links += [(p, first[root]) for p, root in zip(prints, tree_roots(unsigned, radius)) if p != first[root]]
            if len(links) >= BLOCK:
                yield _links_batch(links)
                links = []
        yield _links_batch(links)

    ordered = members.select("fingerprint", "mask", "kept").repartition("mask", "kept").sortWithinPartitions("mask", "kept", "fingerprint")
    return ordered.mapInArrow(searched, "fingerprint bigint, root bigint")


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = zip(*links) if links else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["fingerprint", "root"])


def fingerprint_links(prints: DataFrame, radius: int = 4, largest: int = LARGEST_SHARD) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within ``radius`` bits."""
    waiting = prints.select("fingerprint").distinct().withColumn("mask", F.lit(0).cast("long"))
    found = None
    while waiting is not None:
        members = saved(_shards(waiting, radius), "fingerprint-shards")
        too_large = members.groupBy("mask", "kept").count().filter(F.col("count") > largest).drop("count").checkpoint()
        ready = members.join(too_large, ["mask", "kept"], "left_anti")
        links = _tree_links(ready, radius)
        found = links if found is None else found.unionByName(links)
        waiting = None if too_large.isEmpty() else members.join(too_large, ["mask", "kept"], "left_semi")
        largest *= 4  # close groups stay together however they are cut, and a tree holds them well
    return found


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4,
                          seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    The component is the smallest id among all documents that links connect to this one, or
    null if all of these have null ids. Texts without words share fingerprint 0 and are
    linked like any others. Repeated rows give repeated results; an empty table gives none.
    """
    prints = saved(with_fingerprints(docs, doc_id, text, shingle, seed), "fingerprints")
    links = saved(fingerprint_links(prints, radius), "fingerprint-links")
    groups = connected_components(links.unionByName(links.select(F.col("root").alias("fingerprint"), "root")), "fingerprint", "root")
    # Null ids come last, so that a group's smallest member has its smallest id.
    member = F.struct(F.col("_first").isNull().alias("unnamed"), F.col("_first").alias("id"), "fingerprint")
    smallest = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_first")).join(groups, "fingerprint", "left")
    smallest = saved(smallest.select(member.alias("member"), F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    members = with_group_minimum(smallest, "component", "member", "least").select("member.fingerprint", F.col("least.id").alias("component_id"))
    return prints.join(members, "fingerprint").select(doc_id, "fingerprint", "component_id")
