"""Packing tokenised documents into fixed windows by minimum bin slack.

Documents are cut into whole windows and a remainder. Only the number of pieces of each
length matters for packing, and there are at most as many lengths as tokens in a window.
So the plan is made from those counts: take the longest length left, find by subset sums
over a bitset which of the other lengths fill the window closest to its end, and use that
combination as often as the counts allow. Pieces then find their place by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.common import ROWS_PER_CELL, in_slices, running_totals, saved, worker_model

KNOWN_WORDS = 1_000_000
LONG_WORD = 64

# Byte-level vocabularies write each byte as one printable character: itself where it has one, else from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_VISIBLE = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _WordIds:
    """Token ids of texts, looked up word by word.

    For byte-level vocabularies that split at white space and ignore case: a text's ids are
    then those of its words in turn, and most words have been seen before.
    """

    def __init__(self, path: str, most: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.most = most

    def _encoded(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids. Words of Latin letters need none of the steps before the merges."""
        merge, others = self.tokenizer.model.tokenize, []
        for word in words:
            text = word.decode()
            if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text:
                seen = text.lower().encode().decode("latin-1").translate(_VISIBLE)
                yield word, array("I", [t.id for t in merge(seen)]).tobytes()
            else:
                others.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        yield from zip(others, (array("I", x.ids).tobytes() for x in found))

    def _learn(self, words: set[bytes]) -> None:
        known = self.known
        # "word," is "word" and ",": the stem is often known, and one encoding serves several endings.
        ended = {w for w in words if w[-1:] in b".," and w[:-1].decode().isalpha()}
        plain = [w for w in (words - ended) | {w[:-1] for w in ended} | {b".", b","} if w not in known]
        known.update(self._encoded(plain))
        for w in ended:
            known[w] = known[w[:-1]] + known[w[-1:]]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        split = [(t if b"<|" in t else t.lower()).replace(b"\n", b" ").split(b" ") for t in texts]
        new = {w for w in set().union(*split) if w not in self.known}
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return ids


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = 2048,
                 end_id: int = 1, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``window`` tokens.

    ``tokenizer`` is a tokenizer file found at the same path on every executor; it must be
    byte-level, split at white space and around punctuation, and ignore case. Each document's ids end with ``end_id``. A piece has its
    document's id, ``start`` (ids before it), ``length``, ``doc_tokens`` and ``ids``, which are
    little-endian unsigned 32-bit numbers. ``known_words`` bounds how many words' ids a worker
    remembers, at about 150 bytes each; the result doesn't depend on it. A null text counts as empty and gives one piece.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[doc_id].dataType.simpleString()
    names = ["doc", "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_model(_WordIds, tokenizer, known_words)
        for part in in_slices(batches):
            texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
            rows = []
            for doc, ids in zip(part.column(0).to_pylist(), encode(texts)):
                ids += end
                n = len(ids) // 4
                rows += [(doc, s, min(window, n - s), n, ids[4 * s:4 * (s + window)]) for s in range(0, n, window)]
            kinds = [part.schema.types[0], pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    pieces = docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        cut, f"doc {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")
    return pieces.withColumnRenamed("doc", doc_id)


def fill_windows(counts: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with how many windows it fills, that use up ``counts``."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        chosen = Counter({longest: 1})
        room, reach, steps = window - longest, 1, []
        for n in sorted((n for n in left if n <= room), reverse=True):
            usable, lot = min(left[n] - (n == longest), room // n), 1
            while usable > 0 and not reach >> room & 1:
                lot = min(lot, usable)
                more = (reach | reach << lot * n) & ((2 << room) - 1)
                if more != reach:
                    steps.append((n, lot, reach))
                    reach = more
                usable -= lot
                lot *= 2
            if reach >> room & 1:
                break
        at = reach.bit_length() - 1
        for n, lot, before in reversed(steps):
            if not before >> at & 1:
                chosen[n] += lot
                at -= lot * n
        times = min(left[n] // c for n, c in chosen.items())
        for n, c in chosen.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
        plan.append((dict(chosen), times))
    return plan


def pack_pieces(pieces: DataFrame, key: list[str], length: str = "length", window: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that packing gives each.

    Lengths run from 1 to ``window``. ``key`` names columns that order pieces of equal length;
    pieces equal in them may swap places. All other columns ride along. Offsets in a sequence
    are gapless from 0. An empty table gives an empty result.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places, used, first = [], Counter(), 0
    for chosen, times in fill_windows(counts, window):
        offset = 0
        for n, copies in chosen.items():
            places.append((n, used[n], used[n] + copies * times, copies, first, offset))
            used[n] += copies * times
            offset += n * copies
        first += times
    table = pieces.sparkSession.createDataFrame(
        places, "_length long, _from long, _to long, _copies long, _first long, _offset long")
    cells = 1 + sum(counts.values()) // ROWS_PER_CELL
    ranked = running_totals(pieces.withColumn("_cell", F.pmod(F.xxhash64(*key), F.lit(cells))), [length], ["_cell"], key,
                            {"_rank": None})
    nth = F.col("_rank") - F.col("_from")
    fits = (F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    # A plan has a few thousand rows at most, however many pieces there are.
    return ranked.join(F.broadcast(table), fits).select(
        *pieces.columns, (F.col("_first") + F.floor(nth / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + (nth % F.col("_copies")) * F.col(length)).alias("offset"))


def pack_in_place(pieces: DataFrame, length: str = "length", window: int = 2048, at_once: int = 8192) -> DataFrame:
    """Like :func:`pack_pieces`, for wide pieces: each task packs its own, so that none are moved.

    Windows are filled from ``at_once`` pieces at a time, which bounds a task's memory; the last one or two windows of
    each such lot may stay partly empty. Sequence ids are unique, with gaps between tasks.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def placed(lot: list[pa.RecordBatch], first: int) -> tuple[pa.RecordBatch, int]:
        table = pa.Table.from_batches(lot).combine_chunks()
        sizes = table.column(length).to_numpy()
        order = np.argsort(sizes, kind="stable")
        waiting = dict(zip(*(x.tolist() for x in np.unique(sizes[order], return_index=True))))
        sequence, offset = np.zeros((2, len(sizes)), np.int64)
        for chosen, times in fill_windows(Counter(sizes.tolist()), window):
            start = 0
            for n, copies in chosen.items():
                nth = np.arange(copies * times)
                rows = order[waiting[n]:waiting[n] + len(nth)]
                sequence[rows], offset[rows] = first + nth // copies, start + nth % copies * n
                waiting[n] += len(nth)
                start += n * copies
            first += times
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        return table.to_batches()[0], first

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, rows, first = [], 0, 0
        for part in in_slices(batches, at_once):
            if rows + part.num_rows > at_once:
                batch, first = placed(lot, first)
                yield batch
                lot, rows = [], 0
            lot.append(part)
            rows += part.num_rows
        if rows:
            yield placed(lot, first)[0]

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    # A task fills fewer than 2^33 windows.
    first_id = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return pieces.mapInArrow(packed, schema).withColumn("sequence_id", first_id + F.col("sequence_id"))
