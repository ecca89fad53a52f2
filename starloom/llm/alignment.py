"""Aligning the tokens that two tokenizers make of the same texts, and counting what meets.

Byte offsets where both tokenizers end a token cut a text into groups; every token of one
tokenizer is linked with every token of the other in its group. A pair of token ids is
counted once per document that links it, over the whole corpus.

Counting takes two steps. Each task counts the pairs of its documents. The distinct pairs are
then numbered by minimal perfect hash functions, one per shard of first ids, and the tasks'
counts are added up in dense vectors indexed by these numbers: first within branches of tasks,
then over the branches. Beside each count the table keeps the pair itself, which verifies a
lookup. A second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import in_slices, saved, worker_model
from starloom.llm.perfect_hash import PerfectHash

SHARDS, BRANCHES = 64, 4
# How many pairs a task counts before it passes them on, and links that a group may spell out one by one.
PAIRS_AT_ONCE, LINKS_AT_ONCE = 4_000_000, 1_000_000
TABLE_BYTES = 128 << 20
KNOWN_WORDS = 600_000
KNOWN_CHARACTERS = 16_000_000

# How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# They write each byte as one printable character: itself where it has one, else from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _byte_level(path: str):
    """An encoder for a byte-level vocabulary file, and the bytes of each id."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Special tokens have no merges; their strings in a text are plain text here.
    special = {token["id"] for token in content.get("added_tokens", [])}
    ranks = {bytes(map(_BYTES.__getitem__, token)): n for token, n in content["model"]["vocab"].items() if n not in special}
    merged = [ranks[bytes(_BYTES[c] for c in "".join(m).replace(" ", ""))] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids must follow the order of merges")
    spelled = {n: token for token, n in ranks.items()}
    encoding = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary, [spelled.get(n, b"") for n in range(1 + max(spelled))]


def _pieces(path: str):
    """An encoder for a sentence-piece model, the bytes of each id, and whether words are encoded one by one."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled, apart = [], True
    for n in range(model.get_piece_size()):
        piece = model.id_to_piece(n)
        if model.is_byte(n):
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(n) or model.is_unknown(n):
            spelled.append(b"")
        else:
            spelled.append(piece.replace("▁", " ").encode())
            apart &= "▁" not in piece.lstrip("▁") and "\n" not in piece
    return (lambda text: model.encode(text, num_threads=1)), spelled, apart


class _Aligner:
    """Groups and links of texts, worked out word by word.

    Neither tokenizer joins a word with the space or line break after it, so a text's groups
    are those of its words in turn. A word includes the white space before it.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.encode_a, self.bytes_a = _byte_level(byte_level)
        self.encode_b, self.bytes_b, self.apart = _pieces(pieces)
        self.size_a, self.size_b = (np.array([len(b) for b in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        self.second = len(self.bytes_b)
        self.pairs = len(self.bytes_a) * self.second
        self.written = [b"%d%c" % (n, mark) for n in range(max(len(self.bytes_a), self.second)) for mark in b",|;\n"]

    def words(self, text: str) -> list[str]:
        """A text's words, each without the single space that most begin with."""
        text = " " + text
        if not self.apart:
            return [text]
        if not _PILED_SPACE.search(text):
            return text.replace("\n", " \n").split(" ")[1:]
        return [w if w[0] == "\n" or w[1:2].isspace() else w[1:] for w in _WORD_START.split(text)]

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Both tokenizers' ids of a text that begins with white space; None if they don't spell it."""
        a = self.encode_a(text)
        # The second tokenizer puts a space before each text itself.
        b = self.encode_b(text[1:]) if text[0] == " " else self.encode_b(text)[1:]
        spelled = text.encode()
        same = all(b"".join(map(table.__getitem__, ids)) == spelled for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if same else None

    def align(self, words: list[str]) -> _Aligned:
        """Groups and links of each word."""
        a, b, sizes, spelled = [], [], [], []
        texts = [w if w[0] in " \n" else " " + w for w in words]
        at = 0
        while at < len(texts):
            # White space at a word's end would run into the next word's.
            lot = texts[at:at + 500] if self.apart and not texts[at][-1].isspace() else texts[at:at + 1]
            lot = lot[:next((n for n, t in enumerate(lot) if n and t[-1].isspace()), len(lot))]
            found = self._encode("".join(lot))
            for text, ids in [("".join(lot), found)] if found else [(t, self._encode(t)) for t in lot]:
                if ids:
                    a += ids[0]
                    b += ids[1]
                spelled += [bool(ids)] * (len(lot) if found else 1)
            at += len(lot)
        sizes = [len(t.encode()) if s else 0 for t, s in zip(texts, spelled)]
        return _Aligned(self, np.array(a, np.int64), np.array(b, np.int64), np.array(sizes, np.int64), np.array(spelled, bool))


_PILED_SPACE = re.compile(r"\s\s|\s\Z")
_WORD_START = re.compile(r"(?<=\S)(?=[ \n]\s*\S)")


class _Aligned:
    """What aligning some words gives: ``totals`` and links of each, as flat arrays.

    Links of a word lie from ``starts`` on in ``keys``, one number per pair of ids, each with
    how often it occurs in ``weights``.
    """

    def __init__(self, aligner: _Aligner, a: np.ndarray, b: np.ndarray, sizes: np.ndarray, spelled: np.ndarray):
        ends_a, ends_b = np.cumsum(aligner.size_a[a]), np.cumsum(aligner.size_b[b])
        self.a, self.b, self.written = a, b, aligner.written
        ends = np.intersect1d(ends_a, ends_b)
        self.group_a, self.group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        self.in_a, self.in_b = (np.bincount(g, minlength=len(ends)) for g in (self.group_a, self.group_b))
        self.word = np.searchsorted(np.cumsum(sizes), ends)
        self.spelled, n = spelled, len(sizes)
        self.keys, self.weights, owner = self._links(aligner.second)
        self.starts = np.searchsorted(owner, np.arange(n + 1))
        count = lambda groups: np.bincount(self.word[groups], minlength=n)
        self.totals = np.stack([~spelled, count(self.group_a), count(self.group_b), np.bincount(self.word, minlength=n),
                                self.per_word(self.weights)], axis=1).astype(np.int64)

    def _links(self, second: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        large = self.in_a * self.in_b > LINKS_AT_ONCE
        each = np.where(large, 0, self.in_b)[self.group_a]
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        first = (np.cumsum(self.in_b) - self.in_b)[self.group_a]
        keys = np.repeat(self.a, each) * second + self.b[np.repeat(first, each) + nth]
        owner, weights = np.repeat(self.word[self.group_a], each), np.ones(len(keys), np.int64)
        for group in np.flatnonzero(large):
            # Long runs without a common end repeat few ids, so their pairs are counted, not listed.
            (some, times), (others, often) = (np.unique(ids[g == group], return_counts=True)
                                              for ids, g in ((self.a, self.group_a), (self.b, self.group_b)))
            keys = np.append(keys, np.add.outer(some * second, others))
            weights = np.append(weights, np.multiply.outer(times, often))
            owner = np.append(owner, np.full(len(some) * len(others), self.word[group]))
        if large.any():
            order = np.argsort(owner, kind="stable")
            keys, weights, owner = keys[order], weights[order], owner[order]
        return keys, weights, owner

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per link over each word's links."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def texts(self) -> list[bytes]:
        """Each word's groups as text: first ids, a bar, second ids, and semicolons between groups."""
        order = np.argsort(np.concatenate([2 * self.group_a, 2 * self.group_b + 1]), kind="stable")
        marks_a, marks_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        marks_a[np.cumsum(self.in_a) - 1] = 1
        marks_b[np.cumsum(self.in_b) - 1] = 2 + (np.diff(self.word, append=-1) != 0)
        codes = np.concatenate([4 * self.a + marks_a, 4 * self.b + marks_b])[order]
        found = iter(b"".join(map(self.written.__getitem__, codes.tolist())).split(b"\n"))
        return [next(found) if s else b"" for s in self.spelled]


class _Words:
    """Aligned words that a worker has met, and the table in which it looks up their links."""

    def __init__(self, byte_level: str, pieces: str, table: Broadcast | None = None):
        self.aligner = _Aligner(byte_level, pieces)
        self.table = _Table(table.value, self.aligner.second) if table else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.totals = np.zeros((0, 7 if self.table else 5), np.int64)
        self.keys, self.starts, self.texts = np.zeros(0, np.int64), np.zeros(1, np.int64), []

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of all texts, and where each text's words begin."""
        if len(self.known) > KNOWN_WORDS or self.characters > KNOWN_CHARACTERS:
            self._forget()
        words = [self.aligner.words(t) if t else [] for t in texts]
        new = sorted(set().union(*words).difference(self.known))
        if new:
            self._learn(new)
        starts = np.cumsum([0, *map(len, words)])
        return np.fromiter((self.known[w] for ws in words for w in ws), np.int64, starts[-1]), starts

    def _learn(self, new: list[str]) -> None:
        found = self.aligner.align(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.characters += sum(map(len, new))
        totals = found.totals
        if self.table:
            counts, best = self.table.look_up(found.keys)
            looked_up = [found.per_word(found.weights * best), found.per_word(found.weights * counts)]
            totals = np.column_stack([totals, *looked_up])
            self.texts += found.texts()
        else:
            self.starts = np.append(self.starts, self.starts[-1] + found.starts[1:])
            self.keys = np.append(self.keys, found.keys)
        self.totals = np.concatenate([self.totals, totals])


class _Table:
    """Counts of pairs, found by their shard's perfect hash and verified by the pair beside each count."""

    def __init__(self, shards: list[tuple[int, bytes, bytes, bytes]], second: int):
        self.second, self.shards = second, {}
        for shard, function, pairs, counts in shards:
            pairs, counts = np.frombuffer(pairs, "<i8"), np.frombuffer(counts, "<i8")
            ids, place = np.unique(pairs // second, return_inverse=True)
            highest = np.zeros(len(ids), np.int64)
            np.maximum.at(highest, place, counts)
            self.shards[shard] = PerfectHash.from_bytes(function), pairs, counts, counts == highest[place]

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether no other pair of its first id has a higher one; zeros for pairs of other shards."""
        counts, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        order = np.argsort(shard := keys // self.second % SHARDS, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(SHARDS + 1))
        for n, (function, pairs, numbers, leads) in self.shards.items():
            mine = order[cuts[n]:cuts[n + 1]]
            at = function(keys[mine])
            if len(mine) and not np.array_equal(pairs[at], keys[mine]):
                raise ValueError("a pair was not counted: the documents have changed between the passes")
            counts[mine], best[mine] = numbers[at], leads[at]
        return counts, best


def _runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple[int, ...], Iterator[pa.RecordBatch]]]:
    """Rows in order of their first ``keys`` columns, grouped by them, each group as a stream of batches."""

    def cut() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
            changes = np.flatnonzero(sum((c[1:] != c[:-1] for c in columns), np.zeros(max(0, batch.num_rows - 1), bool))) + 1
            for start, end in zip([0, *changes], [*changes, batch.num_rows]):
                if end > start:
                    yield tuple(int(c[start]) for c in columns), batch.slice(start, end - start)

    for key, group in groupby(cut(), itemgetter(0)):
        yield key, (part for _, part in group)


def _numbers(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).to_numpy(zero_copy_only=False)


def _pair_counts(docs: DataFrame, byte_level: str, pieces: str, text: str) -> DataFrame:
    """``shard``, ``pair`` and ``docs``: how many of a task's documents link each pair."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, held = worker_model(_Words, byte_level, pieces), [], 0

        def merged() -> pa.RecordBatch:
            pairs, place = np.unique(np.concatenate([p for p, _ in waiting]), return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, place, np.concatenate([c for _, c in waiting]))
            waiting[:] = [(pairs, counts)]
            columns = [pairs // words.aligner.second % SHARDS, pairs, counts]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "pair", "docs"])

        for part in in_slices(batches):
            numbers, starts = words.numbers(part.column(0).to_pylist())
            owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
            unspelled = np.bincount(owner, words.totals[numbers, 0], part.num_rows) > 0
            numbers, owner = (x[~unspelled[owner]] for x in (numbers, owner))
            size = words.starts[numbers + 1] - words.starts[numbers]
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            keys = words.keys[np.repeat(words.starts[numbers], size) + nth]
            once = np.unique(np.repeat(owner, size) * words.aligner.pairs + keys) % words.aligner.pairs
            waiting.append(np.unique(once, return_counts=True))
            held += len(waiting[-1][0])
            if held > PAIRS_AT_ONCE:
                batch = merged()
                held = batch.num_rows
                if held > PAIRS_AT_ONCE // 2:
                    yield batch
                    waiting, held = [], 0
        if waiting:
            yield merged()

    return docs.select(F.col(text).cast("string")).mapInArrow(counted, "shard bigint, pair bigint, docs bigint")


def _hash_functions(pairs: DataFrame) -> DataFrame:
    """One row per shard: a perfect hash ``function`` of its distinct pairs, and these ``pairs`` in its order."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), parts in _runs(batches, 1):
            keys = np.concatenate([_numbers(p, 1) for p in parts])
            function = PerfectHash.build(keys)
            placed = np.zeros(len(keys), "<i8")
            placed[function(keys)] = keys
            yield pa.RecordBatch.from_pydict({"shard": [shard], "function": [function.to_bytes()], "pairs": [placed.tobytes()]})

    ordered = pairs.select("shard", "pair").distinct().repartition("shard").sortWithinPartitions("shard")
    return ordered.mapInArrow(numbered, "shard bigint, function binary, pairs binary")


def _summed(counts: DataFrame, functions: DataFrame) -> DataFrame:
    """One dense vector of counts per shard, in the order of its hash function: tasks' counts are added up
    within branches of tasks, and then the branches' vectors."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, _), parts in _runs(batches, 2):
            function = vector = None
            for part in parts:
                if function is None:
                    function = PerfectHash.from_bytes(part.column(4)[0].as_py())
                    vector = np.zeros(int(function.before[-1]), "<i8")
                    part = part.slice(1)
                np.add.at(vector, function(_numbers(part, 2).astype(np.int64)), _numbers(part, 3).astype(np.int64))
            yield pa.RecordBatch.from_pydict({"shard": [shard], "counts": [vector.tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), parts in _runs(batches, 1):
            vectors = (np.frombuffer(v.as_py(), "<i8") for part in parts for v in part.column(1))
            yield pa.RecordBatch.from_pydict({"shard": [shard], "counts": [sum(vectors).tobytes()]})

    branches = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1)))
    leaders = functions.select("shard", branches.alias("branch"), F.lit(-1).cast("long").alias("pair"), F.lit(0).cast("long").alias("docs"), "function")
    rows = leaders.unionByName(counts.withColumn("branch", F.col("task") % BRANCHES).drop("task"), allowMissingColumns=True)
    rows = rows.repartition("shard", "branch").sortWithinPartitions("shard", "branch", "pair")
    vectors = rows.mapInArrow(placed, "shard bigint, counts binary")
    return vectors.repartition("shard").sortWithinPartitions("shard").mapInArrow(added, "shard bigint, counts binary")


def pair_table(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """How many documents link each pair of ids: per ``shard`` of first ids a hash ``function``, ``pairs`` and ``counts``."""
    counts = saved(_pair_counts(docs, byte_level, pieces, text).withColumn("task", F.spark_partition_id()), "pair-counts")
    functions = saved(_hash_functions(counts), "pair-functions")
    return saved(functions.join(_summed(counts, functions), "shard"), "pair-table")


def _rounds(table: DataFrame, most: int) -> list[list[int]]:
    """Shards in lots of at most ``most`` bytes each, or of one shard."""
    lots, held = [[]], 0
    for shard, size in table.select("shard", F.expr("length(function) + length(pairs) + length(counts)")).orderBy("shard").collect():
        if lots[-1] and held + size > most:
            lots, held = [*lots, []], 0
        lots[-1].append(shard)
        held += size
    return lots


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text",
                      table_bytes: int = TABLE_BYTES) -> DataFrame:
    """How the tokens of two tokenizers meet in every document.

    ``byte_level`` is the file of a byte-level vocabulary whose ids follow its merges, ``pieces``
    a sentence-piece model that puts a space before each text; both lie at the same path on every
    executor. Per row of ``docs``: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair no other pair of the same first id exceeds in documents),
    ``count_sum`` (documents of its links' pairs, summed) and ``groups_sha256`` (of the groups as text).

    A text that is null or empty, or that the tokens of one tokenizer don't spell, has no tokens: zeros and an
    empty digest. Repeated rows count as documents of their own; an empty table gives an empty result.
    Each worker holds at most ``table_bytes`` of the table of pairs (or one shard of it). If the table is
    larger, the documents are aligned once for each part of it and the parts' results are added up.
    """
    lots = _rounds(table := pair_table(docs, byte_level, pieces, text), table_bytes)
    names = ["doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema[doc_id].dataType.simpleString()

    def part_of(rows: DataFrame, id_kind: str, shards: list[int]) -> DataFrame:
        held = table.filter(F.col("shard").isin(shards)).select("shard", "function", "pairs", "counts").collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1]), bytes(r[2]), bytes(r[3])) for r in held])

        def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = worker_model(_Words, byte_level, pieces, shared)
            for part in in_slices(batches):
                numbers, starts = words.numbers(part.column(1).to_pylist())
                sums = np.concatenate([np.zeros((1, 7), np.int64), np.cumsum(words.totals[numbers], axis=0)])
                totals = sums[starts[1:]] - sums[starts[:-1]]
                totals[totals[:, 0] > 0] = 0
                digests = [hashlib.sha256(b";".join([words.texts[n] for n in numbers[a:z].tolist()])).hexdigest() if some else ""
                           for a, z, some in zip(starts, starts[1:], totals[:, 1])]
                columns = [part.column(0), *(pa.array(c) for c in totals[:, 1:].T), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

        return rows.mapInArrow(described, f"doc {id_kind}, " + ", ".join(f"{n} bigint" for n in names[1:-1]) + ", groups_sha256 string")

    rows = docs.select(doc_id, F.col(text).cast("string"))
    if len(lots) == 1:
        return part_of(rows, kind, lots[0]).withColumnRenamed("doc", doc_id)
    rows = saved(rows.withColumn("_row", F.struct(F.monotonically_increasing_id().alias("n"), F.col(doc_id).alias("id"))), "numbered-texts")
    parts = [part_of(rows.select("_row.n", text), "bigint", lot) for lot in lots]
    first = parts[0]
    for other in parts[1:]:
        first = first.unionByName(other)
    whole = first.groupBy("doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return whole.join(rows.select(F.col("_row.n").alias("doc"), F.col("_row.id").alias("_id")), "doc").select(
        F.col("_id").alias(doc_id), *names[1:])
