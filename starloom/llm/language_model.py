"""Scoring documents by a bigram model with deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word before it, how
often it occurs at all, and an equal share for every known word and one unknown. The weights
depend on how frequent the preceding word is, since rare contexts say little. They are learned
by expectation-maximisation on held-out counts: each part of the training text is predicted
from the counts of all other parts.

The counts of all n-grams grow with the corpus and are never gathered in one place. Documents
are held as blocks of word numbers. Each block asks for the counts of the n-grams it contains,
the requests are added up per range of n-gram hashes, and every block gets its answers back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import in_slices, saved

BLOCK_TOKENS = 1_000_000
KEYS_PER_RANGE = 4_000_000
PARTS = 8
END = b"\n"
EM_STEPS = 60

# Histogram of training events: per context-frequency bucket, the logarithms (in steps of 1 / STEPS bits) of how much
# likelier the bigram and the unigram estimate make a word than an equal share. The last bin of each holds estimates of 0.
CONTEXTS = 24
STEPS = 4
BINS = 40 * STEPS


def _packed(values: np.ndarray) -> bytes:
    """An array of whole numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    if not n:
        return np.zeros(0, kind)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (id, training or not, text) as numbers into a list of word hashes."""
    docs, trains, lengths, tokens, ids = [], [], [], [], {END: 0}

    def block() -> pa.RecordBatch:
        numbers = np.fromiter(chain.from_iterable(tokens), np.int32, sum(lengths))
        counts = np.bincount(numbers, minlength=len(ids))
        frequent = np.argsort(-counts, kind="stable")  # small numbers for frequent words compress best
        place = np.empty(len(ids), np.int32)
        place[frequent] = np.arange(len(ids), dtype=np.int32)
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in ids], np.uint64)[frequent]
        known = np.repeat(np.array(trains, bool), lengths)
        columns = [[uuid.uuid4().hex], [docs], [trains], [lengths], [len(ids)], [hashes.tobytes()], [_packed(place[numbers])],
                   [len(numbers)], [int(known.sum())]]
        kinds = [pa.string(), pa.list_(kind), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.binary(),
                 pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], BLOCK_FIELDS)

    size = 0
    for batch in in_slices(batches):
        kind = batch.schema.types[0]
        for doc, train, text in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1), batch.column(2).cast(pa.binary())))):
            words = (text or b"").lower().split()
            docs.append(doc)
            trains.append(bool(train))
            lengths.append(len(words) + 1)
            tokens.append([*(ids.setdefault(w, len(ids)) for w in words), 0])
            size += len(words) + 1
            if size >= BLOCK_TOKENS:
                yield block()
                docs, trains, lengths, tokens, ids, size = [], [], [], [], {END: 0}, 0
    if docs:
        yield block()


BLOCK_FIELDS = ["block", "docs", "trains", "lengths", "n_words", "words", "tokens", "n_tokens", "n_train"]


class _Block:
    """A block's tokens and its distinct n-grams of both orders, in order of their hashes."""

    def __init__(self, row: dict):
        hashes = np.frombuffer(row["words"], np.uint64)
        tokens = _unpacked(row["tokens"], row["n_tokens"], np.int32)
        self.lengths = np.array(row["lengths"], np.int64)
        self.known = np.repeat(np.array(row["trains"], bool), self.lengths)
        self.starts = np.append(0, np.cumsum(self.lengths)[:-1])
        # The end of the document before, which every text follows, is the context of its first word.
        before = np.append(np.int32(np.flatnonzero(hashes == xxhash.xxh3_64_intdigest(END))[0]), tokens[:-1])
        order = np.argsort(hashes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        keys = mixed[before] + hashes[tokens]
        keys ^= keys >> np.uint64(29)
        keys *= np.uint64(0xBF58476D1CE4E5B9)
        pairs, pair = np.unique(keys, return_inverse=True)
        self.grams = {1: hashes[order], 2: pairs}
        self.word, self.context, self.pair = place[tokens], place[before], pair


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes begins in sorted ``keys``, and the end."""
    return np.append(np.searchsorted(keys, np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)), len(keys))


def _requests(ranges: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in in_slices(batches, 1) for r in batch.to_pylist()):
            block = _Block(row)
            for n, index in ((1, block.word), (2, block.pair)):
                keys = block.grams[n]
                counts = np.bincount(index[block.known], minlength=len(keys)).astype(np.uint32)
                cuts = _ranges(keys, ranges)
                spans = [(k, a, z) for k, (a, z) in enumerate(zip(cuts, cuts[1:])) if z > a]
                columns = [[n] * len(spans), [k for k, _, _ in spans], [row["block"]] * len(spans), [z - a for _, a, z in spans],
                           [_packed(np.diff(keys[a:z], prepend=np.uint64(0))) for _, a, z in spans], [_packed(counts[a:z]) for _, a, z in spans]]
                kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["n", "range", "block", "size", "keys", "counts"])
    return ask


def _answers(asked: pd.DataFrame) -> pd.DataFrame:
    """Add up what all blocks counted for the n-grams of one range, and tell each block the totals."""
    sizes = asked["size"].to_numpy()
    keys = np.concatenate([np.cumsum(_unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(asked["keys"], sizes)])
    counts = np.concatenate([_unpacked(c, n, np.uint32) for c, n in zip(asked["counts"], sizes)])
    distinct, which = np.unique(keys, return_inverse=True)
    totals = np.bincount(which, counts, len(distinct)).astype(np.uint64)
    parts = np.split(totals[which], np.cumsum(sizes)[:-1])
    types = [int(np.count_nonzero(totals)), *[0] * (len(asked) - 1)]
    return asked[["n", "range", "block", "size"]].assign(totals=[_packed(p) for p in parts], types=types)


def _estimates(row: dict, deleted: bool, n_types: int, n_train: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per token: its position, its count, its context's count, and the bigram and unigram estimate.

    With ``deleted``, only training tokens, each part of them without its own counts.
    """
    block = _Block(row)
    totals = {n: np.concatenate([_unpacked(a["totals"], a["size"], np.uint64) for a in sorted(row["answers"], key=lambda a: a["range"])
                                 if a["n"] == n]).astype(np.int64) for n in (1, 2)}
    part = np.repeat(np.arange(len(block.lengths)) % PARTS, block.lengths)
    for k in range(PARTS) if deleted else (None,):
        at = np.arange(len(block.word)) if k is None else np.flatnonzero(block.known & (part == k))
        word, context, pair = block.word[at], block.context[at], block.pair[at]
        words, pairs, size = totals[1][word], totals[2][pair], n_train
        contexts = totals[1][context]
        if k is not None:
            own = np.bincount(word, minlength=len(totals[1]))
            words, contexts = words - own[word], contexts - own[context]
            pairs, size = pairs - np.bincount(pair, minlength=len(totals[2]))[pair], n_train - len(at)
        yield at, words, contexts, pairs / np.maximum(contexts, np.maximum(pairs, 1)), words / max(size, 1)


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """The context-frequency bucket: 0 for unseen contexts, then one per doubling."""
    return np.minimum(np.ceil(np.log2(contexts + 1)), CONTEXTS - 1).astype(np.int64)


def _bins(estimate: np.ndarray, n_types: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        steps = np.round(np.log2(estimate * (n_types + 1)) * STEPS)
    return np.where(estimate > 0, np.clip(steps + 8 * STEPS, 0, BINS - 2), BINS - 1).astype(np.int64)


def learned_weights(events: pd.DataFrame) -> np.ndarray:
    """Mixture weights (bigram, unigram, equal share) per bucket from the histogram of held-out events."""
    weights = np.full((CONTEXTS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    ratio = np.append(np.exp2((np.arange(BINS - 1) - 8 * STEPS) / STEPS), 0.0)
    for bucket, group in events.groupby("bucket"):
        likely = np.stack([ratio[group["pair_bin"]], ratio[group["word_bin"]], np.ones(len(group))], 1)
        n = group["n"].to_numpy(float)
        for _ in range(EM_STEPS):
            share = likely * weights[bucket]
            expected = (share / share.sum(1, keepdims=True) * n[:, None]).sum(0)
            # One more event per estimate keeps every weight above 0, so no text becomes impossible.
            weights[bucket] = (expected + [float(bucket > 0), 1, 1]) / (n.sum() + 2 + (bucket > 0))
    return weights


def score_documents(docs: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probability of every document under a model of those where ``train`` is true.

    Words are split at ASCII white space with A-Z in lower case, and every text ends with one
    more token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (unigrams with one added to each count) and ``score``, both
    as base-10 logarithms. A null text counts as empty, a null ``train`` as false. Repeated rows
    each count; an empty table gives no rows, and without training text every word is unknown.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    blocks = saved(docs.select(doc_id, F.col(train).cast("boolean"), F.col(text).cast("string")).mapInArrow(
        _blocks, f"block string, docs array<{kind}>, trains array<boolean>, lengths array<int>, n_words bigint, words binary, "
                 "tokens binary, n_tokens bigint, n_train bigint"), "token-blocks")
    size, n_train = (x or 0 for x in blocks.agg(F.sum("n_tokens"), F.sum("n_train")).first())
    ranges = 1 + size // KEYS_PER_RANGE
    requests = blocks.mapInArrow(_requests(ranges), "n int, range int, block string, size bigint, keys binary, counts binary")
    answers = saved(requests.groupBy("n", "range").applyInPandas(
        _answers, "n int, range int, block string, size bigint, totals binary, types bigint"), "ngram-counts")
    n_types = answers.filter("n = 1").agg(F.sum("types")).first()[0] or 0
    per_block = answers.groupBy("block").agg(F.collect_list(F.struct("n", "range", "size", "totals")).alias("answers"))
    answered = saved(blocks.join(per_block, "block"), "answered-blocks")

    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CONTEXTS * BINS * BINS, np.int64)
        for row in (r for batch in in_slices(batches, 1) for r in batch.to_pylist()):
            for _, _, contexts, pairs, words in _estimates(row, True, n_types, n_train):
                cell = (_bucket(contexts) * BINS + _bins(pairs, n_types)) * BINS + _bins(words, n_types)
                counts += np.bincount(cell, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used // BINS ** 2, used // BINS % BINS, used % BINS, counts[used])],
                                         ["bucket", "pair_bin", "word_bin", "n"])

    held_out = answered.mapInArrow(events, "bucket bigint, pair_bin bigint, word_bin bigint, n bigint")
    weights = learned_weights(held_out.groupBy("bucket", "pair_bin", "word_bin").agg(F.sum("n").alias("n")).toPandas())

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, row in ((b.schema.field("docs").type.value_type, r) for b in in_slices(batches, 1) for r in b.to_pylist()):
            lengths = np.array(row["lengths"])
            starts = np.append(0, np.cumsum(lengths)[:-1])
            _, counts, contexts, pairs, words = next(_estimates(row, False, n_types, n_train))
            mix = weights[_bucket(contexts)]
            mixed = np.log10(mix[:, 0] * pairs + mix[:, 1] * words + mix[:, 2] / (n_types + 1))
            base = np.log10((counts + 1) / (n_train + n_types + 1))
            columns = [pa.array(row["docs"], ids), pa.array(lengths, pa.int64()),
                       pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)), pa.array(np.full(len(lengths), n_train)),
                       pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(mixed, starts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = answered.mapInArrow(scores, f"doc {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("doc", doc_id)
