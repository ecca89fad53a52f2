"""Document fingerprints that stay close when a text is edited: quartile bucket digests.

Every run of three bytes of a text is hashed into one of ``BUCKETS`` buckets. The digest
holds, per bucket, in which quartile its count lies, and the text's length on a logarithmic
scale. Two digests are compared bucket by bucket; the difference is bounded, so that
likeness runs from 0 to 1.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import in_slices

BUCKETS = 1024
MULTIPLIER = 2654435761
LEAST_RANGE = 5_000
RANGES = 20_000

# Mean difference per bucket between unrelated texts, from which on two digests count as wholly unlike.
UNLIKE = 1.0
LAST_PLACE = -(1 << 63)


def digest(text: bytes) -> np.ndarray:
    """The length code and then the quartile (0 to 3) of each bucket's count."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    triplets = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:] if len(raw) > 2 else raw[:0]
    counts = np.bincount(triplets * np.uint32(MULTIPLIER) >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    marks = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts[:, None] > marks).sum(1)
    return np.append(min(255, round(8 * math.log2(len(text) + 1))), quartiles).astype(np.uint8)


def encoded(parts: np.ndarray) -> str:
    """A digest as lower-case hex digits: the length code, then four buckets a byte."""
    four = parts[1:].reshape(-1, 4)
    return bytes([parts[0], *(four[:, 0] << 6 | four[:, 1] << 4 | four[:, 2] << 2 | four[:, 3])]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, 0 for those at least as different as unrelated texts."""
    buckets = np.abs(a[1:].astype(np.int16) - b[1:]).mean() / UNLIKE
    length = abs(int(a[0]) - int(b[0])) / 256
    return float(max(0.0, 1.0 - buckets - length))


def _range_bounds(docs: DataFrame, place: Column) -> np.ndarray:
    """Places that cut the documents into ranges of similar size, ascending, the largest included."""
    n, largest = docs.agg(F.count(place), F.max(place)).first()
    if not n:
        return np.array([0])
    ranges = 1 + n // max(LEAST_RANGE, n // RANGES)
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = docs.agg(F.percentile_approx(place, shares, max(10_000, 10 * ranges))).first()[0]
    return np.unique([*cuts, largest])


def edit_robustness(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", replaced: int = 3) -> DataFrame:
    """Fingerprint every document and a version whose end comes from another document.

    In order of descending id, the last ``1 / replaced`` of each text gives way to as many
    characters from the start of the next document's text (the first document follows the
    last). Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    likeness of the document's to the edited text's and to the next document's.

    ``doc_id`` is a whole number; null ids come last, and rows with equal ids follow each
    other in order of their texts. A null text counts as empty. An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # Null ids take the place below all others, so that ids stay whole numbers in every batch.
    bounds = _range_bounds(docs, F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_PLACE)))
    last = len(bounds) - 1

    @F.pandas_udf("array<int>")
    def ranges(places: pd.Series) -> pd.Series:
        # A range starts with its largest place. That document also closes the range before, marked by -1 - range.
        found = np.searchsorted(bounds, places.to_numpy())
        first = bounds[found] == places.to_numpy()
        before = np.where(found == last, 0, found + 1)
        return pd.Series([[r, -1 - b] if f else [r] for r, b, f in zip(found.tolist(), before.tolist(), first.tolist())])

    spread = rows.withColumn("_range", F.explode(ranges(F.coalesce("id", F.lit(LAST_PLACE))))).withColumn("closes", F.col("_range") < 0)
    spread = spread.withColumn("range", F.when(F.col("closes"), -1 - F.col("_range")).otherwise(F.col("_range"))).drop("_range")
    order = [F.col("range"), F.col("closes"), F.col("id").desc_nulls_last(), F.col("text")]
    ordered = spread.repartition("range").sortWithinPartitions(*order).select("id", "text", "range", "closes")
    compared = ordered.mapInArrow(lambda batches: _compared(batches, replaced), (
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))
    return compared.withColumnRenamed("id", doc_id)


def _compared(batches: Iterator[pa.RecordBatch], replaced: int) -> Iterator[pa.RecordBatch]:
    """Compare each document with its successor in the same range."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held = None
    for batch in in_slices(batches):
        out = []
        for doc, text, part, closes in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held[3]:
                if held[2] == part:
                    continue
                held = None
            own = digest(text.encode())
            if held and held[2] == part:
                before, cut = held[1], len(held[1]) // replaced
                changed = (before[:len(before) - cut] + text[:cut]).encode()
                edited = digest(changed)
                out.append((held[0], len(before), hashlib.sha256(changed).hexdigest(), encoded(held[4]), encoded(edited),
                            likeness(held[4], edited), likeness(held[4], own)))
            held = doc, text, part, closes, own
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(kinds), kinds)], names)
