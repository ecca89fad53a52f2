"""Language identification by cross-parsing.

Each language is represented by a suffix automaton of sample text, which follows any string
that occurs in the sample. A document is cut greedily into phrases, each the longest match
from where the last one ended. Text in a language parses into few long phrases with that
language's sample and into many short ones with the others', so the language with the fewest
phrases wins.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import draw, in_slices, worker_model

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 40
SAMPLE_CHARS = 160_000
LEAST_CHARS = 2_000
LETTERS = 60
SEGMENT = 512
BREAK = np.int32(1 << 30)


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Sample text per language from documents whose language is known.

    Every language is learned, however rare. Each gives up to ``documents`` distinct texts,
    picked by a hash of the text, and where it has fewer, longer parts of them. All languages
    together give ``chars`` characters, or ``LEAST_CHARS`` each where that is more, so the
    model's size depends on the number of languages and not on the number of documents.
    The label ``und`` names no language.
    """
    labelled = labelled.filter(F.col(text).rlike(r"\p{L}") & (F.col(lang) != UNKNOWN)).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), draw("sample", text).alias("luck"))
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("luck")).collect()
    if not counts:
        return {}
    each = max(LEAST_CHARS, chars // len(counts))
    limits = labelled.sparkSession.createDataFrame(
        [(name, 4.0 * documents / n, each // min(n, documents)) for name, n in counts], "lang string, chance double, length int")
    picked = labelled.join(F.broadcast(limits), "lang").filter("luck < chance")
    # Copies of a text have the same luck and become one row before any rows are brought together.
    picked = picked.groupBy("lang", "luck").agg(F.min(F.expr("substring(text, 1, length)")).alias("part"))
    first = Window.partitionBy("lang").orderBy("luck")
    rows = picked.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= documents).orderBy("lang", "nth").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["part"])
    return {name: "\n".join(parts) for name, parts in samples.items()}


class _Parser:
    """Suffix automata of all languages, as tables of transitions between states, each over its language's own letters."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        letters = sorted({c for _, sample in samples for c in sample.lower() if c.isalpha()})
        # Code 0 is white space and all else that isn't a letter, 1 a letter that no sample has, 2 padding.
        self.codes = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)], np.int32)
        self.codes[[ord(letter) for letter in letters]] = np.arange(3, 3 + len(letters))
        self.tables = [self._table(self.coded(sample), 3 + len(letters)) for _, sample in samples]

    def coded(self, text: str) -> np.ndarray:
        """Codes of a text's characters in lower case, each run of non-letters as one."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        codes = self.codes[points]
        return codes[(codes > 0) | np.append(True, codes[:-1] > 0)] if len(codes) else codes

    def _table(self, sample: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray]:
        """The language's own code for each of the ``codes``, and the flat table: where each state goes on each own code.

        Letters that the sample lacks have the own code 1. From the 61st on, its letters share codes. BREAK is
        set where a new phrase starts.
        """
        own = np.ones(codes, np.int32)
        own[[0, 2]] = 0, 2
        letters = [code for code, _ in Counter(sample[sample > 2].tolist()).most_common()]
        own[letters] = 3 + np.arange(len(letters)) % LETTERS
        width = 3 + min(LETTERS, len(letters))
        follow: list[dict[int, int]] = [{}]
        link, depth, last = [-1], [0], 0
        for code in own[sample].tolist():
            new = len(follow)
            follow.append({})
            link.append(0)
            depth.append(depth[last] + 1)
            at, last = last, new
            while at >= 0 and code not in follow[at]:
                follow[at][code] = new
                at = link[at]
            if at < 0:
                continue
            old = follow[at][code]
            if depth[old] == depth[at] + 1:
                link[new] = old
                continue
            copy = len(follow)
            follow.append(dict(follow[old]))
            link.append(link[old])
            depth.append(depth[at] + 1)
            while at >= 0 and follow[at].get(code) == old:
                follow[at][code] = copy
                at = link[at]
            link[old] = link[new] = copy
        start = np.zeros(width, np.int32)
        start[list(follow[0])] = list(follow[0].values())
        table = np.repeat((start * width | BREAK)[None], len(follow), 0)
        for state, goes in enumerate(follow):
            table[state, list(goes)] = np.array(list(goes.values()), np.int32) * width
        table[:, 2] = np.arange(len(follow), dtype=np.int32) * width
        return own, table.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text (rows) and language (columns); texts advance side by side in segments."""
        coded = [self.coded(t) for t in texts]
        parts = [max(1, math.ceil(len(c) / SEGMENT)) for c in coded]
        padded = np.full(sum(parts) * SEGMENT, 2, np.int32)
        starts = np.cumsum([0, *parts[:-1]])
        for at, codes in zip(starts, coded):
            padded[at * SEGMENT:at * SEGMENT + len(codes)] = codes
        steps = np.ascontiguousarray(padded.reshape(-1, SEGMENT).T)
        found = []
        for own, table in self.tables:
            state, count = np.zeros(steps.shape[1], np.int32), np.ones(steps.shape[1], np.int32)
            for codes in steps:
                state = table.take(state + own.take(codes))
                count += state >> 30
                state &= BREAK - 1
            found.append(np.add.reduceat(count, starts))
        return np.stack(found, 1)

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and probability of each text, every extra phrase costing a reference into the sample."""
        counts = self.phrases(texts)
        best = counts.argmin(1)
        odds = np.exp2(-12.0 * (counts - counts.min(1, keepdims=True))).sum(1)
        return [(self.languages[b], float(1 / o)) for b, o in zip(best, odds)]


def with_language(docs: DataFrame, samples: dict[str, str], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (by default all) of ``docs``, then ``lang_pred`` and ``score`` from 0 to 1.

    A text that is null or has no letters is ``und`` with score 0, as is every text when
    there are no samples. Only the text decides.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    known = tuple(sorted(samples.items()))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = worker_model(_Parser, known) if known else None
        for part in in_slices(batches):
            texts = part.column(part.num_columns - 1).to_pylist()
            spoken = [i for i, t in enumerate(texts) if parser and t and any(map(str.isalpha, t))]
            found = [(UNKNOWN, 0.0)] * len(texts)
            for i, answer in zip(spoken, parser([texts[i] for i in spoken]) if spoken else []):
                found[i] = answer
            names, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*part.schema.names[:-1], "lang_pred", "score"])

    results = docs.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select(*keep, F.col(text).cast("string").alias("_text")).mapInArrow(named, results)
