"""Aligned tokens against a plain alignment of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import alignment
from starloom.llm.perfect_hash import PerfectHash

# Made-up texts: piled white space, unspellable signs, scripts without spaces, strings of special tokens.
TEXTS = [
    "hello world", "  a  b \n\n c\t\td ", "", None, " ", "a▁b", "\n", "x<|endoftext|>y <s>z</s>", "日本語のテキスト、これは。 дом  　x",
    "a\x00b\x1cc \x1f d", "hello world", "hello\nworld\n foo", "\n\nabc\r\ndef;\r\n", "🎉🎉 é é", "haha" * 3000, "don't 's 'll x's",
    " lead", "trail ", "a b \u0085 c", "tab\tword next\n\tindent",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(rows, files):
    """Both tokenizers over whole texts, groups cut one token at a time, pairs counted in a dictionary."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    spelled = {n: bytes(alignment._BYTES[c] for c in token) for token, n in first.get_vocab().items() if token != "<|endoftext|>"}
    counts, texts = Counter(), []
    for doc, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [spelled[n] for n in a]
        bytes_b = [bytes([int(second.id_to_piece(n)[3:5], 16)]) if second.is_byte(n) else second.id_to_piece(n).replace("▁", " ").encode() for n in b]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ends_a, ends_b = (np.cumsum([len(x) for x in part]).tolist() for part in (bytes_a, bytes_b))
            before = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                groups.append([[n for n, e in zip(ids, ends) if before < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))])
                before = end
        counts.update({(x, y) for xs, ys in groups for x in xs for y in ys})
        texts.append((doc, groups))
    highest = defaultdict(int)
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    for doc, groups in texts:
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        written = ";".join("|".join(",".join(map(str, part)) for part in group) for group in groups)
        yield (doc, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("table_bytes", [1 << 27, 1])
def test_aligned_documents_equal_plain_alignment(spark, files, table_bytes):
    rows = [*enumerate(TEXTS), (None, "hello there"), (0, TEXTS[0])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, shard string").repartition(3)
    got = alignment.aligned_documents(docs, *files, table_bytes=table_bytes).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain(rows, files)))


def test_long_groups_are_counted_not_listed(spark, files, monkeypatch):
    docs = ["hahahaha", "xyxyxy zz"]
    aligner = alignment._Aligner(*files)
    listed = aligner.align(docs)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 0)
    counted = aligner.align(docs)
    assert np.array_equal(listed.totals, counted.totals)
    assert set(listed.keys.tolist()) == set(counted.keys.tolist())


def test_no_documents(spark, files):
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1000, 50_000])
def test_perfect_hash_numbers_keys_from_0(n):
    keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
    function = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert np.array_equal(np.sort(function(keys)), np.arange(n))
