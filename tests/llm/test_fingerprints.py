"""Fingerprints of edited texts against a plain loop over all documents, null and repeated ids included."""

from __future__ import annotations

import hashlib

import pytest

from starloom.llm import digest


@pytest.mark.parametrize("ids", [
    [None, None, None],
    [None, 1 << 60, (1 << 60) + 1],
    [None, (1 << 53) + 1, (1 << 53) + 2, (1 << 53) + 3, None, 7, 7, -(1 << 62)],
    [5],
])
def test_every_row_is_edited_with_the_next_documents_text(spark, monkeypatch, ids):
    monkeypatch.setattr(digest, "LEAST_RANGE", 2)  # several ranges even in a small table
    rows = [(n, f"{k} text of its own, number {k * k}" if k != 1 else None) for k, n in enumerate(ids)]
    order = sorted(((n, t or "") for n, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = []
    for (n, text), (_, following) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        expected.append((n, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = digest.edit_robustness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == sorted(expected, key=str)
