"""Finding license notices in documents by patience alignment.

A notice is aligned with a stretch of text as in patience diff: words that occur exactly once
in both are anchors, the longest run of anchors in the same order on both sides is kept, and
the gaps between them are aligned in the same way. The share of the notice's words that find
a partner is its coverage, so reworded, wrapped or damaged notices are still recognised. The
words that tell licenses apart, such as names and versions, must match all the same.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import in_slices

COVERAGE = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_BSD_2 = (f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
          "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
          "following disclaimer in the documentation and/or other materials provided with the distribution.")
_GNU = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free "
        "Software Foundation, either version {} of the License, or any later version.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Notices that authors are asked to put in their files, or commonly do, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", f"This program {_GNU.format('General Public', '2')}"),
    ("GPL-3.0", f"This program {_GNU.format('General Public', '3')}"),
    ("LGPL-2.1", f"This library {_GNU.format('Lesser General Public', '2.1')}"),
    ("LGPL-3.0", f"This library {_GNU.format('Lesser General Public', '3')}"),
    ("AGPL-3.0", f"This program {_GNU.format('Affero General Public', '3')}"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", f"{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("0BSD", _ISC),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Released under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# Words that tell licenses apart, besides version numbers.
TELLING = frozenset("apache mit isc bsd gnu lesser affero mozilla eclipse boost cc cc0 nc nd sa noncommercial noderivatives sharealike".split())

# A line that names its license or an expression of several, as in "MIT OR Apache-2.0".
_NAMED = r"\(*[\w.:-]*\w\+?\)*"
_SPDX = re.compile(rf"(?<!\w)SPDX-License-Identifier:[ \t]*({_NAMED}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAMED})*)", re.IGNORECASE)

_WORD = re.compile(r"\w+")
Pair = tuple[int, int]


def patience(text: list[str], notice: list[str]) -> list[Pair]:
    """Positions in both word lists that the alignment matches, in order."""
    found: list[Pair] = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        anchors = _in_order(_unique_pairs(text[a:b], notice[c:d]))
        for (x, y), (u, v) in zip([(-1, -1), *anchors], [*anchors, (b - a, d - c)]) if anchors else []:
            gaps.append((a + x + 1, a + u, c + y + 1, c + v))
        found += [(a + x, c + y) for x, y in anchors]
    return sorted(found)


def _unique_pairs(text: list[str], notice: list[str]) -> list[Pair]:
    """Positions of the words that occur exactly once in both lists, in order of the text."""
    once = {w for w, n in Counter(text).items() if n == 1} & {w for w, n in Counter(notice).items() if n == 1}
    at = {w: i for i, w in enumerate(notice) if w in once}
    return [(i, at[w]) for i, w in enumerate(text) if w in once]


def _in_order(pairs: list[Pair]) -> list[Pair]:
    """The longest subsequence whose second positions rise too, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [y], [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


class Scanner:
    """Notices prepared for scanning many texts."""

    def __init__(self, notices: list[tuple[str, str]], coverage: float = COVERAGE):
        self.coverage = coverage
        self.notices = [(name, _WORD.findall(text.lower())) for name, text in notices]
        common = Counter(w for _, words in self.notices for w in set(words))
        # A text that covers a notice lacks fewer words than this, so it has one of any so many of them.
        self.signs = [sorted(set(words), key=lambda w: (-min(len(w), 7), -common[w], w))[:self._missing(words) + 1]
                      for _, words in self.notices]
        self.all_signs = sorted({w for signs in self.signs for w in signs})

    def _missing(self, words: list[str]) -> int:
        return len(words) - math.ceil(self.coverage * len(words))

    @staticmethod
    def _same_license(words: list[str], notice: list[str], pairs: list[Pair]) -> bool:
        """Whether all telling words of the notice found a partner, and no others stand between the matched words."""
        versions = {w for w in notice if w.isdigit() and w != "0"}
        matched = {x for x, _ in pairs}
        others = {words[x] for x in range(pairs[0][0], pairs[-1][0]) if x not in matched}
        return (versions | TELLING & set(notice)) <= {notice[y] for _, y in pairs} and not others & TELLING and not (
            versions and any(w.isdigit() and w != "0" for w in others))

    @staticmethod
    def _named(text: str) -> list[tuple[str, int, int]]:
        """License, first word and number of words of each line that names its license."""
        named, before, counted = [], 0, 0
        for m in _SPDX.finditer(text):
            before += len(_WORD.findall(text[counted:m.start()].lower()))
            counted = m.start()
            named.append((m[1], before, len(_WORD.findall(m[0].lower()))))
        return named

    def __call__(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, coverage, first word and number of words of each notice, in order of the text."""
        lower = text.lower()
        present = {w for w in self.all_signs if w in lower}
        named = self._named(text) if "spdx-license-identifier" in lower else []
        if not present and not named:
            return []
        words = _WORD.findall(lower)
        places: dict[str, list[int]] = {}
        for i, w in enumerate(words):
            if w in present:
                places.setdefault(w, []).append(i)
        found = [(n, 1.0, first, first + n, name) for name, first, n in named]
        for (name, notice), signs in zip(self.notices, self.signs):
            slack = 2 + len(notice) // 4
            tried = -1
            for start in sorted({i - notice.index(w) for w in signs for i in places.get(w, ())}):
                if tried >= 0 and start <= tried:
                    continue
                tried = start + slack // 2
                # A whole copy is taken as it lies; words around it, such as a second copy, could draw the alignment away.
                whole = start >= 0 and words[start:start + len(notice)] == notice
                first = start if whole else max(0, start - slack)
                stretch = notice if whole else words[first:start + len(notice) + 2 * slack]
                pairs = patience(stretch, notice)
                if len(pairs) >= self.coverage * len(notice) and self._same_license(stretch, notice, pairs):
                    found.append((len(pairs), len(pairs) / len(notice), first + pairs[0][0], first + pairs[-1][0] + 1, name))
        chosen: list[tuple[int, int, str, float]] = []  # in order of the text, so only neighbours can overlap
        for _, share, first, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            i = bisect_left(chosen, (first,))
            if (i == 0 or chosen[i - 1][1] <= first) and (i == len(chosen) or end <= chosen[i][0]):
                chosen.insert(i, (first, end, name, share))
        return [(name, share, first, end - first) for first, end, name, share in chosen]


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    notices: list[tuple[str, str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row per license notice found in whole texts: ``license``, ``coverage``, ``first_word``, ``n_words``.

    A notice counts from ``coverage`` of its words on. Where several match the same words, the
    one with the most matched words and then the best covered wins. ``SPDX-License-Identifier``
    lines give the license that they name. Words are counted from 0 over runs of letters,
    digits and underscores. Documents without a notice, with a null text among them, give no
    row; repeated rows give repeated results.
    """
    scan = Scanner(NOTICES if notices is None else notices, coverage)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [(doc, *hit) for doc, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if t for hit in scan(t)]
            kinds = [batch.schema.types[0], pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc", "license", "coverage", "first_word", "n_words"])

    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        scanned, f"doc {kind}, license string, coverage double, first_word bigint, n_words bigint")
    return found.withColumnRenamed("doc", doc_id)
