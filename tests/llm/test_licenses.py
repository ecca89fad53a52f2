"""License notices as authors write them, and texts with very many of them."""

from __future__ import annotations

import re
import time

import pytest

from starloom.llm.licenses import NOTICES, Scanner

GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the "
       "Free Software Foundation; either version {} of the License, or (at your option) any later version.")


@pytest.mark.parametrize("license, notice", [
    ("GPL-2.0", GNU.format("program", "General Public", "2")),
    ("GPL-3.0", GNU.format("program", "General Public", "3")),
    ("LGPL-2.1", GNU.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", GNU.format("library", "Lesser General Public", "3")),
    ("AGPL-3.0", GNU.format("program", "Affero General Public", "3")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "It is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
])
def test_common_notices(license, notice):
    found = Scanner(NOTICES)(f"Some words before it.\n{notice}\nAnd some after it.")
    assert [f[0] for f in found] == [license]


def test_each_notice_is_its_own_license():
    for license, notice in NOTICES:
        assert [f[0] for f in Scanner(NOTICES)(notice)] == [license], notice


def test_many_notices_in_one_text():
    text = "İ made-up file\nSPDX-License-Identifier: MIT OR Apache-2.0\nReleased under the ISC License.\n" * 4_000
    started = time.process_time()
    found = Scanner(NOTICES)(text)
    assert time.process_time() - started < 20
    lower = text.lower()
    words = [m.start() for m in re.finditer(r"\w+", lower)]
    assert [f[0] for f in found] == ["MIT OR Apache-2.0", "ISC"] * 4_000
    assert all(lower.startswith("spdx" if name != "ISC" else "released", words[first]) for name, _, first, _ in found)
