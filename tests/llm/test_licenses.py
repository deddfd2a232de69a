"""Licence notices put into invented prose are found where they are."""

import random

import numpy as np

from sitepulse.llm.license_texts import TEMPLATES
from sitepulse.llm.licenses import align, find_licenses

#: The longest template of each licence.
TEXTS = dict(sorted(TEMPLATES, key=lambda t: len(t[1])))


def found(docs):
    out = {}
    for r in find_licenses(docs).orderBy("doc_id", "start").collect():
        out.setdefault(r.doc_id, []).append((r.license, r.coverage, r.start, r.end))
    return out


def test_every_template_is_found_at_its_place(make_docs, prose):
    texts, want = [], []
    for i, (name, text) in enumerate(TEMPLATES):
        before = "é漢 " + prose(i, 50) + ".\n"
        texts.append(before + text + ".\n" + prose(i + 100, 40))
        want.append((name, 1.0, len(before), len(before) + len(text.rstrip(".\"/ "))))
    rows = found(make_docs(texts + [None, "", prose(1, 3000), "License"]))
    assert rows == {i: [w] for i, w in enumerate(want)}


def test_changed_and_repeated_notices(make_docs, prose):
    words = dict(TEMPLATES)["MIT"].split()
    r = random.Random(1)
    for k in (20, 45, 70):
        words[k] = "changed"
    del words[30]
    words.insert(60, "extra")
    rows = found(make_docs([prose(1, 20) + " " + " ".join(words), "RELEASED under the  MIT license! " * 50, " ".join(words[:30]),
                            "licensed under cc by-nc 4.0"]))
    assert [x[0] for x in rows[0]] == ["MIT"] and 0.9 < rows[0][0][1] < 1
    assert len(rows[1]) == 50 and 2 not in rows and [x[0] for x in rows[3]] == ["CC-BY-NC-4.0"]


def test_names_and_versions_are_told_apart(make_docs):
    texts = {"Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
             "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
             "Licensed under CC BY 3.0": None, "Licensed under CC BY-NC-SA 4.0": None,
             "Licensed under the Apache License, Version 1.1": None, "Licensed under the BSD License": None,
             "Licensed under the Apache License, Version 2": "Apache-2.0", "// SPDX-License-Identifier: MIT": "MIT",
             "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "SPDX-License-Identifier: OFL-1.1": None,
             TEXTS["GPL-3.0"].replace("version 3", "version 2"): "GPL-2.0",
             TEXTS["GPL-3.0"].replace("version 3", "version 1"): None}
    rows = found(make_docs(list(texts)))
    assert {t: [x[0] for x in rows.get(i, [])] for i, t in enumerate(texts)} == {
        t: [name] if name else [] for t, name in texts.items()}


def test_alignment():
    words = np.array([9, 1, 2, 7, 3, 4, 5, 9], np.uint64)
    assert align(np.array([1, 2, 3, 4, 5], np.uint64), words, 1) == (4, 5, 1, 7)
    assert align(np.array([8], np.uint64), words, 0) == (0, 0, 0, 0)


def test_empty_table(make_docs):
    assert find_licenses(make_docs([])).collect() == []


def test_thousands_of_notices_in_one_text(make_docs):
    rows = found(make_docs(["é. Released under the MIT license!\n" * 4_000]))[0]
    assert len(rows) == 4_000 and {b[2] - a[2] for a, b in zip(rows, rows[1:])} == {35}
