"""Removed passages against a dictionary of all strings."""

import random

import numpy as np
import pytest

from sitepulse.llm.repeated_passages import ANCHOR, LAST, remove_repeats, repeated_columns


def plain(texts, ids, length):
    order = [LAST if i is None else i for i in ids]
    data = [(t or "").encode() for t in texts]
    first = {}
    for d, i in zip(data, order):
        for a in range(len(d) - length + 1):
            s = d[a:a + length]
            first[s] = min(first.get(s, LAST), i)
    out = []
    for d, i, name in zip(data, order, ids):
        gone = np.zeros(len(d) + 1, bool)
        for a in range(len(d) - length + 1):
            if first[d[a:a + length]] < i:
                gone[a:a + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(int)))
        spans = tuple(zip(edges[::2].tolist(), edges[1::2].tolist()))
        out.append((name, len(d), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [50, ANCHOR + 1, 90])
def test_matches_a_dictionary_of_all_strings(make_docs, prose, length):
    r = random.Random(length)
    shared = [prose(i, 20) for i in range(6)]
    texts = []
    for i in range(150):
        parts = [prose(1000 + i, r.randint(0, 30))]
        for _ in range(r.randint(0, 3)):
            s = r.choice(shared)
            a = r.randrange(len(s))
            parts.insert(r.randint(0, len(parts)), s[a: a + r.randint(length - 4, 160)])
        texts.append("".join(parts))
    texts += [texts[3], texts[3], "", None, "x" * 3000, "x" * 200, "ab" * 500, "ba" * 40, "x" * length, "é" * 60, "aé" * 60]
    ids = r.sample(range(-50, 5000), len(texts))
    ids[5] = ids[9] = None
    ids[10] = ids[11]
    got = [(x.doc_id, x.n_bytes, tuple(map(tuple, x.removed)), bytes(x.kept))
           for x in remove_repeats(make_docs(texts, ids), length).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain(texts, ids, length)))


def test_long_text_and_empty_table(make_docs, prose):
    long = prose(1, 120_000)
    rows = remove_repeats(make_docs([long, "x " + long[300_000:300_400] + " y"])).orderBy("doc_id").collect()
    assert bytes(rows[0].kept) == long.encode() and len(rows[1].removed) == 1 and len(rows[1].kept) <= 4
    assert remove_repeats(make_docs([])).collect() == []


def test_columns_of_aligned_rows():
    text = np.frombuffer(b"abcdefgxbcdefgabcdzzg", np.uint8).reshape(3, 7)
    first, last = repeated_columns(text, np.array([1, 2, 3]), np.zeros(3, int), np.full(3, 7), 4)
    assert first.tolist() == [-1, 1, 0] and last.tolist() == [-1, 3, 0]
