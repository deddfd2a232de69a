"""Groups of near duplicates against a comparison of every two texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sitepulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from sitepulse.llm.shingles import shingle_sets
from sitepulse.operators.components import components


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, ids, size, percent):
    sets = [plain_set(t, size) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, d in enumerate(ids):
        groups.setdefault(find(i), []).append(d)
    return sorted((d, len(sets[i]), min(groups[find(i)])) for i, d in enumerate(ids))


def edited(text, r, n):
    words = text.split(" ")
    for _ in range(n):
        words[r.randrange(len(words))] = f"w{r.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 60)])
def test_groups_match_all_pairs(make_docs, prose, size, percent):
    r = random.Random(size)
    common = prose(99, 30)
    texts = [None, "", "One two", "one  TWO", "one", "É x y z", "é x y z", " \n "]
    for s in range(25):
        base = prose(s, r.randint(3, 120)) + (" " + common if s % 2 else "")
        texts += [edited(base, r, k) for k in [0, 0, 1, 1, 2, 3, 4, 6, 8]]
    base = prose(500, 100)
    texts += [edited(base, r, r.randint(0, 9)) for _ in range(120)]
    r.shuffle(texts)
    ids = r.sample(range(10_000), len(texts))
    got = sorted(tuple(x) for x in near_duplicate_groups(make_docs(texts, ids), size, percent).collect())
    assert got == plain_groups(texts, ids, size, percent)


def test_missing_and_repeated_ids(make_docs):
    rows = near_duplicate_groups(make_docs(["a b c d e f"] * 3 + [None], [None, 4, 4, None])).collect()
    assert sorted(map(repr, map(tuple, rows))) == ["(4, 2, 4)", "(4, 2, 4)", "(None, 0, None)", "(None, 2, 4)"]
    assert near_duplicate_groups(make_docs([])).collect() == []


def test_one_row_of_each_group_stays(make_docs, prose):
    a, b, c, d, e, f, g = (prose(s, 60) for s in range(7))
    texts = [a, a + " more", b, c, d, e, f, f + " more", g + " more", g, None, None]
    ids = [5, None, None, None, 7, 7, None, None, 9, 9, None, 7]
    docs = make_docs(texts, ids)
    kept = drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    left = [(r.doc_id, (r.text or "").removesuffix(" more")) for r in kept.collect()]
    want = [(5, a), (None, b), (None, c), (7, d), (7, e), (None, f), (9, g), (None, ""), (7, "")]
    assert sorted(left, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("text", ["Hello world", "one two three"])
def test_short_text_alone_in_a_batch(make_docs, text):
    for size in (4, 5):
        assert [len(s) for s in shingle_sets(pa.array([text]), size)] == [1]
    assert [tuple(r) for r in near_duplicate_groups(make_docs([text])).collect()] == [(0, 1, 0)]


def test_shingle_hashes_tell_texts_apart():
    r = random.Random(4)
    texts = ["".join(r.choices("abB é\t\n漢", k=r.randint(0, 12))) for _ in range(3000)] + [None, "x" * 5_000_000]
    sets = list(shingle_sets(pa.array(texts), 2))
    assert len(sets) == len(texts) and all((np.diff(s.astype(object)) > 0).all() for s in sets)
    seen = {}
    for text, found in zip(texts, sets):
        want = plain_set(text, 2)
        assert len(want) == len(found)
        assert seen.setdefault(found.tobytes(), want) == want
    assert len(seen) == len({frozenset(w) for w in seen.values()})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 300)] + [(7, 7), (500, 400), (400, 500)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 300)} | {400: 400, 500: 400}
