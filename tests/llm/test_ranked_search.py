"""Ranked search against scores worked out for every document in plain Python."""

import re
from collections import Counter
from math import floor, log

import pytest

from sitepulse.llm import ranked_search
from sitepulse.llm.ranked_search import build_index, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(texts, ids, queries, k):
    counts = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    df = Counter(t for c in counts for t in c)
    rows = []
    for item, query in queries:
        scores = []
        for doc, c in zip(ids, counts):
            m = 75 + 25 * c.total() * n_docs // max(1, total)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(query) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        rows += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:k])]
    return rows


def corpus(prose):
    texts = [prose(i % 50, 3 + i % 170) + (" common" if i % 3 else "") for i in range(600)]
    texts += [None, "", " .-! ", "É é A-b a_B", "漢字 x1 X1", "echo " * 400, "common " * 90 + "rare"] + ["twin words"] * 40
    return texts


def queries_of(texts):
    return [(i, t) for i, t in enumerate([texts[7], "common", "common common twin", texts[49], "echo RARE", "é a b x1", None,
                                          "", "unheard", texts[100][:80]])] + [(3, texts[49]), (None, "rare")]


@pytest.mark.parametrize("shard_docs, block, k", [(1 << 16, 128, 20), (40, 4, 5)])
def test_results_match_a_full_scan(spark, make_docs, prose, monkeypatch, shard_docs, block, k):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", 1 << 14 if block == 4 else 8 << 20)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "PASS_QUERIES", 5)
    texts = corpus(prose)
    ids = [None if i == 610 else (i * 7919) % 100_003 for i in range(len(texts))]
    queries = queries_of(texts)
    got = search(build_index(make_docs(texts, ids)), spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_search(texts, ids, queries, k)))


def test_empty_tables(spark, make_docs):
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(build_index(make_docs([])), queries).collect() == []
    assert search(build_index(make_docs([None, ""])), queries).collect() == []
    assert search(build_index(make_docs(["word"])), queries.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in search(build_index(make_docs(["word", "other"])), queries).collect()] == [(1, 1, 0)]
