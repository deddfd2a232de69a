"""Mixed sources come near their targets and repeat no document too often."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sitepulse.llm.mixing import mix, mixed_documents, taken_words, targets, word_count


def corpus(make_docs, prose):
    names = ["web"] * 6 + ["books", "news", None, "Zoo", "émail"]
    n = 700
    sources = [names[i % len(names)] for i in range(n)]
    texts = [prose(i, 1 + (i * 53) % 400) for i in range(n)] + [None, "", " \n", prose(1, 9000), "same text", "same text"]
    ids = list(range(n)) + [None, 7000, 7001, 7002, 7003, 7003]
    return make_docs(texts, ids, sources + ["web"] * 3 + ["Zoo"] * 3)


def test_targets():
    assert targets([100, 100], [1, 3]) == [50, 150]
    assert targets([10, 100, 100], [8, 1, 1]) == [30, 90, 90]
    assert targets([0, 10, 990], [1, 1, 1]) == [0, 30, 970]
    assert targets([], []) == [] and targets([0], [1]) == [0]


def test_sources_come_near_their_targets(make_docs, prose):
    docs = corpus(make_docs, prose)
    rows = taken_words(docs, word_count("text")).collect()
    assert len(rows) == docs.count()
    by_target = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        by_target[(r.source_size, r.target)] += r.taken
    total = sum(r.size for r in rows)
    assert len(by_target) == 6 and abs(sum(t for _, t in by_target) - total) < 1e-3
    for (_, target), taken in by_target.items():
        assert taken == pytest.approx(target, rel=0.02)
    assert sorted(map(repr, rows)) == sorted(map(repr, taken_words(docs.repartition(5), word_count("text")).collect()))


def test_small_sources_of_a_large_corpus_reach_their_targets(spark):
    docs = spark.range(1_003).selectExpr(
        "id as doc_id", "case when id < 3 then 'a' when id < 503 then 'b' else 'c' end as source",
        "case when id < 3 then 7 else 100000 end as size")
    by_source = defaultdict(int)
    for r in taken_words(docs, F.col("size")).collect():
        by_source[(r.source_size, r.target)] += r.taken
    assert by_source[(21, 63.0)] == 63
    assert all(abs(taken - target) <= 0.5 for (_, target), taken in by_source.items())


def test_every_stretch_of_the_mix_is_mixed(make_docs, prose):
    docs = corpus(make_docs, prose)
    placed, mixed = mix(docs, word_count("text"))
    rows = mixed.join(placed, "row").select("slot", "n_words", "source_size", "target").collect()
    n, total = max(r.slot for r in rows) + 1, sum(r.n_words for r in rows)
    for part in range(4):
        taken = defaultdict(int)
        for r in rows:
            if r.slot * 4 // n == part:
                taken[(r.source_size, r.target)] += r.n_words
        for (_, target), words in taken.items():
            assert words / total == pytest.approx(target / total / 4, rel=0.25)


def test_documents_of_the_mix(make_docs, prose):
    docs = corpus(make_docs, prose).withColumn("slot", F.lit("own"))
    out = mixed_documents(docs)
    assert out.dtypes == docs.dtypes
    got = sum(len(r.text.split()) for r in out.collect())
    assert got == sum(r.taken for r in taken_words(docs, word_count("text")).collect())


def test_empty_table(make_docs):
    assert taken_words(make_docs([]), word_count("text")).collect() == []
    assert mixed_documents(make_docs([])).collect() == []
    assert [r.taken for r in taken_words(make_docs([None]), word_count("text")).collect()] == [0]
