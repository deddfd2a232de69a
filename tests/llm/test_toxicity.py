"""Held-out accuracy of the toxicity classifier on invented insults."""

import random

import numpy as np
import pytest

from sitepulse.llm.toxicity import FEATURES, THRESHOLD, ngram_features, score_texts, train

INSULTS = ["blorfhead", "grimswick", "zutterface"]  # made up for this test


def rows(prose, seeds):
    texts, toxic = [], []
    for s in seeds:
        words = prose(s, 40 + s % 200).split(" ")
        bad = s % 4 == 0
        for _ in range(3 if bad else 0):
            words.insert(random.Random(s).randrange(len(words)), random.Random(s + 1).choice(INSULTS))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


def test_held_out_accuracy(spark, make_docs, prose):
    texts, toxic = rows(prose, range(600))
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i < 400] + [(3, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = train(docs, labels)
    assert model.intercept == train(docs, labels).intercept
    late = make_docs(texts[400:] + [prose(1, 30_000) + " blorfhead blorfhead grimswick", None, ""])
    scores = [r.toxicity for r in score_texts(late, model).orderBy("doc_id").collect()]
    right = (np.array(scores[:200]) >= THRESHOLD) == np.array(toxic[400:], bool)
    assert right.mean() > 0.97
    assert scores[200] >= THRESHOLD > scores[201] == scores[202]


def test_scores_keep_the_share_of_toxic_labels(spark, make_docs, prose):
    docs = make_docs([prose(s, 30) for s in range(600)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(600)], "doc_id long, toxic int")
    # Nothing in these texts tells the classes apart, and an empty one has no feature at all.
    unknown = score_texts(make_docs([""]), train(docs, labels, per_class=20)).head().toxicity
    assert unknown == pytest.approx(0.1, abs=0.05)


def test_features_are_the_distinct_ngrams():
    slot = np.zeros(FEATURES, np.int32)
    once, twice = ngram_features(b"abcd efgh", slot), ngram_features(b"ABCD\tefgh abcd efgh", slot)
    assert len(set(once.tolist())) == len(once) and set(once.tolist()) <= set(twice.tolist())
    assert len(ngram_features(b"", slot)) == 0


def test_one_class_or_no_rows(spark, make_docs):
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    docs = make_docs(["a", None])
    scores = [r.toxicity for r in score_texts(docs, train(docs, labels)).collect()]
    assert all(0 <= s < THRESHOLD for s in scores)
    none = score_texts(make_docs([]), train(make_docs([]), labels.limit(0)))
    assert none.collect() == []
