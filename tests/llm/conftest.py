"""Small document tables for the tests of the text operators."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = sources or ["web"] * len(texts)
        rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(rows, DOCS)
    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose: ``prose(seed, n_words)``."""
    syllables = ["an", "tion", "the", "ou", "é", "re", "sh", "ing", "er", "ß", "ly", "st", "wh", "ed"]

    def write(seed, n):
        r = random.Random(seed)
        return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n))
    return write
