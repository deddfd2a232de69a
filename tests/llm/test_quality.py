"""Quality measures against plain Python, and verdicts on invented prose and noise."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sitepulse.llm.quality import FEWEST_FEATURES, log_ratios, measure, with_trusted
from sitepulse.operators import marks


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(make_docs, prose):
    r = random.Random(2)
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a a a a", "é漢😀 |x|", prose(1, 20_000), "x y\n" * 5_000]
    texts += ["".join(r.choices(["a", "b", "é", " ", "\n", "\t", "#", "  ", "\x0b", "\x1c", "c d"], k=r.randint(1, 60)))
              for _ in range(2000)]
    for x in measure(make_docs(texts), [0.0] * FEWEST_FEATURES).collect():
        q, want = x.quality, plain(texts[x.doc_id])
        assert tuple(q)[:5] == want, texts[x.doc_id][:100]
        assert q.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and q.kept == (not q.base_failed)


def test_noise_goes_and_prose_stays(make_docs, prose):
    good = [prose(i, 100) for i in range(150)]
    bad = [" ".join(w + r for w, r in zip(prose(i + 500, 100).split(" "), ["%%%", "###", "&&&"] * 34)) for i in range(60)]
    docs = make_docs(good + bad)
    ratios = log_ratios(docs, F.when(F.col("doc_id") < 100, True))
    kept = [x.quality.kept for x in measure(docs, ratios).orderBy("doc_id").collect()]
    assert all(kept[:150]) and not any(kept[150:])


def test_no_trusted_texts_and_empty_table(make_docs):
    assert set(log_ratios(make_docs(["a b"]), F.lit(None).cast("boolean"))) == {0.0}
    assert measure(make_docs([]), log_ratios(make_docs([]), F.lit(True))).collect() == []


def test_word_order_counts(make_docs, prose):
    pages = [prose(i, 60) for i in range(12)]  # trusted texts are put together from these
    r = random.Random(5)
    good = [" ".join(r.sample(pages, 3)) for _ in range(120)]
    shuffled = [" ".join(r.sample(t.split(" "), 180)) for t in good]
    docs = make_docs(good + shuffled)
    scores = [x.quality.score for x in measure(docs, log_ratios(docs, F.when(F.col("doc_id") < 60, True))).orderBy("doc_id").collect()]
    assert min(scores[60:120]) > 0 > max(scores[120:])


def test_trusted_texts_are_found_whatever_bits_they_share(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("nullif(id % 2900, 7) AS doc_id", "string(id) AS text")  # with repeated and NULL ids
    labels = spark.range(0, 3000, 3).selectExpr("int(nullif(id, 9)) AS doc_id")
    want = {i: i % 2900 % 3 == 0 and i % 2900 not in (7, 9) or None for i in range(3000)}
    for bits in (marks.KEY_BITS, 1 << 10):
        monkeypatch.setattr(marks, "KEY_BITS", bits)
        rows = with_trusted(docs, labels.union(labels)).collect()
        assert len(rows) == 3000 and {int(r.text): r.trusted for r in rows} == want
