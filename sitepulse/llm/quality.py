"""Quality verdicts: plain rules first, then a comparison of two language models' counts.

A text that passes the rules is judged by its n-grams: its words, its pairs of
neighbouring words, and the two characters that end each word, which tell
markup, shouting and symbol noise from prose in any language. They are hashed
into features, more of them for a larger corpus, which are counted over all
trusted texts and over the whole corpus. The score of a text is the mean, over
its n-grams, of the logarithm of how often trusted texts hold the feature
against how often they would if they were like the corpus: above zero the text
looks like trusted ones more than the corpus does. Texts below a fixed
threshold are dropped; nothing is drawn at random.

All of it is column expressions. The ratios of all features are one constant
array, so scoring needs no join.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.marks import split_by_key

#: Hashed features, at least and at most; the array of their ratios is part of every task.
FEWEST_FEATURES, MOST_FEATURES = 1 << 12, 1 << 17
#: Score below which a text is dropped.
THRESHOLD = -0.25
#: Count added to what was found and to what was expected, so that rare features say little.
SMOOTHING = 5.0

#: A text with fewer words fails the rules, as does one of which more than half the words repeat.
LEAST_WORDS = 50
REPEATED_PERCENT = 50


def with_trusted(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``trusted``: true where ``labels``, the rows of texts labelled as good, hold the id, else NULL.

    Only texts that may be trusted are shuffled to be joined to their labels.
    The others are told apart where they are read.
    """
    good = labels.select(doc_id).where(F.col(doc_id).isNotNull()).distinct().withColumn("trusted", F.lit(True))
    likely, others = split_by_key(docs, good, doc_id)
    return likely.join(good.hint("merge"), doc_id, "left").unionByName(
        others.withColumn("trusted", F.lit(None).cast("boolean")))


def words(text: Column) -> Column:
    """The text's words: runs of characters other than white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _features(found: Column, word: Column, i: Column, size: int) -> list[Column]:
    """The hashed features of the word at ``i``: itself, its last two characters, and itself with the next word.

    ``size`` is a power of two.
    """
    at = lambda *parts: F.xxhash64(*parts).bitwiseAND(F.lit(size - 1).cast("long")).cast("int")
    return [at(word), at(F.right(word, F.lit(2)), F.lit(1)), at(word, F.get(found, i + 1), F.lit(2))]


def feature_count(n_texts: int) -> int:
    """Hashed features for a corpus: a power of two of at least the number of its texts, within the limits."""
    return min(MOST_FEATURES, max(FEWEST_FEATURES, 1 << max(0, n_texts - 1).bit_length()))


def log_ratios(docs: DataFrame, trusted: Column, text: str = "text") -> list[float]:
    """For each feature the log of its count in trusted texts over the count expected of texts like the corpus.

    Both are counted over every row. Without trusted texts every ratio is zero.
    """
    size = feature_count(docs.count())
    found = docs.select(F.coalesce(trusted, F.lit(False)).cast("long").alias("good"),
                        words(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    features = F.flatten(F.transform("words", lambda w, i: F.array(*_features(F.col("words"), w, i, size))))
    rows = (found.select("good", F.explode(features).alias("feature"))
            .groupBy("feature").agg(F.count("*").alias("all"), F.sum("good").alias("good")).collect())  # at most `size` rows
    n_all, n_good = sum(r["all"] for r in rows), sum(r["good"] for r in rows)
    out = [0.0] * size
    for r in rows if n_good else ():
        out[r["feature"]] = log((r["good"] + SMOOTHING) / (r["all"] * n_good / n_all + SMOOTHING))
    return out


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are compared by a 64-bit hash. Sorting them brings equal ones
    together, so the cost grows little faster than the text. Texts in which no
    window repeats, which is quickly told, are not sorted.
    """
    windows = F.transform(F.slice(found, F.lit(1), F.greatest(F.size(found) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)).alias("hash"), i.alias("at")))
    repeated = lambda s: F.filter(s, lambda e, i: (e["hash"] == F.get(s, i - 1)["hash"])
                                  | F.coalesce(e["hash"] == F.get(s, i + 1)["hash"], F.lit(False)))
    covered = lambda s: F.size(F.array_distinct(F.flatten(F.transform(
        repeated(s), lambda e: F.array(e["at"], e["at"] + 1, e["at"] + 2)))))
    in_order = lambda s: F.get(F.transform(F.array(F.sort_array(s)), covered), F.lit(0))
    return F.get(F.transform(F.array(windows), lambda s: F.when(
        F.size(F.array_distinct(s["hash"])) == F.size(s), F.lit(0)).otherwise(in_order(s))), F.lit(0))


def measure(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, the score and the verdicts of each text.

    Fields: ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words``; ``score``; ``base_failed``; ``kept``. A NULL text
    has no words, so it fails.
    """
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    text = F.coalesce(F.col(text), F.lit(""))
    whole = F.col("_quality")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def score(found: Column) -> Column:
        total = F.aggregate(F.transform(found, lambda w, i: sum(F.get(table, f) for f in _features(found, w, i, len(ratios)))),
                            F.lit(0.0), lambda a, r: a + r)
        return F.coalesce(total / (3 * F.nullif(F.size(found), F.lit(0))), F.lit(0.0))

    # As the only element of an array, the words are split off once, wherever Spark moves the expression.
    measured = docs.withColumn("_quality", F.get(F.transform(F.array(words(text)), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        _repeated_words(found).cast("long").alias("n_repeat_words"),
        score(found).alias("score"))), F.lit(0)))
    failed = (whole["n_words"] < LEAST_WORDS) | (
        100 * whole["n_repeat_words"] > REPEATED_PERCENT * whole["n_words"])
    return measured.withColumn("quality", F.struct(
        "_quality.*", failed.alias("base_failed"), (~failed & (whole["score"] >= THRESHOLD)).alias("kept"))).drop("_quality")
