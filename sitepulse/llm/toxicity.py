"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram of 3 to 5 bytes of the lower-cased text is a feature that is
present or absent. A feature's value is its naive Bayes log-count ratio (how
much more often toxic texts hold it than others), and logistic regression
learns a weight for each on labelled texts. The model is one small table of
weights, so every text is scored where it lies, from its first to its last
character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.batches import in_small_batches

#: N-grams are hashed into so many features.
FEATURES = 1 << 18
#: Training uses at most so many texts of either class, chosen by a hash of their id.
PER_CLASS = 2_500
SIZES = (3, 4, 5)
#: Count added to each feature in both classes before their ratio is taken.
SMOOTHING = 1.0
#: Ratios nearer to zero than this say nothing about the class and count as zero.
LEAST_RATIO = 1.0
#: Score from which a text counts as toxic.
THRESHOLD = 0.3

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER[_SPACE] = 32


def ngram_features(text: bytes, slot: np.ndarray) -> np.ndarray:
    """The distinct features of a text; ``slot`` is a scratch array of FEATURES 32-bit integers."""
    codes = _LOWER[np.frombuffer(b" " + text + b" ", np.uint8)]
    hashes, at = codes, []
    for n in range(2, SIZES[-1] + 1):
        if len(codes) < n:
            break
        hashes = hashes[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in SIZES:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
            at.append(mixed >> np.uint32(14))
    if not at:
        return np.empty(0, np.uint32)
    found = np.concatenate(at)
    order = np.arange(len(found), dtype=np.int32)
    slot[found] = order  # of equal features the last one written stays
    return found[slot[found] == order]


@dataclass(frozen=True)
class Model:
    """Weight of each feature (log-count ratio times learned weight) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: bytes, slot: np.ndarray) -> float:
        total = float(self.weights[ngram_features(text, slot)].sum()) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(texts: list[bytes], toxic: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> Model:
    """Learn from labelled texts; without texts of both classes every score is the share of toxic ones."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return Model(np.zeros(FEATURES, np.float32), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))))
    slot = np.zeros(FEATURES, np.int32)
    counts = np.full((2, FEATURES), SMOOTHING)
    for text, y in zip(texts, toxic):
        counts[int(y), ngram_features(text, slot)] += 1
    n = np.array([(~toxic).sum(), toxic.sum()]) + 2 * SMOOTHING
    ratio = np.log(counts[1] / n[1]) - np.log(counts[0] / n[0])
    ratio[(np.abs(ratio) < LEAST_RATIO) | (counts.sum(axis=0) < 2 * SMOOTHING + 3)] = 0
    rows = []
    for text in texts:
        found = ngram_features(text, slot)
        rows.append(found[ratio[found] != 0])
    sizes = np.array([len(r) for r in rows])
    at, of = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    value = ratio[at]
    # Full-batch gradient steps with momentum; the step size follows from the largest row.
    weight, moved, bias = np.zeros(FEATURES), np.zeros(FEATURES), float(np.log(share / (1 - share)))
    rate = 4.0 / max(1.0, float(np.quantile(np.bincount(of, value ** 2, len(rows)), 0.9)))
    for _ in range(steps):
        z = np.bincount(of, value * weight[at], len(rows)) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic
        moved = 0.9 * moved - rate * (np.bincount(at, value * error[of], FEATURES) / len(rows) * 10 + penalty * weight)
        weight += moved
        bias -= 0.5 * float(error.mean())
    return Model((weight * ratio).astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id",
          per_class: int = PER_CLASS) -> Model:
    """Fit on a bounded sample of labelled documents: of each class the ``per_class`` with the smallest id hash.

    ``labels`` holds ids and labels; ids without a label or a document are
    left out, and an id labelled both ways counts as toxic. A class that is cut
    to its bound has another share of the sample than of the labels, so the
    intercept is moved back to the labels' odds. The same rows give the same model.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col(label) != 0).alias("toxic"))
             .withColumn("at", F.xxhash64("id")))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}  # at most two rows
    chosen = [known.where(F.col("toxic") == y).orderBy("at", "id").limit(per_class) for y in (True, False)]
    # At most 2 * per_class ids, so the documents are read where they lie.
    sample = (docs.select(F.col(doc_id).alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
              .select("at", "text", "toxic").toPandas().sort_values(["at", "text"]))
    model = fit([bytes(t) for t in sample["text"]], sample["toxic"].to_numpy(bool))
    clean_taken, toxic_taken = (min(1.0, per_class / counts.get(y, 1)) for y in (False, True))
    return replace(model, intercept=model.intercept - float(np.log(toxic_taken / clean_taken)))


def score_texts(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column named by ``into``: 0 to 1, higher where the text is likelier toxic.

    A NULL text counts as empty and gets the score of a text without any
    known feature. An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slot = np.zeros(FEATURES, np.int32)
        for batch in texts:
            yield pd.Series([shared.value.score(t or b"", slot) for t in batch], dtype="float64")

    return in_small_batches(docs).withColumn(into, score(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")))
