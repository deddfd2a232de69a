"""Mixes sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, over again until the
source's target is reached; the last pass ends at the target, to the word. What
a source gives is cut into blocks of equally many words, shorter ones for small
sources. A schedule of slots only orders these blocks: slot i is the point
i * golden ratio (modulo 1) on a line that the sources divide by their numbers
of blocks. Such points fill the line evenly from the first slot on, so every
stretch of the mix holds each source in nearly its target share.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.quality import words
from sitepulse.llm.ranks import rank_in_class
from sitepulse.plans.storage import stage

#: No source, and so no document, is taken more often than this.
MOST_PASSES = 3
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
GOLDEN = 0.6180339887498949
#: Slots that a source has at least, about; far more than the schedule's count for a source can be off.
LEAST_SLOTS = 64
#: Parts of a source that are ordered separately, by the leading bits of a hash.
PARTS = 4096


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.size(words(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))).cast("long")


def targets(sizes: list[int], weights: list[float], most: int = MOST_PASSES) -> list[float]:
    """Words to take from each source: by weight, at most ``most`` times its size, the excess shared out again."""
    out, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] > most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else share * weights[i]
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return out


def _laid_out(rows: DataFrame) -> DataFrame:
    """Adds ``begin``: the words before each document in its source's shuffled order."""
    rows = rows.withColumn("part", F.pmod(F.shiftright("at", 40), F.lit(PARTS)))
    sums = rows.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = (Window.partitionBy("source_no", "part").orderBy("at", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(starts, ["source_no", "part"]).withColumn(
        "begin", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))).drop("part", "start")


def _schedule(spark: SparkSession, shares: np.ndarray) -> DataFrame:
    """The slots of the mix, of which each source has about its number in ``shares``: slot, source_no."""
    edges = np.cumsum(shares)

    @F.pandas_udf("long")
    def source_at(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy(np.float64) + 0.5) * GOLDEN % 1.0 * edges[-1]
        return pd.Series(np.minimum(np.searchsorted(edges, point, "right"), len(edges) - 1))

    slots = spark.range(int(edges[-1]) if len(edges) else 0).withColumnRenamed("id", "slot")
    return slots.withColumn("source_no", source_at("slot"))


def mix(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
        weights: tuple[float, ...] = WEIGHTS, row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Every document's place in its source, and the mix as pieces of documents.

    ``size`` is a document's words. Sources in the order of their names (NULL
    last) take ``weights`` in turn and share as many words as there are, see
    ``targets``. The first table has a row per document: ``row`` (a number of its
    own, the given one if there is one), ``doc_id``, ``size``, ``source_size``,
    ``target``. The second has a row per piece of a document
    in a slot of the mix: ``slot``, ``pass``, ``row``, ``first_word``,
    ``n_words``. The same documents give the same mix.

    The block length grows with the square root of the corpus, so that both
    the number of blocks and their length stay moderate at any size.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.cast("long").alias("size"),
                       (F.monotonically_increasing_id() if row is None else row).alias("row"))
    rows = stage(rows.withColumn("at", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))), "sizes")
    found = sorted(((r["source"] is None, r["source"] or "", r["n"]) for r in rows.groupBy("source").agg(
        F.sum("size").alias("n")).collect()))  # one row per source
    sizes = [n for _, _, n in found]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(found))])
    words_of = np.array([round(g) for g in goal], np.int64)
    block = max(1, isqrt(sum(sizes)) // 16)
    shares = np.where(words_of > 0, np.maximum(LEAST_SLOTS, -(-words_of // block)), 0)
    lengths = np.maximum(1, -(-words_of // np.maximum(shares, 1)))
    slots = rank_in_class(_schedule(docs.sparkSession, shares), "source_no", max(1, len(found)))
    n_slots = {r["source_no"]: r["count"] for r in slots.groupBy("source_no").count().collect()}  # one row per source
    table = docs.sparkSession.createDataFrame(
        [(None if none else name, i, sizes[i], goal[i], int(words_of[i]), int(lengths[i]),
          int(-(-words_of[i] // lengths[i])), n_slots.get(i, 0)) for i, (none, name, _) in enumerate(found)],
        "source string, source_no long, source_size long, target double, words long, length long, blocks long, slots long")
    # One row per source, as collected above.
    placed = rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["source"])).drop("source")
    placed = stage(_laid_out(placed), "layout")
    passes = placed.where("size > 0 and words > begin").withColumn("pass", F.explode(F.expr(
        "sequence(0L, (words - begin - 1) div source_size)")))
    # Where a document lies in all that its source gives, pass after pass.
    passes = passes.withColumn("from", F.expr("pass * source_size + begin")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), "words"))
    pieces = passes.withColumn("block", F.explode(F.expr("sequence(from div length, (to - 1) div length)")))
    first = F.greatest("from", F.col("block") * F.col("length"))
    pieces = pieces.select("source_no", F.expr("block * slots div blocks").alias("rank"), "pass", "row",
                           (first - F.col("from")).alias("first_word"),
                           (F.least("to", (F.col("block") + 1) * F.col("length")) - first).alias("n_words"))
    mixed = slots.join(pieces, ["source_no", "rank"]).select("slot", "pass", "row", "first_word", "n_words")
    return placed.select("row", "doc_id", "size", "source_size", "target"), mixed


def taken_words(docs: DataFrame, size: Column, **columns: object) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken``, repeats counted."""
    placed, mixed = mix(docs, size, **columns)
    taken = mixed.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", **columns: object) -> DataFrame:
    """The mix as documents: a row for each pass that takes a document, with all its columns.

    In its last pass a source may end within a document, which then keeps only
    its first words, joined by single spaces. Texts without words are not taken.
    """
    docs = stage(docs.withColumn("_mix_row", F.monotonically_increasing_id()), "documents")
    _, mixed = mix(docs, word_count(text), row=F.col("_mix_row"), **columns)
    takes = mixed.groupBy(F.col("row").alias("_mix_row"), F.col("pass").alias("_mix_pass")).agg(
        F.min("first_word").alias("_mix_first"), F.sum("n_words").alias("_mix_words"))
    cut = F.slice(words(F.col(text)), F.col("_mix_first").cast("int") + 1, F.col("_mix_words").cast("int"))
    whole = F.when(F.col("_mix_words") == word_count(text), F.col(text)).otherwise(F.array_join(cut, " "))
    names = [c for c in docs.columns if c != "_mix_row"]
    return docs.join(takes, "_mix_row").select(*[whole.alias(c) if c == text else F.col(c) for c in names])
