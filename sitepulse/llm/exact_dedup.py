"""Exact duplicates, found by two passes over a Bloom filter.

Two texts are equal when they are identical after every run of white space
(space, tab, line feed, vertical tab, form feed, carriage return) is replaced
by one space. The first pass marks the hash of every text in a filter of
repeated hashes; the second tests every row against it. Only rows that may
repeat are shuffled, the others pass straight through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import repeat_filter as rf
from sitepulse.plans.storage import stage

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_sha256(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the text with white-space runs as one space; NULL counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " "), "UTF-8"), 256)


def _short_hash(sha: str) -> Column:
    """64 bits of a hexadecimal digest as a long."""
    return F.xxhash64(F.col(sha))


def _may_repeat(repeated: Broadcast):
    @F.pandas_udf("boolean")
    def test(short: pd.Series) -> pd.Series:
        return pd.Series(rf.may_repeat(repeated.value, short.to_numpy(np.int64).view(np.uint64)))
    return test


def repeated_hashes(hashes: DataFrame, n_rows: int, max_bytes: int = rf.MAX_BYTES) -> Broadcast:
    """First pass: the filter of values that the only column of ``hashes`` (longs) holds twice or more."""
    segments = rf.filter_segments(n_rows, max_bytes)
    read = rf.marker(lambda b: b.column(0).to_numpy(zero_copy_only=False).view(np.uint64), segments)
    return rf.merge_marks(hashes.mapInArrow(read, rf.MARKS), segments)


def _rank(doc_id: str) -> list[Column]:
    """Smallest id first, rows without an id last."""
    return [F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id")]


def duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     max_bytes: int = rf.MAX_BYTES) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Columns: ``doc_id``, ``keep_id`` (id of the row that stays: the smallest,
    NULL ids last), ``group_size``, ``kept`` (exactly one row of each group,
    also when rows repeat an id), ``text_sha256``. NULL texts equal empty
    ones; an empty table gives an empty result; other columns are ignored.
    """
    keys = stage(docs.select(F.col(doc_id).alias("doc_id"), text_sha256(text).alias("text_sha256"))
                 .withColumn("short", _short_hash("text_sha256"))
                 .withColumn("row", F.monotonically_increasing_id()), "text-keys")
    repeated = repeated_hashes(keys.select("short"), keys.count(), max_bytes)
    tested = keys.withColumn("maybe", _may_repeat(repeated)("short")).drop("short")
    alone = tested.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = tested.where("maybe")
    groups = maybe.groupBy("text_sha256").agg(
        F.min(F.struct(*_rank("doc_id"), "row")).alias("first"), F.count("*").alias("group_size"))
    members = maybe.join(groups, "text_sha256").select(
        "doc_id", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return alone.unionByName(members)


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    max_bytes: int = rf.MAX_BYTES) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: the smallest id of each group of equal texts.

    Rows whose hash occurs once are never shuffled. Of the others, each task
    keeps one row per text before the shuffle, so a text with very many copies
    does not gather in one task.
    """
    keyed = docs.withColumn("_dedup_sha", text_sha256(text))
    shorts = stage(keyed.select(_short_hash("_dedup_sha").alias("short")), "text-keys")
    repeated = repeated_hashes(shorts, shorts.count(), max_bytes)
    tested = keyed.withColumn("_dedup_maybe", _may_repeat(repeated)(_short_hash("_dedup_sha")))
    alone = tested.where(~F.col("_dedup_maybe")).select(*docs.columns)
    first = tested.where("_dedup_maybe").groupBy("_dedup_sha").agg(
        F.min_by(F.struct(*docs.columns), F.struct(*_rank(doc_id))).alias("row"))
    return alone.unionByName(first.select("row.*"))
