"""Shards: every row has one place, shards are alike in size, and equal texts stay together where they can."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sitepulse.llm.sharding import range_of, shard_by_size


def places(docs, shards, **options):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    return shard_by_size(docs, size, shards, **options).collect()


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(0 <= s < shards for s in slots)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_shards_are_alike_in_size(make_docs, prose):
    texts = [prose(i, 1 + i % 90) for i in range(6000)] + ["hot text " * 60] * 3000 + ["pair"] * 2 + [None, ""]
    ids = list(range(len(texts)))
    rows = places(make_docs(texts, ids), 8)
    check_slots(rows, 8)
    want = sorted((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in zip(ids, texts))
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    held = Counter()
    for r in rows:
        held[r.shard] += r["size"]
    share = sum(held.values()) / 8
    assert len(held) == 8 and all(abs(n - share) < 0.02 * share for n in held.values())
    # A text with a third of all rows is divided; others stay whole.
    of_text = defaultdict(set)
    for r in rows:
        of_text[texts[r.doc_id]].add(r.shard)
    assert len(of_text["hot text " * 60]) > 2 and len(of_text["pair"]) == 1


@pytest.mark.parametrize("n", [0, 1, 5])
def test_fewer_rows_than_shards(make_docs, n):
    rows = places(make_docs(["a"] * n, [None] * n), 24)
    assert len(rows) == n
    check_slots(rows, 24)


def test_sizes_may_be_missing_and_columns_may_clash(make_docs):
    docs = make_docs(["a", "b", "c"]).withColumn("size", F.lit("x")).withColumn("range", F.lit(1)).withColumn("row", F.lit(2))
    rows = shard_by_size(docs, F.lit(None), 2).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == [(0, 0), (1, 0), (2, 0)]
    check_slots(rows, 2)


def test_binary_search(spark):
    cuts = [-50, -3, 0, 7, 8, 9, 1000]
    for n in range(len(cuts) + 1):
        keys = spark.range(-60, 1010, 1)
        got = keys.select("id", range_of("id", cuts[:n]).alias("at")).collect()
        assert all(r["at"] == sum(c <= r["id"] for c in cuts[:n]) for r in got)
