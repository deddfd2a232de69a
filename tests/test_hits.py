"""Copies of hits are dropped, and only hits that may have copies are shuffled whole."""

from pyspark.sql import functions as F

from sitepulse.operators import marks
from sitepulse.operators.hits import dedup_whole_hits


def test_one_row_per_hit_whatever_bits_ids_share(spark, monkeypatch):
    hits = spark.range(4000).selectExpr("nullif(id % 3500, 5) AS hit_id", "string(id % 3500) AS page_title")
    for bits in (marks.KEY_BITS, 1 << 10):
        monkeypatch.setattr(marks, "KEY_BITS", bits)
        rows = dedup_whole_hits(hits).collect()
        assert sorted(int(r.page_title) for r in rows) == list(range(3500))


def test_hits_without_copies_are_not_shuffled(spark):
    hits = spark.range(1000).withColumn("hit_id", F.col("id")).withColumn("page_title", F.lit("A"))
    likely, others = marks.split_by_key(hits, hits.where("id < 10"), "hit_id")
    assert likely.count() == 10 and others.count() == 990
    assert "hashpartitioning(hit_id" not in others._jdf.queryExecution().executedPlan().toString()
