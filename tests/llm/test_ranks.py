"""Ranks are consecutive within each class, and the ranked rows are not shuffled."""

from collections import defaultdict

from pyspark.sql import functions as F

from sitepulse.llm.ranks import rank_in_class


def test_rows_stay_where_they_are(spark):
    rows = spark.range(0, 3_000, 1, 7).select("id", (F.col("id") % 3).alias("kind"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_in_class(rows, "kind", 3)
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        found = defaultdict(list)
        for r in ranked.collect():
            found[r["kind"]].append(r["rank"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {k: sorted(v) for k, v in found.items()} == {k: list(range(1_000)) for k in range(3)}
