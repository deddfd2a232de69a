"""The filter of repeated hashes finds every repeat, and its parts are merged side by side."""

import uuid

import numpy as np
import pyarrow as pa

from sitepulse.llm import repeat_filter as rf


def test_parts_are_merged_in_one_job(spark):
    def read(batch: pa.RecordBatch) -> np.ndarray:
        return (batch.column("id").to_numpy() % 4_000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    segments, group, context = 256, uuid.uuid4().hex, spark.sparkContext
    marks = spark.range(0, 5_000, 1, 4).mapInArrow(rf.marker(read, segments), rf.MARKS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    context.setJobGroup(group, "merge")
    try:
        bits = rf.merge_marks(marks, segments).value
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(context.statusTracker().getJobIdsForGroup(group)) <= 2  # not one for each of the 8 partitions
    hashes = np.arange(4_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found = rf.may_repeat(bits, hashes)
    assert found[:1_000].all() and found[1_000:].mean() < 0.1
