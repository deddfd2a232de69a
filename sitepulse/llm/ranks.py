"""Consecutive numbers within each class of a distributed table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitepulse.plans.storage import stage


def rank_in_class(rows: DataFrame, of: str, classes: int) -> DataFrame:
    """``rows`` with a column ``rank``: 0, 1, ... within each value of ``of`` (0 to ``classes`` - 1).

    Every task numbers its own rows, and the tasks' counts say where each
    begins, so a class with most of the rows is as cheap as any other. The
    numbered rows are stored, so that their order stays what it was, and are
    not shuffled: the counts, one per task and class, are sent to them.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(classes, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            kind = batch.column(of).to_numpy()
            order = np.argsort(kind, kind="stable")
            found, first, n = np.unique(kind[order], return_index=True, return_counts=True)
            within = np.empty(len(kind), np.int64)
            within[order] = np.arange(len(kind)) - np.repeat(first, n) + np.repeat(seen[found], n)
            seen[found] += n
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(within), pa.array(np.full(len(kind), part))],
                                             [*batch.schema.names, "rank_within", "rank_part"])

    types = StructType([*rows.schema, StructField("rank_within", LongType()), StructField("rank_part", LongType())])
    numbered = stage(rows.mapInArrow(number, types), "ranks")
    before = Window.partitionBy(of).orderBy("rank_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy(of, "rank_part").agg(F.count("*").alias("n")).select(
        of, "rank_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_start"))
    return numbered.join(F.broadcast(starts), [of, "rank_part"]).select(
        *rows.columns, (F.col("rank_within") + F.col("rank_start")).alias("rank"))
