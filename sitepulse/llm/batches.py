"""How many texts at a time Spark hands to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows per batch. Texts are long and a worker holds several copies of a batch, so Spark's 10,000 take too much memory.
ROWS = 2_000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` as they are, once their session hands texts to Python in batches of at most ROWS."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    return docs


def in_light_batches(rows: DataFrame, size: int = 8 << 20) -> DataFrame:
    """``rows`` as they are, once their session hands rows to Python in batches of about ``size`` bytes at most."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))
    return rows
