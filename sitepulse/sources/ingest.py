"""Ingest check of raw hits: valid rows and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.sources.tables import HITS_SCHEMA, read_table

# Reasons in the order they are tested; the first that applies is kept.
REASONS = ("duplicate", "date_mismatch", "received_before_ts")


def classify_hits(raw: DataFrame) -> DataFrame:
    """Each raw row with ``reason``: the first fault that applies, else ``valid``.

    A row is a duplicate when an earlier row (lower ``received_at``, then
    position in the input) has the same ``hit_id``. NULL user, title, URL,
    medium or channel are values, not faults. The ranking window is
    partitioned by ``hit_id``, which spreads evenly.
    """
    pos = raw.withColumn("_pos", F.monotonically_increasing_id())
    first = Window.partitionBy("hit_id").orderBy(F.col("received_at").asc_nulls_last(), "_pos")
    ranked = pos.withColumn("_rn", F.row_number().over(first))
    reason = (F.when(F.col("_rn") > 1, F.lit("duplicate"))
              .when(F.coalesce(F.col("date") != F.to_date("ts"), F.lit(False)), F.lit("date_mismatch"))
              .when(F.coalesce(F.col("received_at") < F.col("ts"), F.lit(False)), F.lit("received_before_ts"))
              .otherwise(F.lit("valid")))
    return ranked.withColumn("reason", reason).drop("_pos", "_rn")


def validate_hits(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Read hits with their declared schema, write them split by reason, count per reason.

    Rows land in ``out_dir/reason=valid`` and one quarantine folder per fault
    (``reason=duplicate`` ...), in a single pass over the input.
    """
    raw = read_table(spark, base_dir, "hits")
    classify_hits(raw).write.mode("errorifexists").partitionBy("reason").parquet(out_dir)
    schema = T.StructType(HITS_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    stored = spark.read.schema(schema).parquet(out_dir)
    return stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB statement of the reason counts (copies are whole-row repeats, so which
# copy counts as the first does not change the counts); the tests compare against it.
HITS_INGEST_VALIDATION_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY received_at) AS rn FROM hits)
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN rn > 1 THEN 'duplicate'
              WHEN coalesce(date <> CAST(ts AS DATE), false) THEN 'date_mismatch'
              WHEN coalesce(received_at < ts, false) THEN 'received_before_ts'
              ELSE 'valid' END AS reason
  FROM r
) GROUP BY reason
"""
