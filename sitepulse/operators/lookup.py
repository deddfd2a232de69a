"""Small lookup tables: the media referral sheet and the requested field list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def referral_lookup(referral_sites: DataFrame) -> DataFrame:
    """Lookup rows with exact repeats collapsed (a source may still map twice)."""
    return referral_sites.select("source", "media", "media_type", "media_subtype").distinct()


def referral_conflicts(referral_sites: DataFrame) -> DataFrame:
    """One row per source as stored; ``conflict`` when it has several categories.

    Triples are compared with NULLs equal; a conflicting source reports the
    triple that sorts first (NULLs first).
    """
    triple = F.struct("media", "media_type", "media_subtype")
    per_source = referral_lookup(referral_sites).groupBy("source").agg(
        F.count_distinct(triple).alias("_n"),
        F.min(triple).alias("_first"),
    )
    return per_source.select(
        "source",
        F.col("_first.media").alias("media"),
        F.col("_first.media_type").alias("media_type"),
        F.col("_first.media_subtype").alias("media_subtype"),
        (F.col("_n") > 1).alias("conflict"),
    )


def field_roles(field_list: DataFrame) -> DataFrame:
    """Requested report fields split into ``dimension``, ``metric`` or ``unknown``.

    The type must be exactly ``DIMENSION`` or ``METRIC``; other case, NULL or
    other text is ``unknown``. Names keep their spaces.
    """
    role = (F.when(F.col("type") == "DIMENSION", F.lit("dimension"))
            .when(F.col("type") == "METRIC", F.lit("metric"))
            .otherwise(F.lit("unknown")))
    return field_list.select("name", role.alias("role"))


# DuckDB statements; the tests compare against them.
FIELD_LIST_SPLIT_SQL = """
SELECT name, CASE WHEN type = 'DIMENSION' THEN 'dimension' WHEN type = 'METRIC' THEN 'metric'
                  ELSE 'unknown' END AS role
FROM field_list
"""

REFERRAL_LOOKUP_SQL = """
WITH d AS (SELECT DISTINCT source, media, media_type, media_subtype FROM referral_sites)
SELECT source, media, media_type, media_subtype, n > 1 AS conflict FROM (
  SELECT *, count(*) OVER (PARTITION BY source) AS n,
         row_number() OVER (PARTITION BY source ORDER BY media NULLS FIRST, media_type NULLS FIRST,
                            media_subtype NULLS FIRST) AS rn
  FROM d
) WHERE rn = 1
"""
