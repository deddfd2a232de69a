"""Users per page and period from stored daily summaries.

A summary is a sketch of the distinct users of one page on one day. Sketches of
any days and pages can be united, and a user in several of them counts once, so
weeks, months and the whole site are answered without reading hits again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.text import week_start
from sitepulse.operators.hits import with_normalized_title

#: Each sketch has 2**SKETCH_SIZE registers, for a standard error of 0.8 %; small sets take far less room.
SKETCH_SIZE = 14


def daily_page_users(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ``page_title`` and ``date`` a sketch of its ``users``; hits without a user are left out."""
    known = with_normalized_title(hits.where(F.col("user_id").isNotNull()).select("page_title", "date", "user_id"), cfg)
    return known.groupBy("page_title", "date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def period_users(summaries: DataFrame) -> DataFrame:
    """Weekly and monthly users of each page and of the site.

    Columns: ``scope`` (``page`` or ``site``), ``page_title`` (NULL for the
    site), ``period`` (``week`` from Monday, or ``month``), ``period_start``,
    ``users_est``.
    """
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
    periods = F.array(period("week", week_start("date")), period("month", F.trunc("date", "month")))
    pages = summaries.select("page_title", "users", F.explode(periods).alias("p")).groupBy("page_title", "p").agg(
        F.hll_union_agg("users").alias("users"))
    site = pages.groupBy("p").agg(F.hll_union_agg("users").alias("users"))
    rows = pages.select(F.lit("page").alias("scope"), "page_title", "p", "users").unionByName(
        site.select(F.lit("site").alias("scope"), F.lit(None).cast("string").alias("page_title"), "p", "users"))
    return rows.select("scope", "page_title", "p.period", "p.period_start", F.hll_sketch_estimate("users").alias("users_est"))


# The exact numbers as a DuckDB statement; the tests compare the estimates with them.
EXACT_PERIOD_USERS_SQL = """
WITH h AS (SELECT replace(page_title, ' - Acme', '') AS page_title, date, user_id FROM hits WHERE user_id IS NOT NULL),
p AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS period_start FROM h
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM h
)
SELECT 'page' AS scope, page_title, period, period_start, count(DISTINCT user_id) AS users FROM p GROUP BY ALL
UNION ALL
SELECT 'site', NULL, period, period_start, count(DISTINCT user_id) FROM p GROUP BY ALL
"""
