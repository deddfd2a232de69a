"""Approximate reports: sketches where an exact answer would cost a shuffle.

Distinct counts use HyperLogLog sketches, whose
registers combine map-side and are insensitive to repeated rows, so the
daily-users estimate needs no de-duplication shuffle at all. Quantiles use
Spark's mergeable quantile summaries (``percentile_approx``), whose rank
error is at most 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.text import normalize_title, year_month
from sitepulse.operators.hits import is_event

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# The same accuracy for sketches that take little space while they hold few values, for reports of very many groups.
SKETCH_BITS = 14
# Quantile summaries keep the rank error below 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_users(hits: DataFrame) -> DataFrame:
    """Estimated distinct users per day; raw hits may contain repeated rows."""
    return hits.groupBy("date").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("users_est"))


def approx_page_sessions(session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct sessions per (normalised title, day).

    Most pages have few sessions a day, so their sketches start small.
    """
    return (session_hits.withColumn("page_title", normalize_title("page_title", cfg.suffix))
            .groupBy("page_title", "date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", SKETCH_BITS)).alias("sessions_est")))


def approx_engagement_quantiles(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count, median and 90th percentile of page-view engagement seconds per title."""
    values = (hits.where(is_event(cfg.page_view_event) & F.col("engagement_sec").isNotNull())
              .withColumn("page_title", normalize_title("page_title", cfg.suffix))
              .where(F.col("page_title").isNotNull())
              .withColumn("_v", F.col("engagement_sec").cast("double")))
    q = F.percentile_approx("_v", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = values.groupBy("page_title").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("page_title", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_pages(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least ``min_share`` of a month's views.

    Views per (month, title) are counted exactly: the counts combine map-side
    and there are few titles per month, so an exact count costs no more than
    a frequency sketch would. Titles are reported from three quarters of the
    share threshold so that estimates never miss a title at the threshold.
    """
    views = (hits.where(is_event(cfg.page_view_event))
             .withColumn("page_title", normalize_title("page_title", cfg.suffix))
             .groupBy(year_month("date").alias("year_month"), "page_title")
             .agg(F.count(F.lit(1)).alias("views_est")))
    totals = views.groupBy("year_month").agg(F.sum("views_est").alias("_total"))
    return (views.join(totals, "year_month")
            .where(F.col("views_est") >= F.col("_total") * F.lit(min_share * 0.75))
            .select("year_month", "page_title", "views_est"))
