"""Site-wide daily and monthly summaries, rankings and arrival-delay reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.attribution import correct_attribution
from sitepulse.functions.text import week_start, year_month
from sitepulse.functions.attribution import correction_sql
from sitepulse.operators.catalog import CATALOGUED_HITS_SQL, PAGE_METADATA_SQL
from sitepulse.operators.hits import WINDOW_HITS_SQL, is_any_event, is_event
from sitepulse.operators.sessions import DATED_SESSION_HITS_SQL


def monthly_views(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return (hits.groupBy(year_month("date").alias("year_month"))
            .agg(F.count_if(is_event(cfg.page_view_event)).alias("views")))


def sitewide_geography(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Views per (country, region), per country and in total, as one rollup."""
    views = hits.where(is_event(cfg.page_view_event))
    rolled = views.rollup("country", "region").agg(
        F.count(F.lit(1)).alias("views"),
        F.grouping("country").alias("_gc"),
        F.grouping("region").alias("_gr"),
    )
    level = F.when(F.col("_gc") == 1, "all").when(F.col("_gr") == 1, "country").otherwise("region")
    return rolled.select(level.alias("level"), "country", "region", "views")


def daily_users_sessions(session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return session_hits.groupBy("date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_event(cfg.page_view_event)).alias("views"),
    )


def daily_site_summary(session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = session_hits.groupBy("date").agg(
        F.count_if(is_event(cfg.page_view_event)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("engagement_sec").alias("_eng"),
        F.count_if(is_any_event(cfg.goals)).alias("conversions"),
    )
    per_user = F.try_divide(F.col("_eng").cast("double"), F.nullif(F.col("users"), F.lit(0)).cast("double"))
    return agg.select("date", "views", "users", "sessions", per_user.alias("engagement_per_user"), "conversions")


def late_hit_report(hits: DataFrame) -> DataFrame:
    """Per day: hits, those received after the next day's load, after a week, and the worst delay."""
    next_day = F.to_timestamp_ntz(F.date_add("date", 1))
    week_later = F.to_timestamp_ntz(F.date_add("date", 8))
    delay_h = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) / F.lit(3.6e9)
    return hits.groupBy("date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("received_at") >= next_day).alias("late_hits"),
        F.count_if(F.col("received_at") >= week_later).alias("very_late_hits"),
        F.max(delay_h).cast("double").alias("max_delay_hours"),
    )


def load_window_hits(hits: DataFrame, run_date: dt.date) -> DataFrame:
    """Per day of a load window: hits, and those that arrive on or after the run date."""
    cutoff = F.lit(dt.datetime.combine(run_date, dt.time())).cast("timestamp_ntz")
    return hits.groupBy("date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("received_at") >= cutoff).alias("late_hits"),
    )


def ranked(df: DataFrame, group: str, k: int, measure: str = "views") -> DataFrame:
    """Top ``k`` titles per group by ``measure`` descending, ties by title.

    The input holds one row per (group, title), so each ranking window sees
    at most one row per page.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col("page_title").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def country_page_ranking(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG, k: int = 5) -> DataFrame:
    views = (hits.where(is_event(cfg.page_view_event)).groupBy("country", "page_title")
             .agg(F.count(F.lit(1)).alias("views")))
    views = views.withColumn("_total", F.sum("views").over(Window.partitionBy("country")))
    top = ranked(views, "country", k)
    return top.select("country", F.col("rank").cast("int").alias("rank"), "page_title", "views",
                      (F.col("views") / F.col("_total")).alias("country_share"))


def top_pages_per_channel(session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG, k: int = 10) -> DataFrame:
    """Most viewed titles per corrected session channel."""
    views = session_hits.where(is_event(cfg.page_view_event)).select(
        "page_title", F.col("session_source").alias("source"), F.col("session_medium").alias("medium"),
        F.col("session_channel").alias("channel"), F.col("session_referrer").alias("referrer"))
    corrected = correct_attribution(views, cfg, referrer="referrer")
    counts = corrected.groupBy("channel", "page_title").agg(F.count(F.lit(1)).alias("views"))
    top = ranked(counts, "channel", k)
    return top.select("channel", F.col("rank").cast("int").alias("rank"), "page_title", "views")


def content_type_performance(hits: DataFrame, metadata: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    views = hits.where(is_event(cfg.page_view_event)).join(
        metadata.select("page_title", "page_type"), "page_title")
    return views.groupBy("page_type", year_month("date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("page_title").alias("pages"),
    )


def program_performance(hits: DataFrame, metadata: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    tagged = hits.join(metadata.select("page_title", "program"), "page_title")
    return tagged.groupBy("program", year_month("date").alias("year_month")).agg(
        F.count_if(is_event(cfg.page_view_event)).alias("views"),
        F.count_if(is_any_event(cfg.goals)).alias("conversions"),
        F.count_distinct("page_title").alias("pages"),
    )


def social_network_weekly(social: DataFrame) -> DataFrame:
    return social.groupBy(week_start("date").alias("week"), "source").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("page_views").alias("page_views"),
        F.count_distinct("page_title").alias("pages"),
    )


def media_outlet_monthly(media: DataFrame) -> DataFrame:
    return media.groupBy(year_month("date").alias("year_month"), "media", "media_type").agg(
        F.sum("sessions").alias("sessions"),
        F.count_distinct("page_title").alias("pages"),
        F.count_distinct("date").alias("days"),
    )


def email_traffic(acq: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return (acq.where(F.col("channel") == F.lit(cfg.email_channel))
            .select("page_title", "date", "sessions", "downloads", "form_submissions"))



# DuckDB statements for the default window; the tests compare against them.
_GOALS_SQL = "('form_submit', 'download', 'donation', 'event_registration')"

MONTHLY_VIEWS_SQL = f"""
SELECT strftime(date, '%Y%m') AS year_month, count(*) FILTER (WHERE event_name = 'page_view') AS views
FROM ({WINDOW_HITS_SQL}) GROUP BY ALL
"""

SITEWIDE_GEOGRAPHY_SQL = f"""
SELECT CASE WHEN grouping(country) = 1 THEN 'all' WHEN grouping(region) = 1 THEN 'country' ELSE 'region' END
       AS level, country, region, count(*) AS views
FROM ({WINDOW_HITS_SQL}) WHERE event_name = 'page_view' GROUP BY ROLLUP (country, region)
"""

DAILY_USERS_SESSIONS_SQL = f"""
SELECT date, count(*) AS hits, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_name = 'page_view') AS views
FROM ({DATED_SESSION_HITS_SQL}) GROUP BY date
"""

DAILY_SITE_SUMMARY_SQL = f"""
SELECT date, count(*) FILTER (WHERE event_name = 'page_view') AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       CAST(sum(engagement_sec) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS engagement_per_user,
       count(*) FILTER (WHERE event_name IN {_GOALS_SQL}) AS conversions
FROM ({DATED_SESSION_HITS_SQL}) GROUP BY date
"""

LATE_HIT_REPORT_SQL = f"""
SELECT date, count(*) AS hits,
       count(*) FILTER (WHERE received_at >= CAST(date + INTERVAL 1 DAY AS TIMESTAMP)) AS late_hits,
       count(*) FILTER (WHERE received_at >= CAST(date + INTERVAL 8 DAY AS TIMESTAMP)) AS very_late_hits,
       max(epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS max_delay_hours
FROM ({WINDOW_HITS_SQL}) GROUP BY date
"""

COUNTRY_PAGE_RANKING_SQL = f"""
WITH v AS (
  SELECT country, page_title, count(*) AS views FROM ({CATALOGUED_HITS_SQL})
  WHERE event_name = 'page_view' GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY views DESC, page_title) AS rank,
         sum(views) OVER (PARTITION BY country) AS total FROM v
)
SELECT country, CAST(rank AS INTEGER) AS rank, page_title, views, views / total AS country_share
FROM r WHERE rank <= 5
"""

CONTENT_TYPE_PERFORMANCE_SQL = f"""
SELECT m.page_type, strftime(h.date, '%Y%m') AS year_month, count(*) AS views,
       count(DISTINCT h.user_id) AS users, count(DISTINCT h.page_title) AS pages
FROM ({CATALOGUED_HITS_SQL}) h JOIN ({PAGE_METADATA_SQL}) m ON h.page_title = m.page_title
WHERE h.event_name = 'page_view' GROUP BY ALL
"""

PROGRAM_PERFORMANCE_SQL = f"""
SELECT m.program, strftime(h.date, '%Y%m') AS year_month,
       count(*) FILTER (WHERE h.event_name = 'page_view') AS views,
       count(*) FILTER (WHERE h.event_name IN {_GOALS_SQL}) AS conversions,
       count(DISTINCT h.page_title) AS pages
FROM ({CATALOGUED_HITS_SQL}) h JOIN ({PAGE_METADATA_SQL}) m ON h.page_title = m.page_title GROUP BY ALL
"""

TOP_PAGES_PER_CHANNEL_SQL = f"""
WITH v AS (
  SELECT page_title, session_source AS source, session_medium AS medium, session_channel AS channel,
         session_referrer AS referrer
  FROM ({DATED_SESSION_HITS_SQL})
  WHERE event_name = 'page_view' AND page_title IN (SELECT page_title FROM ({PAGE_METADATA_SQL}))
), c AS (
  SELECT channel, page_title, count(*) AS views FROM ({correction_sql("SELECT * FROM v", referrer="referrer")})
  GROUP BY ALL
)
SELECT channel, CAST(rank AS INTEGER) AS rank, page_title, views FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY views DESC, page_title) AS rank FROM c
) WHERE rank <= 10
"""
