"""Daily traffic reports over catalogued pages and the facts built from them.

Each report is one aggregation over de-duplicated hits whose (normalised)
title is in the page set. Reports that count sessions take hits already
sessionised over the whole table, so a session that started before the
window keeps its id and attribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.attribution import correct_attribution, correction_sql
from sitepulse.functions.text import duration_label, referrer_host
from sitepulse.operators.catalog import CATALOGUED_HITS_SQL, PAGE_METADATA_SQL
from sitepulse.operators.hits import WINDOW_HITS_NORM_SQL, is_any_event, is_event
from sitepulse.operators.sessions import DATED_SESSION_HITS_SQL

REPORT_KEYS = ["page_title", "date", "page_referrer"]
SESSION_KEYS = REPORT_KEYS + ["session_source", "session_medium", "session_channel"]
EVENT_KEYS = REPORT_KEYS + ["source", "medium", "channel"]
# All columns of sessionised hits that the reports of this module read.
REPORT_COLUMNS = EVENT_KEYS + ["session_source", "session_medium", "session_channel", "session_id", "user_id",
                               "event_name", "country", "region", "engagement_sec"]


#: What the reports of pages and days gather hits by.
PAGE_DAY = ["page_title", "date"]


def by_page_day(hits: DataFrame) -> DataFrame:
    """Hits gathered by page and day, so that neither a report nor what is summed or joined from it shuffles again.

    Reports have nearly as many rows as hits, so summing before the shuffle would save little.
    """
    return hits.repartition(*PAGE_DAY)


def session_source_report(session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions and views per page, day, referrer and session source/medium/channel."""
    return session_hits.groupBy(*SESSION_KEYS).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_event(cfg.page_view_event)).alias("views"),
    )


def conversion_report(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Form submissions and downloads per page, day, referrer and event-level attribution."""
    return hits.groupBy(*EVENT_KEYS).agg(
        F.count_if(is_event(cfg.form_event)).alias("form_submissions"),
        F.count_if(is_event(cfg.download_event)).alias("downloads"),
    )


def page_event_metrics(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Views, summed engagement and one count per goal, per titled page and day."""
    goal_cols = {
        "form_submits": "form_submit",
        "downloads": "download",
        "donations": "donation",
        "event_registrations": "event_registration",
    }
    return (hits.where(F.col("page_title").isNotNull())
            .groupBy("page_title", "date")
            .agg(F.count_if(is_event(cfg.page_view_event)).alias("views"),
                 F.sum("engagement_sec").alias("engagement_sec"),
                 *[F.count_if(is_event(ev)).alias(name) for name, ev in goal_cols.items()]))


def page_metrics(hits: DataFrame, metadata: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily views, users and mean engagement seconds per user, with page type and icon."""
    daily = hits.groupBy("page_title", "date").agg(
        F.count_if(is_event(cfg.page_view_event)).alias("views"),
        F.count_distinct("user_id").alias("total_users"),
        F.sum("engagement_sec").alias("_eng"),
    )
    daily = daily.withColumn(
        "engagement_duration",
        F.try_divide(F.col("_eng").cast("double"), F.nullif(F.col("total_users"), F.lit(0)).cast("double")),
    )
    attrs = metadata.select("page_title", "page_type", "icon")
    return (daily.join(attrs, "page_title", "left")
            .select("page_title", "date", "views", "total_users", "engagement_duration", "page_type", "icon"))


def engagement_labels(metrics: DataFrame) -> DataFrame:
    return metrics.select("page_title", "date", duration_label("engagement_duration").alias("label"))


def _corrected_sessions(ssr: DataFrame, cfg: SiteConfig) -> DataFrame:
    renamed = ssr.withColumnsRenamed(
        {"session_source": "source", "session_medium": "medium", "session_channel": "channel"})
    return correct_attribution(renamed, cfg)


def social_traffic(ssr: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions and views per page, day and corrected social source."""
    corrected = _corrected_sessions(ssr, cfg)
    return (corrected.where(F.col("medium") == F.lit(cfg.social_medium))
            .groupBy("page_title", "date", "source")
            .agg(F.sum("sessions").alias("sessions"), F.sum("views").alias("page_views")))


def geo_traffic(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Views per page, day, region and country; small cells are dropped."""
    cells = hits.groupBy("page_title", "date", "region", "country").agg(
        F.count_if(is_event(cfg.page_view_event)).alias("region_page_views"))
    return cells.where(F.col("region_page_views") >= cfg.min_region_views)


def acquisition(ssr: DataFrame, conversions: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions, downloads and form submissions per page, day and corrected channel.

    Both reports are corrected and summed before they meet; conversions in a
    channel without a sessions row are lost, and NULL keys match NULL.
    """
    keys = ["page_title", "date", "channel"]
    sessions = _corrected_sessions(ssr, cfg).groupBy(*keys).agg(F.sum("sessions").alias("sessions"))
    conv = (correct_attribution(conversions, cfg).groupBy(*keys)
            .agg(F.sum("downloads").alias("downloads"), F.sum("form_submissions").alias("form_submissions")))
    both = by_page_day(sessions.unionByName(conv, allowMissingColumns=True)).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("sessions", "downloads", "form_submissions")])
    return both.where(F.col("sessions").isNotNull())


def media_referrals(ssr: DataFrame, lookup: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions sent by known media sites per page and day, labelled by outlet.

    Uses the uncorrected session source and medium; a source listed under
    several categories yields one row per category. Self-referrals (and
    referrers without a host) are dropped before summing; small sums after.
    """
    referred = ssr.where(F.col("session_medium") == F.lit(cfg.referral_medium))
    labelled = referred.join(lookup, referred["session_source"] == lookup["source"], "inner")
    host = referrer_host(F.col("page_referrer"))
    kept = labelled.where(host != F.lit(cfg.site))
    sums = kept.groupBy("page_title", "date", lookup["source"], "media", "media_type", "media_subtype").agg(
        F.sum("sessions").alias("sessions"))
    return sums.where(F.col("sessions") >= cfg.min_referral_sessions)


MEASURE_TYPES = (("sessions", "Sessions"), ("downloads", "Downloads"), ("form_submissions", "Form Submissions"))


def channel_rows(acq: DataFrame, metrics: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long channel table with allocated views, keeping the page-day ``views``."""
    # A generator leaves the rows gathered by page and day, which unpivot would not.
    long = acq.select("page_title", "date", "channel", F.inline(F.array(*[
        F.struct(F.lit(label).alias("type"), F.col(c).alias("count")) for c, label in MEASURE_TYPES])))
    kept = long.where(F.col("count").isNotNull() & (F.col("count") > 0)
                      & F.col("channel").isNotNull() & (F.col("channel") != F.lit(cfg.unassigned_channel)))
    per_type = Window.partitionBy("page_title", "date", "type")
    counted = kept.withColumn("_n", F.count(F.lit(1)).over(per_type))
    m = metrics.select("page_title", "date", "views", "total_users", "engagement_duration")
    joined = counted.join(m, ["page_title", "date"], "left")
    return joined.select(
        "page_title", "date", "channel", "type", F.col("count").cast("long").alias("count"),
        "total_users", "engagement_duration",
        F.bround(F.col("views") / F.col("_n"), 2).alias("page_views"),
        "views",
    )


def channel_fact(acq: DataFrame, metrics: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return channel_rows(acq, metrics, cfg).drop("views")


def view_allocation(rows: DataFrame) -> DataFrame:
    """Per page, day and type: channels, the day's views, and the allocated sum."""
    return rows.groupBy("page_title", "date", "type").agg(
        F.count(F.lit(1)).alias("n_channels"),
        F.any_value("views").alias("views"),
        F.sum("page_views").alias("allocated"),
    )


def goal_conversions(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG,
                     goals: tuple[str, ...] | None = None) -> DataFrame:
    """Conversions per page, day, corrected event-level channel and goal."""
    goals = tuple(goals or cfg.goals)
    conv = correct_attribution(hits.where(is_any_event(goals)), cfg)
    return (conv.groupBy("page_title", "date", "channel", F.col("event_name").alias("goal"))
            .agg(F.count(F.lit(1)).alias("conversions")))


def engaged_views(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG, min_sec: float | None = None) -> DataFrame:
    """Page views with at least ``min_sec`` engagement seconds, and their share."""
    threshold = cfg.engaged_min_sec if min_sec is None else min_sec
    views = hits.where(is_event(cfg.page_view_event))
    agg = views.groupBy("page_title", "date").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.coalesce(F.col("engagement_sec") >= F.lit(threshold), F.lit(False))).alias("engaged_views"),
    )
    return agg.withColumn("engaged_rate", F.col("engaged_views") / F.col("views"))


# DuckDB statements of the reports for the default window; the tests compare
# the Spark results with them.
CATALOGUED_SESSION_HITS_SQL = (
    f"SELECT * FROM ({DATED_SESSION_HITS_SQL}) WHERE page_title IN (SELECT page_title FROM ({PAGE_METADATA_SQL}))"
)

SESSION_SOURCE_REPORT_SQL = f"""
SELECT page_title, date, page_referrer, session_source, session_medium, session_channel,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_name = 'page_view') AS views
FROM ({CATALOGUED_SESSION_HITS_SQL}) GROUP BY ALL
"""

CONVERSION_REPORT_SQL = f"""
SELECT page_title, date, page_referrer, source, medium, channel,
       count(*) FILTER (WHERE event_name = 'form_submit') AS form_submissions,
       count(*) FILTER (WHERE event_name = 'download') AS downloads
FROM ({CATALOGUED_HITS_SQL}) GROUP BY ALL
"""

PAGE_EVENT_METRICS_SQL = f"""
SELECT page_title, date, count(*) FILTER (WHERE event_name = 'page_view') AS views,
       sum(engagement_sec) AS engagement_sec,
       count(*) FILTER (WHERE event_name = 'form_submit') AS form_submits,
       count(*) FILTER (WHERE event_name = 'download') AS downloads,
       count(*) FILTER (WHERE event_name = 'donation') AS donations,
       count(*) FILTER (WHERE event_name = 'event_registration') AS event_registrations
FROM ({WINDOW_HITS_NORM_SQL}) WHERE page_title IS NOT NULL GROUP BY ALL
"""

PAGE_METRICS_SQL = f"""
SELECT d.page_title, d.date, d.views, d.total_users, d.engagement_duration, m.page_type, m.icon
FROM (
  SELECT page_title, date, count(*) FILTER (WHERE event_name = 'page_view') AS views,
         count(DISTINCT user_id) AS total_users,
         CAST(sum(engagement_sec) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS engagement_duration
  FROM ({CATALOGUED_HITS_SQL}) GROUP BY ALL
) d LEFT JOIN ({PAGE_METADATA_SQL}) m ON d.page_title = m.page_title
"""

ENGAGEMENT_LABEL_SQL = f"""
SELECT page_title, date,
       CASE WHEN s IS NULL THEN NULL ELSE CAST(s // 60 AS VARCHAR) || ':' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') END
       AS label
FROM (SELECT *, CAST(round_even(engagement_duration, 0) AS BIGINT) AS s FROM ({PAGE_METRICS_SQL}))
"""

_SESSION_CELLS_SQL = (
    "SELECT page_title, date, page_referrer, session_source AS source, session_medium AS medium, "
    f"session_channel AS channel, sessions, views FROM ({SESSION_SOURCE_REPORT_SQL})"
)

SOCIAL_TRAFFIC_SQL = f"""
SELECT page_title, date, source, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(views) AS BIGINT) AS page_views
FROM ({correction_sql(_SESSION_CELLS_SQL)}) WHERE medium = 'social' GROUP BY ALL
"""

GEO_TRAFFIC_SQL = f"""
SELECT * FROM (
  SELECT page_title, date, region, country, count(*) FILTER (WHERE event_name = 'page_view') AS region_page_views
  FROM ({CATALOGUED_HITS_SQL}) GROUP BY ALL
) WHERE region_page_views >= 5
"""

ACQUISITION_SQL = f"""
WITH s AS (
  SELECT page_title, date, channel, CAST(sum(sessions) AS BIGINT) AS sessions
  FROM ({correction_sql(_SESSION_CELLS_SQL)}) GROUP BY ALL
), c AS (
  SELECT page_title, date, channel, CAST(sum(downloads) AS BIGINT) AS downloads,
         CAST(sum(form_submissions) AS BIGINT) AS form_submissions
  FROM ({correction_sql(CONVERSION_REPORT_SQL)}) GROUP BY ALL
)
SELECT s.page_title, s.date, s.channel, s.sessions, c.downloads, c.form_submissions
FROM s LEFT JOIN c ON s.page_title IS NOT DISTINCT FROM c.page_title AND s.date IS NOT DISTINCT FROM c.date
  AND s.channel IS NOT DISTINCT FROM c.channel
"""

MEDIA_REFERRALS_SQL = f"""
WITH l AS (SELECT DISTINCT source, media, media_type, media_subtype FROM referral_sites),
r AS (
  SELECT s.page_title, s.date, s.page_referrer, s.sessions, l.source, l.media, l.media_type, l.media_subtype
  FROM ({SESSION_SOURCE_REPORT_SQL}) s JOIN l ON s.session_source = l.source
  WHERE s.session_medium = 'referral'
)
SELECT page_title, date, source, media, media_type, media_subtype, CAST(sum(sessions) AS BIGINT) AS sessions
FROM r
WHERE regexp_replace(regexp_replace(page_referrer, '(?s)^.*https://', ''), '(?s)/.*$', '') <> 'acme.example'
GROUP BY ALL HAVING sum(sessions) >= 3
"""

_CHANNEL_ROWS_SQL = f"""
WITH a AS ({ACQUISITION_SQL}),
lng AS (
  SELECT page_title, date, channel, 'Sessions' AS type, sessions AS count FROM a
  UNION ALL SELECT page_title, date, channel, 'Downloads', downloads FROM a
  UNION ALL SELECT page_title, date, channel, 'Form Submissions', form_submissions FROM a
),
k AS (SELECT *, count(*) OVER (PARTITION BY page_title, date, type) AS n FROM lng
      WHERE count IS NOT NULL AND count > 0 AND channel IS NOT NULL AND channel <> 'Unassigned'),
m AS ({PAGE_METRICS_SQL})
SELECT k.page_title, k.date, k.channel, k.type, CAST(k.count AS BIGINT) AS count, m.total_users,
       m.engagement_duration, round_even(m.views / k.n, 2) AS page_views, m.views
FROM k LEFT JOIN m ON k.page_title = m.page_title AND k.date = m.date
"""

CHANNEL_FACT_SQL = f"SELECT * EXCLUDE (views) FROM ({_CHANNEL_ROWS_SQL})"

VIEW_ALLOCATION_SQL = f"""
SELECT page_title, date, type, count(*) AS n_channels, any_value(views) AS views, sum(page_views) AS allocated
FROM ({_CHANNEL_ROWS_SQL}) GROUP BY ALL
"""

GOAL_CONVERSIONS_SQL = f"""
SELECT page_title, date, channel, event_name AS goal, count(*) AS conversions
FROM ({correction_sql(CATALOGUED_HITS_SQL)})
WHERE event_name IN ('form_submit', 'download', 'donation', 'event_registration') GROUP BY ALL
"""

ENGAGED_VIEWS_SQL = f"""
SELECT page_title, date, count(*) AS views, count(*) FILTER (WHERE engagement_sec >= 10) AS engaged_views,
       count(*) FILTER (WHERE engagement_sec >= 10) / count(*) AS engaged_rate
FROM ({CATALOGUED_HITS_SQL}) WHERE event_name = 'page_view' GROUP BY ALL
"""

_DEDUP_NORM_HITS_SQL = (
    "SELECT * REPLACE (replace(page_title, ' - Acme', '') AS page_title) FROM (SELECT DISTINCT ON (hit_id) * FROM hits)"
)
ATTRIBUTION_CORRECT_SQL = (
    f"SELECT hit_id, page_title, source, medium, channel FROM ({correction_sql(_DEDUP_NORM_HITS_SQL)})"
)

REFERRER_HOST_SQL = """
SELECT page_referrer, host, CASE WHEN host IS NULL THEN NULL ELSE host = 'acme.example' END AS self_referral
FROM (SELECT DISTINCT page_referrer,
             regexp_replace(regexp_replace(page_referrer, '(?s)^.*https://', ''), '(?s)/.*$', '') AS host
      FROM hits)
"""
