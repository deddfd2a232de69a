"""Visitor behaviour over sessions: landing and exit pages, paths, funnels, cohorts.

Sessions come from ``sessions.sessionize`` (hits with their session) or
``sessions.session_table`` (one row per session), both computed over the
whole hit table. A session belongs to a window when its start date lies in
it. Per-session facts are aggregates that combine partially, and page paths
are joined on (session, view number) instead of ordering a whole session in
one task, so very long sessions never concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.attribution import correct_attribution, correction_sql
from sitepulse.functions.text import normalize_title, url_host, week_start, year_month
from sitepulse.operators.hits import WINDOW_HITS_SQL, is_any_event, is_event
from sitepulse.operators.sessions import (
    DATED_SESSION_HITS_SQL, SESSIONS_SQL, WINDOW_SESSION_HITS_SQL, WINDOW_SESSIONS_SQL,
)


def _start_date(col: str = "start_ts") -> F.Column:
    return F.to_date(F.col(col))


def session_hits_in_window(session_hits: DataFrame, start, end) -> DataFrame:
    """Hits of sessions whose start date lies in the window."""
    return session_hits.where(_start_date("session_start_ts").between(F.lit(start), F.lit(end)))


def with_corrected_channel(sessions: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Session rows with ``channel`` (and source/medium) after attribution correction."""
    return correct_attribution(sessions, cfg, referrer="referrer")


def landing_pages(sessions: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions, single-hit sessions, bounce rate and views per landing title and day."""
    s = sessions.select(normalize_title("landing_title", cfg.suffix).alias("landing_title"),
                        _start_date().alias("date"), "n_hits", "n_views")
    agg = s.groupBy("landing_title", "date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("n_hits") == 1).alias("single_hit"),
        F.sum("n_views").alias("views"),
    )
    return agg.select("landing_title", "date", "sessions", "single_hit",
                      (F.col("single_hit") / F.col("sessions")).alias("bounce_rate"), "views")


def exit_pages(window_session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per title: sessions ending on it (last page view), its page views, and the ratio."""
    views = (window_session_hits.where(is_event(cfg.page_view_event))
             .withColumn("page_title", normalize_title("page_title", cfg.suffix)))
    exits = (views.groupBy("session_id")
             .agg(F.max_by("page_title", F.struct("ts", "hit_id")).alias("page_title"))
             .groupBy("page_title").agg(F.count(F.lit(1)).alias("exits")))
    per_title = views.groupBy("page_title").agg(F.count(F.lit(1)).alias("page_views"))
    e, v = exits.alias("e"), per_title.alias("v")
    joined = e.join(v, F.col("e.page_title").eqNullSafe(F.col("v.page_title")), "left")
    return joined.select(F.col("e.page_title").alias("page_title"), "exits", "page_views",
                         (F.col("exits") / F.col("page_views")).alias("exit_rate"))


def page_transitions(window_session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Moves between consecutive page views of a session (both titles known).

    The k-th and (k+1)-th page views of a session meet in an equi-join on
    (session, view number): keys are unique per row, so a very long session
    is spread over all tasks.
    """
    views = (window_session_hits.where(is_event(cfg.page_view_event))
             .select("session_id", "view_number", normalize_title("page_title", cfg.suffix).alias("title")))
    frm = views.select("session_id", (F.col("view_number") + 1).alias("view_number"),
                       F.col("title").alias("from_title"))
    to = views.select("session_id", "view_number", F.col("title").alias("to_title"))
    pairs = frm.join(to, ["session_id", "view_number"]).where(
        F.col("from_title").isNotNull() & F.col("to_title").isNotNull())
    return pairs.groupBy("from_title", "to_title").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("session_id").alias("sessions"),
    )


def session_length_distribution(sessions: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions and mean duration per corrected channel and hit-count bucket."""
    n = F.col("n_hits")
    bucket = (F.when(n == 1, "1").when(n == 2, "2").when(n == 3, "3").when(n <= 5, "4-5")
              .when(n <= 10, "6-10").when(n <= 20, "11-20").otherwise("21+"))
    s = with_corrected_channel(sessions, cfg).withColumn("bucket", bucket)
    return s.groupBy("channel", "bucket").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_sec").alias("mean_duration_sec"),
    )


def conversion_funnel(window_session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per start day: sessions, those with a view, engaged, and converted after viewing."""
    engaged_hit = is_event(cfg.engagement_event) | F.coalesce(
        F.col("engagement_sec") >= F.lit(cfg.engaged_min_sec), F.lit(False))
    per_session = window_session_hits.groupBy("session_id").agg(
        F.to_date(F.any_value("session_start_ts")).alias("date"),
        F.min(F.when(is_event(cfg.page_view_event), F.col("ts"))).alias("_first_view"),
        F.max(F.when(is_any_event(cfg.goals), F.col("ts"))).alias("_last_goal"),
        F.max(engaged_hit.cast("int")).alias("_eng"),
    )
    viewed = F.col("_first_view").isNotNull()
    engaged = viewed & (F.col("_eng") == 1)
    converted = engaged & F.coalesce(F.col("_last_goal") >= F.col("_first_view"), F.lit(False))
    return per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(viewed).alias("viewed"),
        F.count_if(engaged).alias("engaged"),
        F.count_if(converted).alias("converted"),
    )


def first_last_touch(window_session_hits: DataFrame, sessions: DataFrame,
                     cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Conversions credited to the first session's and the converting session's channel.

    Conversions are counted per session and per user before they meet the
    session table, so a session or user with very many conversions adds one
    row to each join.
    """
    chan = with_corrected_channel(sessions, cfg)
    conv = window_session_hits.where(is_any_event(cfg.goals) & F.col("user_id").isNotNull()).select(
        "hit_id", "user_id", "session_id")
    per_session = conv.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    last = (per_session.join(chan.select("session_id", F.col("channel").alias("c")), "session_id")
            .groupBy("c").agg(F.sum("n").alias("conversions"))
            .select(F.lit("last_touch").alias("model"), F.col("c").alias("channel"), "conversions"))
    first_channel = (chan.where(F.col("user_id").isNotNull()).groupBy("user_id")
                     .agg(F.min_by("channel", F.struct("start_ts", "session_id")).alias("c")))
    per_user = conv.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    first = (per_user.join(first_channel, "user_id")
             .groupBy("c").agg(F.sum("n").alias("conversions"))
             .select(F.lit("first_touch").alias("model"), F.col("c").alias("channel"), "conversions"))
    return last.unionByName(first)


def channel_mix_weekly(sessions: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions per Monday-starting week and corrected channel, with the week's share."""
    s = with_corrected_channel(sessions, cfg).withColumn("week", week_start(_start_date()))
    agg = s.groupBy("week", "channel").agg(F.count(F.lit(1)).alias("sessions"))
    return agg.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy("week")))


def weekly_user_cohorts(all_hits: DataFrame, window_hits: DataFrame) -> DataFrame:
    """Active users per first-seen week and weeks since, with each cohort's size.

    Both sides are aggregated to one row per user (or user-week) before they
    are joined, so a very active user adds only a few rows.
    """
    first = (all_hits.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("date").alias("_first")).withColumn("cohort_week", week_start("_first")))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (window_hits.where(F.col("user_id").isNotNull())
              .select("user_id", week_start("date").alias("week")).distinct())
    joined = active.join(first.select("user_id", "cohort_week"), "user_id")
    offsets = joined.withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    agg = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return agg.join(sizes, "cohort_week")


def new_returning_users(all_hits: DataFrame, window_hits: DataFrame) -> DataFrame:
    """Per day: active users first seen that day, and those seen before."""
    first = (all_hits.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("date").alias("_first")))
    active = window_hits.where(F.col("user_id").isNotNull()).select("user_id", "date").distinct()
    joined = active.join(first, "user_id")
    return joined.groupBy("date").agg(
        F.count_if(F.col("_first") == F.col("date")).alias("new_users"),
        F.count_if(F.col("_first") < F.col("date")).alias("returning_users"),
    )


def referral_categories(sessions: DataFrame, lookup: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Referral sessions per start day split into own site, social, news and other."""
    referred = sessions.where(F.col("medium") == F.lit(cfg.referral_medium))
    host = url_host("referrer")
    corrected = correct_attribution(
        referred.select("session_id", "start_ts", "referrer", F.col("source").alias("raw_source"),
                        "source", "medium", "channel"), cfg, referrer="referrer")
    news = lookup.where(F.col("media_type") == "News").select(F.col("source").alias("_news")).distinct()
    tagged = corrected.join(news, corrected["raw_source"] == news["_news"], "left")
    category = (F.when(F.coalesce((host == cfg.site) | host.endswith("." + cfg.site), F.lit(False)), "own_site")
                .when(F.col("medium") == F.lit(cfg.social_medium), "social")
                .when(F.col("_news").isNotNull(), "news")
                .otherwise("other"))
    return (tagged.groupBy(_start_date().alias("date"), category.alias("category"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def unlisted_referrers(sessions: DataFrame, lookup: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Referral sessions per month and source not present in the media lookup."""
    referred = sessions.where(F.col("medium") == F.lit(cfg.referral_medium))
    listed = lookup.select("source").distinct()
    unlisted = referred.join(listed, "source", "left_anti")
    return unlisted.groupBy(year_month(_start_date()).alias("year_month"), "source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


# DuckDB statements for the default window; the tests compare against them.
_GOALS_SQL = "('form_submit', 'download', 'donation', 'event_registration')"
_CORRECTED_WINDOW_SESSIONS_SQL = correction_sql(WINDOW_SESSIONS_SQL, referrer="referrer")

LANDING_PAGES_SQL = f"""
SELECT replace(landing_title, ' - Acme', '') AS landing_title, CAST(start_ts AS DATE) AS date,
       count(*) AS sessions, count(*) FILTER (WHERE n_hits = 1) AS single_hit,
       count(*) FILTER (WHERE n_hits = 1) / count(*) AS bounce_rate, sum(n_views) AS views
FROM ({WINDOW_SESSIONS_SQL}) GROUP BY ALL
"""

EXIT_PAGES_SQL = f"""
WITH v AS (SELECT * FROM ({WINDOW_SESSION_HITS_SQL}) WHERE event_name = 'page_view'),
e AS (
  SELECT page_title, count(*) AS exits FROM (
    SELECT session_id, page_title FROM v
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, hit_id DESC) = 1
  ) GROUP BY page_title
),
p AS (SELECT page_title, count(*) AS page_views FROM v GROUP BY page_title)
SELECT e.page_title, e.exits, p.page_views, e.exits / p.page_views AS exit_rate
FROM e LEFT JOIN p ON e.page_title IS NOT DISTINCT FROM p.page_title
"""

PAGE_TRANSITIONS_SQL = f"""
WITH v AS (
  SELECT session_id, page_title AS to_title,
         lag(page_title) OVER (PARTITION BY session_id ORDER BY ts, hit_id) AS from_title,
         row_number() OVER (PARTITION BY session_id ORDER BY ts, hit_id) AS k
  FROM ({WINDOW_SESSION_HITS_SQL}) WHERE event_name = 'page_view'
)
SELECT from_title, to_title, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM v WHERE k > 1 AND from_title IS NOT NULL AND to_title IS NOT NULL GROUP BY ALL
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
SELECT channel,
       CASE WHEN n_hits = 1 THEN '1' WHEN n_hits = 2 THEN '2' WHEN n_hits = 3 THEN '3'
            WHEN n_hits <= 5 THEN '4-5' WHEN n_hits <= 10 THEN '6-10' WHEN n_hits <= 20 THEN '11-20'
            ELSE '21+' END AS bucket,
       count(*) AS sessions, avg(duration_sec) AS mean_duration_sec
FROM ({_CORRECTED_WINDOW_SESSIONS_SQL}) GROUP BY ALL
"""

CONVERSION_FUNNEL_SQL = f"""
WITH s AS (
  SELECT session_id, CAST(any_value(session_start_ts) AS DATE) AS date,
         min((ts, hit_id)) FILTER (WHERE event_name = 'page_view') AS first_view,
         max((ts, hit_id)) FILTER (WHERE event_name IN {_GOALS_SQL}) AS last_goal,
         bool_or(event_name = 'user_engagement' OR coalesce(engagement_sec >= 10, false)) AS eng
  FROM ({WINDOW_SESSION_HITS_SQL}) GROUP BY session_id
)
SELECT date, count(*) AS sessions,
       count(*) FILTER (WHERE first_view IS NOT NULL) AS viewed,
       count(*) FILTER (WHERE first_view IS NOT NULL AND eng) AS engaged,
       count(*) FILTER (WHERE first_view IS NOT NULL AND eng AND last_goal >= first_view) AS converted
FROM s GROUP BY date
"""

CHANNEL_MIX_WEEKLY_SQL = f"""
SELECT week, channel, sessions, sessions / sum(sessions) OVER (PARTITION BY week) AS share FROM (
  SELECT CAST(date_trunc('week', start_ts) AS DATE) AS week, channel, count(*) AS sessions
  FROM ({_CORRECTED_WINDOW_SESSIONS_SQL}) GROUP BY ALL
)
"""

NEW_RETURNING_USERS_SQL = f"""
WITH f AS (SELECT user_id, min(date) AS first_date FROM hits WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT DISTINCT user_id, date FROM ({WINDOW_HITS_SQL}) WHERE user_id IS NOT NULL)
SELECT a.date, count(*) FILTER (WHERE f.first_date = a.date) AS new_users,
       count(*) FILTER (WHERE f.first_date < a.date) AS returning_users
FROM a JOIN f USING (user_id) GROUP BY a.date
"""

WEEKLY_USER_COHORTS_SQL = f"""
WITH f AS (
  SELECT user_id, CAST(date_trunc('week', min(date)) AS DATE) AS cohort_week
  FROM hits WHERE user_id IS NOT NULL GROUP BY user_id
),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week
      FROM ({WINDOW_HITS_SQL}) WHERE user_id IS NOT NULL)
SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(sz.cohort_size) AS cohort_size
FROM a JOIN f USING (user_id) JOIN sz USING (cohort_week) GROUP BY 1, 2
"""

FIRST_LAST_TOUCH_SQL = f"""
WITH s AS ({correction_sql(SESSIONS_SQL, referrer="referrer")}),
c AS (SELECT hit_id, user_id, session_id FROM ({DATED_SESSION_HITS_SQL})
      WHERE event_name IN {_GOALS_SQL} AND user_id IS NOT NULL),
fu AS (SELECT user_id, channel FROM s WHERE user_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_ts, session_id) = 1)
SELECT 'last_touch' AS model, s.channel, count(*) AS conversions FROM c JOIN s USING (session_id) GROUP BY ALL
UNION ALL
SELECT 'first_touch', fu.channel, count(*) FROM c JOIN fu USING (user_id) GROUP BY ALL
"""

UNLISTED_REFERRERS_SQL = f"""
SELECT strftime(CAST(start_ts AS DATE), '%Y%m') AS year_month, source, count(*) AS sessions,
       count(DISTINCT user_id) AS users
FROM ({WINDOW_SESSIONS_SQL})
WHERE medium = 'referral'
  AND (source IS NULL OR source NOT IN (SELECT source FROM referral_sites WHERE source IS NOT NULL))
GROUP BY ALL
"""

REFERRAL_CATEGORIES_SQL = f"""
WITH c AS ({correction_sql(
    "SELECT session_id, start_ts, referrer, source AS raw_source, source, medium, channel "
    f"FROM ({WINDOW_SESSIONS_SQL}) WHERE medium = 'referral'", referrer="referrer")}),
h AS (SELECT *, CASE WHEN contains(referrer, '://')
                     THEN lower(regexp_extract(referrer, '^.*?://([^/?:]*)', 1)) END AS host FROM c)
SELECT CAST(start_ts AS DATE) AS date,
       CASE WHEN host = 'acme.example' OR ends_with(host, '.acme.example') THEN 'own_site'
            WHEN medium = 'social' THEN 'social'
            WHEN raw_source IN (SELECT source FROM referral_sites WHERE media_type = 'News') THEN 'news'
            ELSE 'other' END AS category,
       count(*) AS sessions
FROM h GROUP BY ALL
"""
