"""Sessions: a user's hits split where the gap between hits exceeds 30 minutes.

A session is identified by its user and its first hit (``<user_id>-<hit_id>``,
``none-<hit_id>`` for hits without a user, each of which is a session of its
own), so the id never depends on which load computed it.

Scale: hits are shuffled once, by user, and each user's hits are ordered,
de-duplicated and divided in one pass. A single automated user can hold a large
share of all hits, though, which would all be in one task. Hits of users with
very many are therefore ordered inside (user, time bucket) partitions, and the
few facts that cross a bucket boundary (last hit time, the open session's first
hit and its hit count) are carried over through a per-bucket summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.operators.hits import dedup_hits, in_window, is_event
from sitepulse.plans.storage import stage

#: Users with more hits than this have them dealt over several tasks.
BUSY_USER_HITS = 100_000


def _start_struct() -> F.Column:
    return F.struct(
        F.col("ts").alias("ts"),
        F.col("hit_id").alias("hit_id"),
        F.col("_rn").alias("rn"),
        F.col("_vcum").alias("vcum"),
        F.col("_isv").alias("isv"),
        F.col("source").alias("source"),
        F.col("medium").alias("medium"),
        F.col("channel").alias("channel"),
        F.col("page_referrer").alias("referrer"),
    )


def _by_user(hits: DataFrame, cfg: SiteConfig) -> DataFrame:
    """Sessions of users whose hits fit one task each: one shuffle and one sort."""
    gap = F.expr(f"INTERVAL {int(cfg.session_gap_minutes)} MINUTES")
    in_order = Window.partitionBy("user_id").orderBy("ts", "hit_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    once = (hits.withColumn("_last_id", F.lag("hit_id").over(in_order))
            .withColumn("_last_ts", F.lag("ts").over(in_order))
            .where(F.col("_last_id").isNull() | (F.col("_last_id") != F.col("hit_id"))))  # copies follow each other
    numbered = (once.withColumn("_new", F.coalesce(F.col("ts") > F.col("_last_ts") + gap, F.lit(True)))
                .withColumn("_isv", is_event(cfg.page_view_event).cast("int"))
                .withColumn("_rn", F.row_number().over(in_order))
                .withColumn("_vcum", F.sum("_isv").over(so_far)))
    # One struct per column: it keeps a first hit's NULL, and columns that a report doesn't read are never shuffled.
    first = lambda c: F.last(F.when(F.col("_new"), F.struct(c.alias("v"))), ignorenulls=True).over(so_far)["v"]
    return numbered.select(
        *hits.columns,
        F.concat(F.col("user_id").cast("string"), F.lit("-"), first(F.col("hit_id")).cast("string")).alias("session_id"),
        (F.col("_rn") - first(F.col("_rn")) + 1).cast("int").alias("hit_number"),
        (F.col("_vcum") - first(F.col("_vcum") - F.col("_isv"))).cast("int").alias("view_number"),
        first(F.col("ts")).alias("session_start_ts"),
        first(F.col("source")).alias("session_source"),
        first(F.col("medium")).alias("session_medium"),
        first(F.col("channel")).alias("session_channel"),
        first(F.col("page_referrer")).alias("session_referrer"),
    )


def _by_bucket(hits: DataFrame, cfg: SiteConfig, bucket_unit: str) -> DataFrame:
    """The same for users with very many hits, whose time buckets are dealt over the tasks."""
    gap = F.expr(f"INTERVAL {int(cfg.session_gap_minutes)} MINUTES")
    running = Window.unboundedPreceding, Window.currentRow

    known = (hits.withColumn("_bucket", F.date_trunc(bucket_unit, F.col("ts")))
             .repartition("user_id", "_bucket")
             .dropDuplicates(["user_id", "_bucket", "hit_id"]))

    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    by_bucket = Window.partitionBy("user_id", "_bucket").orderBy("ts", "hit_id")

    # A bucket's first hit counts as a start here; whether it continues the user's last session is known further down.
    begins = F.coalesce(F.col("ts") > F.lag("ts").over(by_bucket) + gap, F.lit(True))
    local = (known.withColumn("_rn", F.row_number().over(by_bucket))
             .withColumn("_isv", is_event(cfg.page_view_event).cast("int"))
             .withColumn("_vcum", F.sum("_isv").over(by_bucket.rowsBetween(*running)))
             .withColumn("_new", begins)
             .withColumn("_local_start",
                         F.last(F.when(F.col("_new"), _start_struct()), ignorenulls=True)
                         .over(by_bucket.rowsBetween(*running))))

    # Per bucket: its hits, the last start inside it, and whether its first hit continues a session from before.
    per_bucket = local.groupBy("user_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_isv").alias("_nv"),
        F.max("_local_start").alias("_last_start"),
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("_last_ts"),
    )
    per_bucket = per_bucket.withColumn(
        "_continues", F.coalesce(F.col("_first_ts") <= F.lag("_last_ts").over(by_user) + gap, F.lit(False)))
    has_start = ~F.col("_continues") | (F.col("_last_start.rn") > 1)
    per_bucket = per_bucket.withColumn(
        "_seg", F.sum(F.when(has_start, 1).otherwise(0)).over(by_user.rowsBetween(*running)))
    contrib = F.when(has_start, F.col("_n") - F.col("_last_start.rn") + 1).otherwise(F.col("_n"))
    contrib_views = F.when(
        has_start, F.col("_nv") - F.col("_last_start.vcum") + F.col("_last_start.isv")).otherwise(F.col("_nv"))
    by_segment = Window.partitionBy("user_id", "_seg").orderBy("_bucket").rowsBetween(*running)
    carry = (per_bucket
             .withColumn("_open_cnt", F.sum(contrib).over(by_segment))
             .withColumn("_open_views", F.sum(contrib_views).over(by_segment))
             .withColumn("_open_start", F.last(F.when(has_start, F.col("_last_start")), ignorenulls=True)
                         .over(by_user.rowsBetween(*running)))
             .withColumn("_carry_cnt", F.lag("_open_cnt").over(by_user))
             .withColumn("_carry_views", F.lag("_open_views").over(by_user))
             .withColumn("_carry_start", F.lag("_open_start").over(by_user))
             .select("user_id", "_bucket", "_continues", "_carry_cnt", "_carry_views", "_carry_start"))

    local_started = ~F.col("_continues") | (F.col("_local_start.rn") > 1)
    start = F.when(local_started, F.col("_local_start")).otherwise(F.col("_carry_start"))
    hit_number = F.when(local_started, F.col("_rn") - F.col("_local_start.rn") + 1).otherwise(
        F.col("_carry_cnt") + F.col("_rn"))
    view_number = F.when(
        local_started, F.col("_vcum") - F.col("_local_start.vcum") + F.col("_local_start.isv")).otherwise(
        F.col("_carry_views") + F.col("_vcum"))
    return (local.join(carry, ["user_id", "_bucket"])
            .withColumn("_start", start)
            .select(
                *hits.columns,
                F.concat(F.col("user_id").cast("string"), F.lit("-"),
                         F.col("_start.hit_id").cast("string")).alias("session_id"),
                hit_number.cast("int").alias("hit_number"),
                view_number.cast("int").alias("view_number"),
                F.col("_start.ts").alias("session_start_ts"),
                F.col("_start.source").alias("session_source"),
                F.col("_start.medium").alias("session_medium"),
                F.col("_start.channel").alias("session_channel"),
                F.col("_start.referrer").alias("session_referrer"),
            ))


def sessionize(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG,
               bucket_unit: str = "hour", busy_user_hits: int = BUSY_USER_HITS) -> DataFrame:
    """De-duplicated hits with their session.

    Adds ``session_id``, ``hit_number`` (1-based position in the session, in
    ``(ts, hit_id)`` order), ``view_number`` (page views in the session up to
    and including the hit), ``session_start_ts`` and the first hit's
    ``session_source``, ``session_medium``, ``session_channel`` and
    ``session_referrer``.
    A new session starts when the gap to the user's previous hit exceeds
    ``cfg.session_gap_minutes`` (exactly the gap continues the session).
    """
    hit_cols = hits.columns
    known = hits.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    busy = F.broadcast(known.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > busy_user_hits).select("user_id"))
    with_users = _by_user(known.join(busy, "user_id", "left_anti").select(*hit_cols), cfg).unionByName(
        _by_bucket(known.join(busy, "user_id", "left_semi").select(*hit_cols), cfg, bucket_unit))

    anonymous = (dedup_hits(hits.where(F.col("user_id").isNull()))
                 .select(
                     *hit_cols,
                     F.concat(F.lit("none-"), F.col("hit_id").cast("string")).alias("session_id"),
                     F.lit(1).cast("int").alias("hit_number"),
                     is_event(cfg.page_view_event).cast("int").alias("view_number"),
                     F.col("ts").alias("session_start_ts"),
                     F.col("source").alias("session_source"),
                     F.col("medium").alias("session_medium"),
                     F.col("channel").alias("session_channel"),
                     F.col("page_referrer").alias("session_referrer"),
                 ))
    return with_users.unionByName(anonymous)


def _reaching(hits: DataFrame, day: dt.date, step: int, cfg: SiteConfig) -> DataFrame:
    """Hits of whole sessions' other days: those before ``day`` (``step`` -1) or after it (1) that its sessions may reach.

    Days are read one by one, each only for users whose session may reach
    into it: they were active within the session gap of midnight. A user is
    followed past a day only if no stretch of it as long as the gap is without
    hits, so as many days are read as the longest such session has.
    """
    gap = dt.timedelta(minutes=cfg.session_gap_minutes)
    stretches = dt.timedelta(days=1) // gap
    known = hits.where(F.col("user_id").isNotNull())
    at = lambda day: F.lit(dt.datetime.combine(day, dt.time()).isoformat()).cast("timestamp_ntz")
    wait = F.expr(f"INTERVAL {int(cfg.session_gap_minutes)} MINUTES")
    near = F.col("ts") <= at(day) + wait if step < 0 else F.col("ts") >= at(day + dt.timedelta(days=1)) - wait
    users, found = in_window(known, day, day).where(near).select("user_id").distinct(), hits.limit(0)
    while not (users := stage(users, "open-sessions")).isEmpty():
        day += dt.timedelta(days=step)
        hits_of_day = in_window(known, day, day).join(users, "user_id", "left_semi")
        found = found.unionByName(hits_of_day.select(*hits.columns))
        stretch = F.floor(F.timestamp_diff("SECOND", at(day), F.col("ts")) / int(gap.total_seconds()))
        users = hits_of_day.groupBy("user_id").agg(F.count_distinct(stretch).alias("n")).where(
            F.col("n") >= stretches).select("user_id")
    return found


def with_open_sessions(hits: DataFrame, start: dt.date | None, end: dt.date | None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The hits of a window, and the earlier ones of sessions that were still open when it began.

    Sessionising these gives every hit of the window the session it has in the whole table.
    """
    found = in_window(hits, start, end)
    return found if start is None else found.unionByName(_reaching(hits, start, -1, cfg))


def with_whole_sessions(hits: DataFrame, start: dt.date | None, end: dt.date | None,
                        cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The hits of a window, and those before and after it of sessions that reach into or out of it.

    Sessionising these gives every session that begins in the window as it is in the whole table.
    """
    found = with_open_sessions(hits, start, end, cfg)
    return found if end is None else found.unionByName(_reaching(hits, end, 1, cfg))


def session_table(sessionized: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per session: span, size, landing page and first-hit attribution.

    Every aggregate here combines partially, so a very long session is folded
    per input partition before the shuffle instead of landing whole in a task.
    """
    first_key = F.struct("ts", "hit_id")
    agg = sessionized.groupBy("session_id").agg(
        F.any_value("user_id").alias("user_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_hits"),
        F.count_if(is_event(cfg.page_view_event)).alias("n_views"),
        F.min_by(F.struct("page_title", "page_url"), first_key).alias("_landing"),
        F.any_value("session_source").alias("source"),
        F.any_value("session_medium").alias("medium"),
        F.any_value("session_channel").alias("channel"),
        F.any_value("session_referrer").alias("referrer"),
    )
    return agg.select(
        "session_id", "user_id", "start_ts", "end_ts", "n_hits", "n_views",
        F.col("_landing.page_title").alias("landing_title"),
        F.col("_landing.page_url").alias("landing_url"),
        "source", "medium", "channel", "referrer",
        (F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) / F.lit(1e6))
        .cast("double").alias("duration_sec"),
    )


def sessions_in_window(sessions: DataFrame, start, end) -> DataFrame:
    """Sessions whose start date lies in the window."""
    d = F.to_date(F.col("start_ts"))
    return sessions.where(d.between(F.lit(start), F.lit(end)))


# Brute-force statement of the same sessions in DuckDB SQL: one ordered
# window per user over the whole de-duplicated table. Used by the tests to
# check the bucketed computation above.
SESSIONIZED_HITS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM hits ORDER BY hit_id),
k AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, hit_id) AS prev_ts
  FROM h WHERE user_id IS NOT NULL
),
m AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR ts > prev_ts + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_new
  FROM k
),
g AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING) AS seg
  FROM m
),
s AS (
  SELECT *,
    first_value(hit_id) OVER w AS start_hit,
    first_value(ts) OVER w AS start_ts,
    first_value(source) OVER w AS s_source,
    first_value(medium) OVER w AS s_medium,
    first_value(channel) OVER w AS s_channel,
    first_value(page_referrer) OVER w AS s_referrer,
    row_number() OVER w AS hit_number,
    sum(CASE WHEN event_name = 'page_view' THEN 1 ELSE 0 END) OVER w AS view_number
  FROM g
  WINDOW w AS (PARTITION BY user_id, seg ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING)
)
SELECT hit_id, ts, date, user_id, event_name, page_title, page_url, page_referrer, source, medium,
       channel, country, region, engagement_sec, received_at,
       CAST(user_id AS VARCHAR) || '-' || CAST(start_hit AS VARCHAR) AS session_id,
       CAST(hit_number AS INTEGER) AS hit_number, CAST(view_number AS INTEGER) AS view_number,
       start_ts AS session_start_ts, s_source AS session_source, s_medium AS session_medium,
       s_channel AS session_channel, s_referrer AS session_referrer
FROM s
UNION ALL
SELECT hit_id, ts, date, user_id, event_name, page_title, page_url, page_referrer, source, medium,
       channel, country, region, engagement_sec, received_at,
       'none-' || CAST(hit_id AS VARCHAR), 1,
       CASE WHEN event_name = 'page_view' THEN 1 ELSE 0 END,
       ts, source, medium, channel, page_referrer
FROM h WHERE user_id IS NULL
"""

SESSION_IDS_SQL = f"""
SELECT hit_id, session_id, hit_number, session_source, session_medium, session_channel
FROM ({SESSIONIZED_HITS_SQL})
"""

SESSIONS_SQL = f"""
WITH s AS ({SESSIONIZED_HITS_SQL})
SELECT session_id, any_value(user_id) AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_hits, count(*) FILTER (WHERE event_name = 'page_view') AS n_views,
       max(page_title) FILTER (WHERE hit_number = 1) AS landing_title,
       max(page_url) FILTER (WHERE hit_number = 1) AS landing_url,
       any_value(session_source) AS source, any_value(session_medium) AS medium,
       any_value(session_channel) AS channel, any_value(session_referrer) AS referrer,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_sec
FROM s GROUP BY session_id
"""

SESSION_TABLE_SQL = f"SELECT * EXCLUDE (referrer) FROM ({SESSIONS_SQL})"

WINDOW_SESSIONS_SQL = (f"SELECT * FROM ({SESSIONS_SQL}) "
                       "WHERE CAST(start_ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'")

# Hits (titles normalised) of sessions that start in the default window.
WINDOW_SESSION_HITS_SQL = (
    f"SELECT * REPLACE (replace(page_title, ' - Acme', '') AS page_title) FROM ({SESSIONIZED_HITS_SQL}) "
    "WHERE CAST(session_start_ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"
)

# Sessionised hits dated in the default window, titles normalised.
DATED_SESSION_HITS_SQL = (
    f"SELECT * REPLACE (replace(page_title, ' - Acme', '') AS page_title) FROM ({SESSIONIZED_HITS_SQL}) "
    "WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"
)
