"""Tables that loads keep up to date: users, and sessions.

Each load reads the hits that arrived since the one before and what is stored,
never earlier hits. A hit may arrive long after it happened, so a load can move
a user's first visit, lengthen a session, or join two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.attribution import correct_attribution
from sitepulse.functions.text import week_start
from sitepulse.operators.hits import dedup_hits, is_any_event, is_event
from sitepulse.session import fresh_dir


def weekly_arrivals(hits: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """The hits received in each week, oldest first; a week starts on Monday."""
    weeks = hits.select(week_start("received_at").alias("week")).distinct().orderBy("week").collect()  # one row per week
    for (monday,) in weeks:
        at = lambda day: F.lit(dt.datetime.combine(day, dt.time()).isoformat()).cast("timestamp_ntz")
        received = (F.col("received_at") >= at(monday)) & (F.col("received_at") < at(monday + dt.timedelta(days=7)))
        yield monday, hits.where(received)


# --------------------------------------------------------------------- users
def user_days(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """What some hits say about each user on each day, in the form in which users are stored."""
    known = correct_attribution(dedup_hits(hits.where(F.col("user_id").isNotNull())), cfg)
    return known.groupBy("user_id", "date").agg(
        F.min(F.struct("ts", "hit_id", "channel")).alias("first"), F.count_if(is_event(cfg.page_view_event)).alias("views"),
        F.count_if(is_any_event(cfg.goals)).alias("conversions")).withColumn("days", F.array("date")).drop("date")


class UserTable:
    """One stored row per user. Every load writes a new version of the table, so a failed one changes nothing."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark, self.root, self.version = spark, root or fresh_dir(spark, "users"), 0

    def load(self, hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> None:
        """Bring the table up to date with hits that it has not seen yet."""
        rows = user_days(hits, cfg)
        if self.version:
            rows = rows.unionByName(self.spark.read.parquet(f"{self.root}/version={self.version}"))
        one = rows.groupBy("user_id").agg(
            F.min("first").alias("first"), F.sum("views").alias("views"), F.sum("conversions").alias("conversions"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"))
        one.write.mode("errorifexists").parquet(f"{self.root}/version={self.version + 1}")
        self.version += 1

    def users(self) -> DataFrame:
        """The table as a report: first and last date, days with hits, first channel, views and conversions."""
        if not self.version:
            return self.spark.createDataFrame([], "user_id long, first_date date, last_date date, active_days long, "
                                                  "first_channel string, views long, conversions long")
        return self.spark.read.parquet(f"{self.root}/version={self.version}").select(
            "user_id", F.array_min("days").alias("first_date"), F.array_max("days").alias("last_date"),
            F.size("days").cast("long").alias("active_days"), F.col("first.channel").alias("first_channel"),
            "views", "conversions")


# ------------------------------------------------------------------ sessions
_OF_FIRST_HIT = ("landing_title", "landing_url", "source", "medium", "channel", "referrer")
_CHANGE_SCHEMA = ("load_week date, change string, session_id string, user_id long, start_ts timestamp_ntz, "
                  "end_ts timestamp_ntz, n_hits long, n_views long, "
                  + ", ".join(f"{c} string" for c in _OF_FIRST_HIT))


def _first_hit(hit_id: Column) -> Column:
    """When a session began, its first hit, and what it has from that hit."""
    return F.struct("start_ts", hit_id.cast("long").alias("hit_id"), *_OF_FIRST_HIT)


def session_parts(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The runs of each user's hits within an hour that no session gap divides: ``first``, ``end_ts``, counts.

    Whole sessions follow by uniting neighbouring parts. One user's hits are so
    dealt over as many tasks as they have active hours; hits without a user are
    never gathered.
    """
    gap = F.expr(f"INTERVAL {int(cfg.session_gap_minutes)} MINUTES")
    nobody = F.when(F.col("user_id").isNull(), F.col("hit_id"))
    spread = hits.withColumn("nobody", nobody).withColumn("hour", F.date_trunc("hour", "ts")).repartition(
        "user_id", "nobody", "hour").dropDuplicates(["user_id", "nobody", "hour", "hit_id"])
    in_order = Window.partitionBy("user_id", "nobody", "hour").orderBy("ts", "hit_id")
    later = F.coalesce(F.col("ts") > F.lag("ts").over(in_order) + gap, F.lit(False))
    return spread.withColumn("later", later.cast("int")).withColumn("run", F.sum("later").over(in_order)).select(
        "*", F.col("ts").alias("start_ts"), F.col("page_title").alias("landing_title"), F.col("page_url").alias("landing_url"),
        F.col("page_referrer").alias("referrer")).groupBy("user_id", "nobody", "hour", "run").agg(
        F.min(_first_hit(F.col("hit_id"))).alias("first"), F.max("ts").alias("end_ts"), F.count("*").alias("n_hits"),
        F.count_if(is_event(cfg.page_view_event)).alias("n_views")).drop("hour", "run")


class SessionStore:
    """The session table, stored as the changes that each load made to it.

    A load writes a row for every session that it adds, changes or removes and
    leaves all others alone; the latest row of a session is its state. Every load
    has a folder of its own, and few sessions are much older than the load that
    wrote them, so a load that looks for neighbours of its hits skips most of the rest.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG):
        self.spark, self.root, self.cfg, self.loads = spark, root or fresh_dir(spark, "sessions"), cfg, []
        self.gap = F.expr(f"INTERVAL {int(cfg.session_gap_minutes)} MINUTES")

    def changes(self) -> DataFrame:
        """All changes so far: ``load_week``, ``change`` and the session's columns after it (before it, if removed)."""
        if not self.loads:
            return self.spark.createDataFrame([], _CHANGE_SCHEMA)
        return self.spark.read.schema(_CHANGE_SCHEMA).parquet(*self.loads)

    def sessions(self, changes: DataFrame | None = None) -> DataFrame:
        """The sessions as they are after the last load, or as some of the changes leave them."""
        changes = self.changes() if changes is None else changes
        last = changes.groupBy("session_id").agg(F.max_by(F.struct(*changes.columns), "load_week").alias("s"))
        return last.select("s.*").where("change != 'removed'").drop("change", "load_week")

    def _neighbours(self, hits: DataFrame, parts: DataFrame) -> DataFrame:
        """Stored sessions that hits of the load fall into, or follow or precede within the session gap."""
        low, high = hits.where("user_id is not null").agg(F.min("ts") - self.gap, F.max("ts") + self.gap).head()
        if low is None:
            return self.sessions(self.changes().limit(0))
        # A later row of a session ends no earlier, so the latest row of each session found here is among those read.
        around = self.changes().where((F.col("end_ts") >= F.lit(low)) & (F.col("start_ts") <= F.lit(high)))
        s, f = self.sessions(around).alias("s"), parts.select("user_id", "first.start_ts", "end_ts").alias("f")
        near = ((F.col("s.user_id") == F.col("f.user_id")) & (F.col("s.start_ts") <= F.col("f.end_ts") + self.gap)
                & (F.col("s.end_ts") >= F.col("f.start_ts") - self.gap))
        return s.join(f, near, "left_semi")

    def load(self, week: dt.date, hits: DataFrame) -> None:
        """Add hits that the table has not seen yet. Weeks must come in order, each once.

        Parts of sessions and their stored neighbours are united where they lie
        within the session gap. A user has at most a few dozen of them a day, so
        this is little work for one task even where a user has very many hits.
        """
        parts = session_parts(hits, self.cfg).withColumn("stored", F.lit(None).cast("string"))
        if self.loads:
            first = _first_hit(F.regexp_extract("session_id", r"-(-?\d+)$", 1))
            parts = parts.unionByName(self._neighbours(hits, parts).select(
                "user_id", F.lit(None).cast("long").alias("nobody"), first.alias("first"), "end_ts", "n_hits", "n_views",
                F.col("session_id").alias("stored")))
        in_order = Window.partitionBy("user_id", "nobody").orderBy("first", "stored")
        until = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.when(until.isNull() | (F.col("first.start_ts") > until + self.gap), F.col("first"))
        united = parts.withColumn("begins", begins).withColumn("begins", F.last("begins", ignorenulls=True).over(in_order))

        session = lambda change, sid, first: F.struct(*[c.alias(n) for n, c in {
            "load_week": F.lit(week), "change": change, "session_id": sid, "user_id": F.col("user_id"),
            "start_ts": first["start_ts"], "end_ts": F.col("end_ts"), "n_hits": F.col("n_hits"), "n_views": F.col("n_views"),
            **{n: first[n] for n in _OF_FIRST_HIT}}.items()])
        was_first = F.col("stored").isNotNull() & (F.col("first.hit_id") == F.col("begins.hit_id"))
        removed = F.when(F.col("stored").isNotNull() & ~was_first, session(F.lit("removed"), F.col("stored"), F.col("first")))
        after = united.withColumn("removed", removed).groupBy("user_id", "nobody", "begins").agg(
            F.collect_list("removed").alias("removed"), F.max(was_first).alias("known"), F.max("end_ts").alias("end_ts"),
            F.sum("n_hits").alias("n_hits"), F.sum("n_views").alias("n_views"))
        new_id = F.concat_ws("-", F.coalesce(F.col("user_id").cast("string"), F.lit("none")), F.col("begins.hit_id"))
        now = session(F.when(F.col("known"), "changed").otherwise("added"), new_id, F.col("begins"))
        path = f"{self.root}/load-{week.isoformat()}"
        after.select(F.explode(F.concat(F.array(now), "removed")).alias("row")).select("row.*").write.mode(
            "errorifexists").parquet(path)
        self.loads.append(path)
