"""Models over sessions: channel attribution, conversion propensity, view forecasts.

All counting is done by Spark aggregations; only aggregates whose size is
bounded by the number of channels (the channel transition matrix) are read
on the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.operators.hits import is_any_event

START, CONVERSION, NULL_END = "(start)", "(conversion)", "(null)"
NO_CHANNEL = "(no channel)"


def converted_sessions(session_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per session with its goal hits: ``conversions``, and ``converted`` if there are any."""
    return session_hits.groupBy("session_id").agg(F.count_if(is_any_event(cfg.goals)).alias("conversions")).withColumn(
        "converted", F.col("conversions") > 0)


# ------------------------------------------------------ Markov attribution
def channel_transitions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Counts of moves between states of users' journeys.

    A journey is a run of a user's sessions in start order, labelled by
    corrected channel. It goes from ``(start)`` to the first session that
    converts, and ends in ``(conversion)``; the next session starts a new
    journey. What follows the last conversion ends in ``(null)``. Sessions are
    ordered inside (user, start day) groups; the state a day begins from is
    the last one of the user's previous active day, taken from a per-day
    summary, so no task holds all of a very active user's sessions.
    """
    s = (sessions.where(F.col("user_id").isNotNull())
         .join(conversions, "session_id", "left")
         .select("user_id", "session_id", "start_ts", F.to_date("start_ts").alias("_day"),
                 F.coalesce(F.col("channel"), F.lit(NO_CHANNEL)).alias("state"),
                 F.coalesce(F.col("converted"), F.lit(False)).alias("converted")))
    order_key = F.struct("start_ts", "session_id")
    s = s.withColumn("after", F.when(F.col("converted"), F.lit(START)).otherwise(F.col("state")))
    per_day = (s.groupBy("user_id", "_day").agg(F.max_by("after", order_key).alias("_last"))
               .withColumn("_prev_day_last", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day")))
               .select("user_id", "_day", "_prev_day_last"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("start_ts", "session_id")
    steps = (s.join(per_day, ["user_id", "_day"])
             .withColumn("src", F.coalesce(F.lag("after").over(in_day), F.col("_prev_day_last"), F.lit(START)))
             .select("src", F.col("state").alias("dst")))
    won = s.where("converted").select(F.col("state").alias("src"), F.lit(CONVERSION).alias("dst"))
    lost = (s.groupBy("user_id").agg(F.max_by("after", order_key).alias("src")).where(F.col("src") != START)
            .select("src", F.lit(NULL_END).alias("dst")))
    return steps.unionByName(won).unionByName(lost).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _conversion_probability(states: list[str], counts: dict[tuple[str, str], int], removed: str | None) -> float:
    transient = [s for s in states if s not in (CONVERSION, NULL_END) and s != removed]
    idx = {s: i for i, s in enumerate(transient)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros(len(transient))
    for s in transient:
        total = sum(n for (a, _), n in counts.items() if a == s)
        if total == 0:
            continue
        for (a, b), n in counts.items():
            if a != s:
                continue
            if b == CONVERSION:
                r[idx[s]] += n / total
            elif b in idx:
                q[idx[s], idx[b]] += n / total
            # moves to the removed channel or to (null) end the journey without conversion
    absorb = np.linalg.solve(np.eye(len(transient)) - q, r)
    return float(absorb[idx[START]]) if START in idx else 0.0


def removal_effects(transitions: DataFrame, total_conversions: int) -> list[tuple[str | None, float, float]]:
    """Per channel: removal effect and conversions attributed in proportion to it."""
    counts = {(r["src"], r["dst"]): r["n"] for r in transitions.collect()}
    states = sorted({a for a, _ in counts} | {b for _, b in counts})
    channels = [s for s in states if s not in (START, CONVERSION, NULL_END)]
    base = _conversion_probability(states, counts, None)
    effects = {}
    for c in channels:
        p = _conversion_probability(states, counts, c)
        effects[c] = 0.0 if base == 0 else max(0.0, 1.0 - p / base)
    norm = sum(effects.values())
    return [(None if c == NO_CHANNEL else c, e, total_conversions * e / norm if norm else 0.0)
            for c, e in effects.items()]


# ------------------------------------------------------------- propensity
PROPENSITY_FEATURES = ("channel", "landing_title", "start_hour", "weekday", "returning")


def session_features(sessions: DataFrame, conversions: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Facts known when a session starts, plus whether it converted.

    A user is returning if ``all_sessions``, the whole history, has an earlier session.
    """
    first = (all_sessions.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("start_ts").alias("_first")))
    return (sessions.join(conversions, "session_id", "left").join(first, "user_id", "left")
            .select("session_id", "start_ts",
                    F.coalesce(F.col("channel"), F.lit(NO_CHANNEL)).alias("channel"),
                    F.coalesce(F.col("landing_title"), F.lit("(none)")).alias("landing_title"),
                    F.hour("start_ts").cast("string").alias("start_hour"),
                    F.dayofweek("start_ts").cast("string").alias("weekday"),
                    F.when(F.col("user_id").isNull(), "unknown")
                    .when(F.col("start_ts") > F.col("_first"), "returning").otherwise("new").alias("returning"),
                    F.coalesce(F.col("converted"), F.lit(False)).alias("converted")))


def propensity_scores(features: DataFrame, train_until: dt.date, shrink: float = 100.0) -> DataFrame:
    """Score of converting, learnt from sessions starting before ``train_until``.

    For each feature value the training sessions give a conversion rate that
    is shrunk towards the overall rate by ``shrink`` pseudo-sessions (values
    seen rarely say little); the score adds each value's log-odds shift to the
    overall log-odds. Per-value tables are small (one row per value) and are
    joined back to the sessions; unseen values shift nothing.
    """
    train = features.where(F.to_date("start_ts") < F.lit(train_until))
    totals = train.agg(F.count_if("converted").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    p0 = (totals["pos"] + 1.0) / (totals["n"] + 2.0)
    base = float(np.log(p0 / (1.0 - p0)))
    logit = F.lit(base)
    out = features
    for f in PROPENSITY_FEATURES:
        rate = ((F.count_if("converted") + F.lit(shrink * p0)) / (F.count(F.lit(1)) + F.lit(shrink)))
        shift = train.groupBy(f).agg(rate.alias("_r")).select(
            f, (F.log(F.col("_r") / (F.lit(1.0) - F.col("_r"))) - F.lit(base)).alias(f"_shift_{f}"))
        out = out.join(shift, f, "left")
        logit = logit + F.coalesce(F.col(f"_shift_{f}"), F.lit(0.0))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    split = F.when(F.to_date("start_ts") < F.lit(train_until), "train").otherwise("test")
    return out.select("session_id", "start_ts", "channel", "landing_title", score.alias("score"),
                      "converted", split.alias("split"))


# ---------------------------------------------------------------- forecast
#: Weeks of views that a forecast averages.
FORECAST_WEEKS = 4


def views_forecast(pages: DataFrame, daily_views: DataFrame, last_day: dt.date, horizon: int = 7,
                   weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Next ``horizon`` days of views per page: mean of the same weekday over the last ``weeks`` weeks.

    Days without views count as zero. Each page is expanded to its forecast
    days and joined to its past views on (page, day), so no step pairs every
    page with every day.
    """
    targets = pages.distinct().select("page_title", F.explode(F.sequence(
        F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon)))).alias("date"))
    lags = targets.select("page_title", "date", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"))
    lags = lags.withColumn("past", F.date_sub("date", F.col("k") * 7))
    past = daily_views.select("page_title", F.col("date").alias("past"), F.col("views").alias("_v"))
    joined = lags.join(past, ["page_title", "past"], "left")
    return joined.groupBy("page_title", "date").agg(
        (F.sum(F.coalesce(F.col("_v"), F.lit(0))) / F.lit(weeks)).cast("double").alias("views_forecast"))
