"""Markov attribution on a hand-solved case; forecast against a brute force; held-out propensity."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.operators import models
from tests.conftest import sf_dir


def test_removal_effects_hand_solved(spark):
    t = dt.datetime(2025, 1, 1)
    sessions = spark.createDataFrame([
        ("s1", 1, t, "A"),
        ("s2", 2, t, "B"),
        ("s3", 3, t, "A"), ("s4", 3, t + dt.timedelta(days=1), "B"),
    ], "session_id string, user_id long, start_ts timestamp_ntz, channel string")
    conv = spark.createDataFrame([("s1", True), ("s2", False), ("s3", False), ("s4", True)],
                                 "session_id string, converted boolean")
    rows = {c: (e, n) for c, e, n in models.removal_effects(models.channel_transitions(sessions, conv), 2)}
    # P(conversion) = 2/3; without A it is 1/6 (effect 3/4), without B 1/3 (effect 1/2)
    assert math.isclose(rows["A"][0], 0.75) and math.isclose(rows["B"][0], 0.5)
    assert math.isclose(rows["A"][1], 1.2) and math.isclose(rows["B"][1], 0.8)


def test_forecast_matches_brute_force(spark):
    base = sf_dir("sf0.01")
    views = {(r.page_title, r.date): r.views for r in jobs.page_metrics(spark, base).collect()}
    got = {(r.page_title, r.date): r.views_forecast for r in jobs.daily_views_forecast(spark, base).collect()}
    end = dt.date(2025, 3, 31)
    pages = {p for p, _ in views}
    assert len(got) == 7 * len(pages)
    for p in pages:
        for h in range(1, 8):
            d = end + dt.timedelta(days=h)
            want = sum(views.get((p, d - dt.timedelta(days=7 * k)), 0) for k in range(1, 5)) / 4
            assert math.isclose(got[(p, d)], want)


def test_propensity_on_held_out_sessions(spark):
    rows = jobs.conversion_propensity(spark, sf_dir("sf0.01")).collect()
    assert rows and all(0.0 < r.score < 1.0 for r in rows)
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    assert train and test
    rate = sum(r.converted for r in train) / len(train)

    def logloss(pairs):
        return -sum(math.log(p if y else 1 - p) for p, y in pairs) / len(pairs)

    model = logloss([(r.score, r.converted) for r in test])
    prior = logloss([(rate, r.converted) for r in test])
    # on sessions it never saw, the model is at least close to the base-rate predictor
    assert model <= prior * 1.05
    # calibration on the training sessions
    assert abs(sum(r.score for r in train) / len(train) - rate) < 0.05


def test_transitions_equal_plain_per_user_ordering(spark):
    from pyspark.sql import Window

    from sitepulse.plans.workbench import Workbench
    b = Workbench(spark, sf_dir("sf0.01"))
    conv = models.converted_sessions(b.hits_of_window_sessions)
    sessions = jobs._window_sessions_with_channel(b)
    got = {(r.src, r.dst): r.n for r in models.channel_transitions(sessions, conv).collect()}
    s = (sessions.where(F.col("user_id").isNotNull()).join(conv, "session_id", "left")
         .withColumn("state", F.coalesce("channel", F.lit(models.NO_CHANNEL))))
    w = Window.partitionBy("user_id").orderBy("start_ts", "session_id")
    after = F.when(F.col("converted"), F.lit(models.START)).otherwise(F.col("state"))
    plain = (s.withColumn("src", F.coalesce(F.lag(after).over(w), F.lit(models.START)))
             .groupBy("src", F.col("state").alias("dst")).count().collect())
    for r in plain:
        assert got[(r.src, r.dst)] == r["count"]
