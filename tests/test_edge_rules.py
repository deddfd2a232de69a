"""Hand-made rows for rules that ordinary data rarely touches. All titles, pages and hits are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.functions import html as H
from sitepulse.functions.text import normalize_title
from sitepulse.operators import models
from sitepulse.operators.behaviour import conversion_funnel
from sitepulse.operators.graph import page_rank
from sitepulse.operators.history import fact_freshness, page_dimension_history
from sitepulse.operators.sessions import sessionize, with_open_sessions
from sitepulse.session import fresh_dir
from sitepulse.sources.tables import (
    DIM_PAGE_SCHEMA, FIELD_LIST_SCHEMA, HITS_SCHEMA, LOAD_MARKS_SCHEMA, PAGE_HTML_SCHEMA, PAGE_SCRAPES_SCHEMA,
    REFERRAL_SITES_SCHEMA, STORED_FACTS_SCHEMA,
)

T0 = dt.datetime(2023, 5, 4, 10, 0)


def hit(i, minutes=0, **values):
    ts = T0 + dt.timedelta(minutes=minutes)
    row = dict(hit_id=i, ts=ts, date=ts.date(), user_id=1, event_name="page_view", page_title="A - Acme",
               page_url="acme.example/a", page_referrer="", source="s", medium="m", channel="c", country="C",
               region="R", engagement_sec=None, received_at=ts)
    return tuple((row | values)[f] for f in HITS_SCHEMA.fieldNames())


def test_title_without_suffix_holds_none(spark):
    titles = ["X - A - Acmecme", "A - Acme - Acme", " - Acme", "Acme", None, " -  -  - Acme Acme Acme"]
    df = spark.createDataFrame([(t,) for t in titles], "t string").select(normalize_title("t", " - Acme").alias("n"))
    assert [r.n for r in df.collect()] == ["X", "A", "", "Acme", None, " -  -  Acme Acme"]


def test_comments_and_scripts_do_not_hide_each_other(spark):
    page = ('<head><script>var a = "<!--";</script><title>Fish &#0000000000038; chips &#x110000;</title></head>'
            '<script>schema.org 1</script><!-- <script>schema.org no</script> -->'
            '<script>{"u": "schema.org"} <!-- kept --></script>')
    row = spark.createDataFrame([(page,)], "h string").select(
        H.head_title("h").alias("title"), H.jsonld_block("h").alias("block"), H.jsonld_block_count("h").alias("n")).head()
    assert tuple(row) == ("Fish & chips �", '{"u": "schema.org"} <!-- kept -->', 2)


def test_goal_in_the_second_of_the_first_view_converts(spark):
    hits = spark.createDataFrame([hit(2, engagement_sec=None), hit(1, event_name="donation"),
                                  hit(3, event_name="user_engagement")], HITS_SCHEMA)
    rows = conversion_funnel(hits.withColumn("session_id", F.lit("1-1")).withColumn("session_start_ts", F.col("ts")))
    assert [tuple(r)[1:] for r in rows.collect()] == [(1, 1, 1, 1)]


def test_unfinished_scores_are_an_error(spark):
    edges = spark.createDataFrame([("A", "B", 3), ("B", "A", 1), ("B", "C", 1)], "src string, dst string, w long")
    with pytest.raises(RuntimeError):
        page_rank(edges, max_iter=2)


def test_sessions_after_a_conversion_earn_nothing(spark):
    days = [T0 + dt.timedelta(days=d) for d in range(4)]
    sessions = spark.createDataFrame([("s1", 1, days[0], "A"), ("s2", 1, days[1], "B"), ("s3", 2, days[0], "A"),
                                      ("s4", 2, days[0] + dt.timedelta(hours=1), "B"), ("s5", 2, days[3], "A")],
                                     "session_id string, user_id long, start_ts timestamp_ntz, channel string")
    conv = spark.createDataFrame([("s1", 2, True), ("s3", 1, True), ("s5", 1, True)],
                                 "session_id string, conversions long, converted boolean")
    moves = {(r.src, r.dst): r.n for r in models.channel_transitions(sessions, conv).collect()}
    start, won, lost = models.START, models.CONVERSION, models.NULL_END
    assert moves == {(start, "A"): 2, ("A", won): 3, (start, "B"): 2, ("B", "A"): 1, ("B", lost): 1}


def site_folder(spark, hits, **given):
    """A folder of input tables holding the given hits, and other rows if given."""
    base = fresh_dir(spark, "site")
    tables = {"hits": spark.createDataFrame(hits, HITS_SCHEMA)}
    for name, schema in (("page_html", PAGE_HTML_SCHEMA), ("referral_sites", REFERRAL_SITES_SCHEMA),
                         ("warehouse_pages", DIM_PAGE_SCHEMA), ("load_marks", LOAD_MARKS_SCHEMA),
                         ("field_list", FIELD_LIST_SCHEMA), ("stored_facts", STORED_FACTS_SCHEMA)):
        tables[name] = spark.createDataFrame(given.get(name, []), schema)
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}.parquet")
    return base


def test_facts_cover_the_whole_table_by_default(spark):
    base = site_folder(spark, [hit(i, i % 7) for i in range(120)] + [hit(5, 5)])
    assert [r.page_title for r in jobs.page_dimension_upsert(spark, base).collect()] == ["A"]
    facts = {(r.fact, r.k1, r.k2): r.value for r in jobs.star_facts(spark, base).collect()}
    assert facts[("traffic_geography", "R", "C")] == 120
    assert {r.table_name: r.rows for r in jobs.bundle_export(spark, base).collect()}["traffic_geography"] == 1
    assert jobs.page_dimension_upsert(spark, base, start="2023-05-05").collect() == []


def test_exports_have_a_header_and_title_order(spark):
    hits = [hit(i, page_title=f"{t} - Acme", page_url=f"acme.example/{t}") for n, t in enumerate("CAB")
            for i in range(n * 200, n * 200 + 110)]
    out = fresh_dir(spark, "bundle")
    jobs.bundle_export(spark, site_folder(spark, hits), out_dir=out)
    files = spark.read.text(f"{out}/export/traffic_geography", wholetext=True).collect()
    lines = [line.split(",") for f in files for line in f.value.splitlines()]
    assert lines[0] == ["page_id", "date", "region", "country", "region_page_views"]
    ids = [line[0] for line in lines if line != lines[0]]
    assert ids == ["1", "2", "3"]  # new pages are numbered by title


def test_page_history_and_freshness(spark):
    pages = spark.createDataFrame([(1, "A", "http://a", "", 5, T0), (2, "B", "http://b", "", 5, T0)], DIM_PAGE_SCHEMA)
    week = [T0 + dt.timedelta(days=7 * k) for k in range(-1, 5)]
    scrapes = spark.createDataFrame([
        ("http://a", week[0], "http://old", "Old", None), ("http://a", week[2], "http://a", None, None),
        ("http://a", week[3], "http://a2", None, '"Report"'), ("http://a", week[3], "http://a2", None, '"Report"'),
        ("http://a", week[4], None, None, None), ("http://a", week[5], "http://a", "A - Acme", None),
        ("http://b", week[2], "http://b", "B", "x")], PAGE_SCRAPES_SCHEMA)
    rows = sorted(tuple(r) for r in page_dimension_history(pages, scrapes).collect())
    assert rows == [(1, 1, "A", "http://a", "", T0, week[3]), (1, 2, "A", "http://a2", "Report", week[3], week[5]),
                    (1, 3, "A", "http://a", "", week[5], None)]
    day = T0.date()
    marks = spark.createDataFrame([(1, "f", T0, day, day, None), (2, "f", T0, day, day + dt.timedelta(days=1), 1),
                                   (3, "f", T0, day, day - dt.timedelta(days=1), 1)], LOAD_MARKS_SCHEMA)
    hits = spark.createDataFrame([hit(1), hit(2, received_at=week[2]), hit(2, received_at=week[2])], HITS_SCHEMA)
    assert sorted(tuple(r) for r in fact_freshness(marks, hits).collect()) == [
        ("f", day, 2, T0, 1), ("f", day + dt.timedelta(days=1), 2, T0, 0)]


def test_only_dates_with_late_hits_are_reloaded(spark):
    day, stale, after = T0.date(), T0.date() + dt.timedelta(days=1), T0 + dt.timedelta(days=3)
    hits = [hit(i) for i in range(110)] + [hit(200 + i, 1440) for i in range(6)] + [hit(300, 1441, received_at=after)]
    old = [("traffic_geography", 9, d, "R", "C", None, None, 1, after) for d in (day, day, stale, stale)]
    base = site_folder(spark, hits, stored_facts=old, load_marks=[
        (1, "traffic_geography", T0 + dt.timedelta(days=2), day, stale, 4)])
    rows = sorted((r.date, r.page_id, r.value, r.reloaded) for r in jobs.late_fact_reload(spark, base).collect())
    assert rows == [(day, 9, 1, False), (day, 9, 1, False), (stale, 1, 7, True)]


def test_restart_leaves_one_copy_of_the_window(spark):
    day = dt.date(2025, 3, 20)
    hits = [hit(i, ts=dt.datetime(2025, 3, 20, 9), date=day) for i in range(110)]
    marks = [(1, "traffic_all", dt.datetime(2025, 3, 19), day, day, 1),
             (2, "traffic_geography", dt.datetime(2025, 3, 30), dt.date(2025, 3, 1), day, 1)]
    stopped = [("traffic_geography", 9, day, "R", "C", None, None, 1, dt.datetime(2025, 3, 30))] * 2 + [
        ("traffic_social", 9, dt.date(2025, 3, 25), "x", None, None, None, 1, dt.datetime(2025, 3, 30))]
    rows = jobs.load_restart(spark, site_folder(spark, hits, load_marks=marks, stored_facts=stopped)).collect()
    assert {r.table_name: r.rows_in_window for r in rows} == {
        "traffic_geography": 1, "traffic_social": 0, "referrals_media": 0, "traffic_all": 1}


def test_window_with_open_sessions_equals_the_whole_table(spark):
    rows = [hit(i, 25 * i) for i in range(250)]  # one session of more than four days
    rows += [hit(1000 + i, 1440 * i + 830, user_id=2) for i in range(4)]  # 23:50 each day, sessions of their own
    rows += [hit(1100 + i, 1440 * i + 845, user_id=2) for i in range(4)]  # 00:05 of the next day joins them
    rows += [hit(2000 + i, 1440 * i + 850, user_id=None) for i in range(4)]
    hits, day = spark.createDataFrame(rows + rows[:9], HITS_SCHEMA), dt.date(2023, 5, 7)
    near = with_open_sessions(hits, day, day)
    assert near.where("user_id = 2").agg(F.min("date")).head()[0] == dt.date(2023, 5, 6)
    pick = lambda df: sorted(map(repr, df.where(F.col("date") == day).collect()))
    assert pick(sessionize(near)) == pick(sessionize(hits))
