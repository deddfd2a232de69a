"""Page ids, loads, retries and thresholds of the star-schema load."""

import datetime as dt

from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.operators.catalog import page_catalog
from sitepulse.operators.traffic import geo_traffic, media_referrals
from sitepulse.plans.workbench import Workbench
from sitepulse.sources.tables import HITS_SCHEMA
from tests.conftest import  sf_dir

T0 = dt.datetime(2025, 1, 5, 10, 0)


def test_reports_of_stored_hits_do_not_shuffle_them(spark):
    bench = Workbench(spark, sf_dir("sf0.001")).share_catalogued()
    for report in (bench.session_report, bench.conversion_report):
        assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


def _hit(i, title, event="page_view", region="R", country="C", url="acme.example/p", user=1, **kw):
    ts = T0 + dt.timedelta(minutes=i)
    row = dict(hit_id=i, ts=ts, date=ts.date(), user_id=user, event_name=event, page_title=title,
               page_url=url, page_referrer="", source="s", medium="m", channel="c", country=country,
               region=region, engagement_sec=None, received_at=ts)
    row.update(kw)
    return tuple(row[f] for f in HITS_SCHEMA.fieldNames())


def test_thresholds_are_inclusive_minimums(spark):
    rows = [_hit(i, "Ninety nine - Acme", url="acme.example/99") for i in range(99)]
    rows += [_hit(1000 + i, "Hundred - Acme", url="acme.example/100") for i in range(100)]
    hits = spark.createDataFrame(rows, HITS_SCHEMA)
    assert [r.page_title for r in page_catalog(hits).collect()] == ["Hundred"]
    geo_rows = [_hit(i, "P", region="four") for i in range(4)] + [_hit(10 + i, "P", region="five") for i in range(5)]
    geo = geo_traffic(spark.createDataFrame(geo_rows, HITS_SCHEMA)).collect()
    assert [(r.region, r.region_page_views) for r in geo] == [("five", 5)]


def test_media_threshold_and_self_referrals(spark):
    ssr = spark.createDataFrame([
        ("P", dt.date(2025, 1, 5), "https://news.example/a", "news.example", "referral", "Referral", 2),
        ("Q", dt.date(2025, 1, 5), "https://news.example/a", "news.example", "referral", "Referral", 3),
        ("Q", dt.date(2025, 1, 6), "https://acme.example/x", "news.example", "referral", "Referral", 9),
        ("Q", dt.date(2025, 1, 7), "http://acme.example/x", "news.example", "referral", "Referral", 9),
    ], "page_title string, date date, page_referrer string, session_source string, session_medium string, "
       "session_channel string, sessions long")
    lookup = spark.createDataFrame([("news.example", "News Co", "News", None)],
                                   "source string, media string, media_type string, media_subtype string")
    got = sorted((r.page_title, str(r.date), r.sessions) for r in media_referrals(ssr, lookup).collect())
    assert got == [("Q", "2025-01-05", 3), ("Q", "2025-01-07", 9)]


def test_allocated_views_add_up(spark):
    from sitepulse import jobs
    rows = jobs.view_allocation(spark, sf_dir("sf0.01")).where(F.col("views").isNotNull()).collect()
    assert rows
    assert all(abs(r.allocated - r.views) <= 0.005 * r.n_channels + 1e-9 for r in rows)


def test_fact_written_twice_is_computed_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(jobs.loads, "fact_partition_write", lambda rows, wh: written.append(rows) or rows)
    jobs.fact_partition_write(spark, sf_dir("sf0.001"))
    assert len(written) == 2
    assert all("/keyed-fact-" in f for rows in written for f in rows.inputFiles())
