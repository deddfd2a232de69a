"""Sessions computed in (user, hour) buckets equal a plain per-user window."""

import datetime as dt

from sitepulse import jobs
from sitepulse.operators.behaviour import CONVERSION_FUNNEL_SQL, EXIT_PAGES_SQL, LANDING_PAGES_SQL
from sitepulse.operators.campaigns import CAMPAIGN_REPORT_SQL
from sitepulse.operators.sessions import (
    SESSION_IDS_SQL, SESSION_TABLE_SQL, session_table, sessionize, with_whole_sessions,
)
from sitepulse.sources.tables import HITS_SCHEMA, read_table
from tests.conftest import assert_same, duck, sf_dir


def test_sessionize_matches_per_user_window(spark):
    base = sf_dir("sf0.01")
    s = sessionize(read_table(spark, base, "hits"))
    cols = ["hit_id", "session_id", "hit_number", "session_source", "session_medium", "session_channel"]
    assert_same(s.select(*cols), duck(base), SESSION_IDS_SQL, cols)


def test_busy_users_in_buckets_match_per_user_window(spark):
    base = sf_dir("sf0.01")
    s = sessionize(read_table(spark, base, "hits"), busy_user_hits=40)  # some users are dealt over tasks, others not
    cols = ["hit_id", "session_id", "hit_number", "session_source", "session_medium", "session_channel"]
    assert_same(s.select(*cols), duck(base), SESSION_IDS_SQL, cols)


def test_session_table_matches_per_user_window(spark):
    base = sf_dir("odd")
    t = session_table(sessionize(read_table(spark, base, "hits")))
    cols = ["session_id", "user_id", "start_ts", "end_ts", "n_hits", "n_views", "landing_title",
            "landing_url", "source", "medium", "channel", "duration_sec"]
    assert_same(t, duck(base), SESSION_TABLE_SQL, cols)


def _hit(hit_id, user, ts, event="page_view", source="s"):
    return (hit_id, ts, ts.date(), user, event, "T - Acme", "acme.example/t", "", source, "m", "c",
            "C", "R", None, ts)


def test_gap_boundaries_across_buckets(spark):
    t0 = dt.datetime(2025, 1, 1, 23, 50)
    rows = [
        _hit(1, 7, t0),
        _hit(2, 7, t0 + dt.timedelta(minutes=30)),            # exactly 30 min: same session, next day
        _hit(3, 7, t0 + dt.timedelta(minutes=60, seconds=1)),  # 30 min 1 s later: new session
        _hit(3, 7, t0 + dt.timedelta(minutes=60, seconds=1)),  # re-delivered copy
        _hit(4, 7, t0 + dt.timedelta(hours=3)),
        _hit(5, None, t0),
        _hit(6, None, t0),
    ]
    # a long run of hits every 20 minutes across many hour buckets: one session
    rows += [_hit(100 + i, 8, t0 + dt.timedelta(minutes=20 * i), event="click" if i % 2 else "page_view")
             for i in range(30)]
    df = spark.createDataFrame(rows, HITS_SCHEMA)
    got = {r.hit_id: (r.session_id, r.hit_number, r.view_number)
           for r in sessionize(df).collect()}
    assert len(got) == 36
    assert got[1] == ("7-1", 1, 1) and got[2] == ("7-1", 2, 2)
    assert got[3] == ("7-3", 1, 1) and got[4] == ("7-4", 1, 1)
    assert got[5] == ("none-5", 1, 1) and got[6] == ("none-6", 1, 1)
    for i in range(30):
        assert got[100 + i] == ("8-100", i + 1, i // 2 + 1)
    table = {r.session_id: r for r in session_table(sessionize(df)).collect()}
    assert table["8-100"].n_hits == 30 and table["8-100"].n_views == 15
    assert table["8-100"].duration_sec == 29 * 20 * 60.0


def test_sessions_of_a_window_are_whole(spark):
    t0, minutes = dt.datetime(2025, 1, 10), lambda n: dt.timedelta(minutes=n)
    rows = [_hit(i, 1, t0 + minutes(-300 + 20 * i)) for i in range(100)]           # from the day before to the day after
    rows += [_hit(200 + i, 2, t0 + minutes(1000 + 25 * i)) for i in range(150)]    # goes on for two more days
    rows += [_hit(400, 3, t0 + minutes(1430)), _hit(401, 3, t0 + minutes(1470)), _hit(402, 4, t0 + minutes(1439)),
             _hit(403, 4, t0 + minutes(1441)), _hit(404, None, t0), _hit(405, 5, t0 + minutes(1441)), _hit(406, 6, t0 - minutes(1))]
    hits, day = spark.createDataFrame(rows, HITS_SCHEMA), t0.date()
    near = with_whole_sessions(hits, day, day)
    assert near.count() < len(rows)
    begun = lambda df: {tuple(r) for r in session_table(sessionize(df)).where(f"to_date(start_ts) = '{day}'").collect()}
    assert begun(near) == begun(hits) and {r[0] for r in begun(near)} == {"2-200", "3-400", "4-402", "none-404"}
    assert session_table(sessionize(with_whole_sessions(hits, None, None))).count() == session_table(sessionize(hits)).count()


def test_reports_of_a_few_days_match_the_whole_table(spark):
    window = ("2025-02-03", "2025-02-05")
    moved = lambda sql: sql.replace("2025-01-01", window[0]).replace("2025-03-31", window[1])
    con = duck(sf_dir("sf0.01"))
    for job, sql in ((jobs.landing_pages, LANDING_PAGES_SQL), (jobs.exit_pages, EXIT_PAGES_SQL),
                     (jobs.conversion_funnel, CONVERSION_FUNNEL_SQL), (jobs.campaign_report, CAMPAIGN_REPORT_SQL)):
        assert_same(job(spark, sf_dir("sf0.01"), *window), con, moved(sql))
