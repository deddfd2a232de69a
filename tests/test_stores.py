"""Tables that loads keep up to date, against the same tables worked out from all hits received so far."""

import datetime as dt

import pytest

from sitepulse import jobs
from sitepulse.operators.audience import EXACT_PERIOD_USERS_SQL
from sitepulse.operators.behaviour import NEW_RETURNING_USERS_SQL
from sitepulse.operators.domains import listed_domains
from sitepulse.operators.sessions import SESSIONS_SQL
from sitepulse.operators.traffic import ATTRIBUTION_CORRECT_SQL
from sitepulse.plans.stores import SessionStore, UserTable
from sitepulse.sources.tables import HITS_SCHEMA, Tables
from tests.conftest import assert_same, duck, rows_of_duck, rows_of_spark, sf_dir

SHOWN = ["session_id", "user_id", "start_ts", "end_ts", "n_hits", "n_views", "source", "medium", "channel"]
USER_TABLE_SQL = f"""
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM hits), c AS ({ATTRIBUTION_CORRECT_SQL})
SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
       max(c.channel) FILTER (WHERE first) AS first_channel, count(*) FILTER (WHERE event_name = 'page_view') AS views,
       count(*) FILTER (WHERE event_name IN ('form_submit', 'download', 'donation', 'event_registration')) AS conversions
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, hit_id) = 1 AS first FROM h) h JOIN c USING (hit_id)
WHERE user_id IS NOT NULL GROUP BY user_id
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_load_writes_the_sessions_it_touches(spark, scale):
    changes = rows_of_spark(jobs.session_store_load(spark, sf_dir(scale)), ["load_week", "change", *SHOWN])
    con, before, want = duck(sf_dir(scale)), {}, []
    con.execute("CREATE TABLE all_hits AS SELECT * FROM hits")
    for (week,) in con.sql("SELECT DISTINCT CAST(date_trunc('week', received_at) AS DATE) w FROM all_hits ORDER BY w").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW hits AS SELECT * FROM all_hits WHERE received_at < DATE '{week}' + INTERVAL 7 DAY")
        now = {r[0]: r for r in rows_of_duck(con, SESSIONS_SQL, SHOWN)}
        want += [(str(week), "removed", *r) for i, r in before.items() if i not in now]
        want += [(str(week), "changed" if i in before else "added", *r) for i, r in now.items()
                 if i not in before or before[i][4] != r[4]]
        before = now
    assert changes == sorted(want, key=repr)
    assert {"added", "changed"} <= {c[1] for c in changes}


def _hit(i, minute, user=1, **values):
    ts = dt.datetime(2025, 1, 6, 8) + dt.timedelta(minutes=minute)
    row = {"hit_id": i, "ts": ts, "date": ts.date(), "user_id": user, "event_name": "page_view", "channel": f"c{i}",
           "medium": "m", "received_at": ts, **values}
    return tuple(row.get(f) for f in HITS_SCHEMA.fieldNames())


def test_late_hits_join_sessions_and_move_their_start(spark):
    store, frame = SessionStore(spark), lambda *rows: spark.createDataFrame(rows, HITS_SCHEMA)
    loads = [frame(_hit(5, 0), _hit(6, 50), _hit(7, 500), _hit(8, 0, None), _hit(9, 0, 2)), frame(_hit(3, 25), _hit(4, 0)),
             frame(_hit(2, 470), _hit(1, 530), _hit(1, 530))]
    for i, hits in enumerate(loads):
        store.load(dt.date(2025, 1, 6) + dt.timedelta(days=7 * i), hits)
    got = sorted((r.load_week.day, r.change, r.session_id, r.n_hits) for r in store.changes().collect())
    assert got == [(6, "added", "1-5", 1), (6, "added", "1-6", 1), (6, "added", "1-7", 1), (6, "added", "2-9", 1),
                   (6, "added", "none-8", 1), (13, "added", "1-4", 4), (13, "removed", "1-5", 1), (13, "removed", "1-6", 1),
                   (20, "added", "1-2", 3), (20, "removed", "1-7", 1)]
    assert {(r.session_id, r.channel) for r in store.sessions().collect()} == {
        ("1-4", "c4"), ("1-2", "c2"), ("2-9", "c9"), ("none-8", "c8")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_table(spark, scale):
    con = duck(sf_dir(scale))
    users = jobs.user_table_load(spark, sf_dir(scale))
    assert_same(users, con, USER_TABLE_SQL)
    new = {r[0]: r[1] for r in rows_of_duck(con, NEW_RETURNING_USERS_SQL, ["date", "new_users"]) if r[1]}
    assert {str(r["first_date"]): r["count"] for r in users.groupBy("first_date").count().collect()} == new


def test_user_table_does_not_depend_on_how_loads_divide_the_hits(spark):
    hits, once = Tables(spark, sf_dir("sf0.001")).hits, UserTable(spark)
    assert once.users().collect() == []
    once.load(hits)
    thirds = UserTable(spark)
    for i in range(3):
        thirds.load(hits.where(f"pmod(hit_id, 3) = {i}"))
    assert rows_of_spark(once.users()) == rows_of_spark(thirds.users())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_users_are_close(spark, scale):
    keys = ["scope", "page_title", "period", "period_start"]
    got = {r[:4]: r[4] for r in rows_of_spark(jobs.period_users(spark, sf_dir(scale)), [*keys, "users_est"])}
    want = {r[:4]: r[4] for r in rows_of_duck(duck(sf_dir(scale)), EXACT_PERIOD_USERS_SQL, [*keys, "users"])}
    assert set(got) == set(want)
    assert all(abs(got[k] - n) <= (5 if n < 100 else 0.05 * n) for k, n in want.items())


def test_longest_listed_domain_wins(spark):
    hosts = spark.createDataFrame([(h,) for h in ("site.example", "news.site.example", "a.news.site.example", "mysite.example",
                                                  "example", ".b", "x..b", None)], "host string")
    domains = spark.createDataFrame([("site.example",), ("news.site.example",), ("b",), ("b",)], "domain string")
    assert {tuple(r) for r in listed_domains(hosts, domains).collect()} == {
        ("site.example", "site.example"), ("news.site.example", "news.site.example"),
        ("a.news.site.example", "news.site.example"), (".b", "b"), ("x..b", "b")}
