"""Approximate reports stay within their stated error of the exact answers."""

from sitepulse import jobs
from sitepulse.operators.sessions import DATED_SESSION_HITS_SQL
from tests.conftest import duck, sf_dir

WINDOW = "date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"


def test_daily_users_within_five_percent(spark):
    base = sf_dir("sf0.01")
    est = {r.date: r.users_est for r in jobs.approx_daily_users(spark, base).collect()}
    exact = dict(duck(base).sql(
        f"SELECT date, count(DISTINCT user_id) FROM hits WHERE {WINDOW} GROUP BY date").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_page_sessions_within_five_percent(spark):
    base = sf_dir("odd")
    est = {(r.page_title, r.date): r.sessions_est for r in jobs.approx_page_sessions(spark, base).collect()}
    exact = {r[:2]: r[2] for r in duck(base).sql(
        f"SELECT page_title, date, count(DISTINCT session_id) FROM ({DATED_SESSION_HITS_SQL}) GROUP BY ALL").fetchall()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - n) <= (0.05 * n if n >= 100 else 5) for k, n in exact.items())


def test_sketches_of_page_sessions_grow_with_what_they_hold(spark):
    plan = jobs.approx_page_sessions(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_engagement_quantile_ranks(spark):
    base = sf_dir("odd")
    got = {r.page_title: r for r in jobs.approx_engagement_quantiles(spark, base).collect()}
    con = duck(base)
    rows = con.sql(f"""
        SELECT replace(page_title, ' - Acme', '') AS t, list(CAST(engagement_sec AS DOUBLE)) AS v
        FROM (SELECT DISTINCT ON (hit_id) * FROM hits WHERE {WINDOW})
        WHERE event_name = 'page_view' AND engagement_sec IS NOT NULL AND page_title IS NOT NULL
        GROUP BY 1""").fetchall()
    assert set(got) == {t for t, _ in rows}
    for title, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[title]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some rank of v among equal values lies within 0.01 n of q n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_pages_cover_one_percent_titles(spark):
    base = sf_dir("sf0.01")
    got = {(r.year_month, r.page_title): r.views_est for r in jobs.approx_top_pages(spark, base).collect()}
    con = duck(base)
    exact = con.sql(f"""
        SELECT strftime(date, '%Y%m') ym, replace(page_title, ' - Acme', '') t, count(*) v,
               sum(count(*)) OVER (PARTITION BY strftime(date, '%Y%m')) total
        FROM (SELECT DISTINCT ON (hit_id) * FROM hits WHERE {WINDOW}) WHERE event_name = 'page_view'
        GROUP BY 1, 2""").fetchall()
    for ym, t, v, total in exact:
        if v >= 0.01 * total:
            assert (ym, t) in got
        if v < 0.005 * total:
            assert (ym, t) not in got
        if (ym, t) in got:
            assert abs(got[(ym, t)] - v) <= 0.005 * total
