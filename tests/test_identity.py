"""Pages that were renamed or moved, against a plain union-find over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.operators.components import components
from sitepulse.operators.identity import kept_page_ids, merge_page_facts, page_identity
from sitepulse.sources.tables import HITS_SCHEMA, PAGE_SCRAPES_SCHEMA, STORED_FACTS_SCHEMA, Tables
from tests.conftest import sf_dir


class Sets(dict):
    def find(self, x):
        self.setdefault(x, x)
        while self[x] != x:
            x = self[x]
        return x

    def link(self, a, b):
        if a is not None and b is not None:
            self[self.find(a)] = self.find(b)


def plain_identity(hits, scrapes):
    def url(text):
        return None if text is None else ("url", text.split("?")[0])

    def title(text):
        while text and " - Acme" in text:
            text = text.replace(" - Acme", "")
        return None if text in (None, "", "(not set)", "Page not found") else ("title", text)

    sets, urls, views = Sets(), set(), defaultdict(set)
    for h in hits:
        u = url(h.page_url and "http://" + h.page_url) if h.page_url is not None else None
        urls.add(u)
        sets.link(u, title(h.page_title))
        if h.event_name == "page_view" and u:
            views[u].add(h.hit_id)
    for s in scrapes:
        urls |= {url(s.url), url(s.final_url)}
        sets.link(url(s.url), url(s.final_url))
        sets.link(url(s.final_url), title(s.page_title))
    pages = defaultdict(set)
    for node in urls - {None} | set(sets):
        pages[sets.find(node)].add(node)
    out = []
    for nodes in pages.values():
        mine = sorted((n[1] for n in nodes if n[0] == "url"), key=str.encode)
        n_views = len(set().union(*[views[("url", u)] for u in mine]))
        out += [(u, mine[0], len(mine), len(nodes) - len(mine), n_views) for u in mine]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_match_union_find(spark, scale):
    t = Tables(spark, sf_dir(scale))
    got = sorted(map(tuple, jobs.page_identity(spark, sf_dir(scale)).collect()))
    assert got == plain_identity(t.hits.collect(), t.page_scrapes.collect())
    assert any(r[2] > 1 for r in got)


def _hit(i, url, title, event="page_view"):
    row = {"hit_id": i, "page_url": url, "page_title": title, "event_name": event}
    return tuple(row.get(f) for f in HITS_SCHEMA.fieldNames())


def test_a_chain_of_renames_is_one_page(spark):
    hits = [_hit(i, f"acme.example/{i}?x={i}", f"T{i} - Acme") for i in range(12)]
    hits += [_hit(20 + i, f"acme.example/{i}", f"T{i + 1}") for i in range(11)] + [_hit(0, "acme.example/0?x=0", "T0 - Acme")]
    hits += [_hit(50, "acme.example/other", "(not set)"), _hit(51, "acme.example/third", "(not set)"), _hit(52, None, "T3")]
    scrapes = [("http://acme.example/other", dt.datetime(2025, 1, 8), None, None, None),
               ("http://acme.example/old", dt.datetime(2025, 1, 8), "http://acme.example/7?y", None, None)]
    got = page_identity(spark.createDataFrame(hits, HITS_SCHEMA), spark.createDataFrame(scrapes, PAGE_SCRAPES_SCHEMA)).collect()
    one = {r.page_url for r in got if r.page_key == "http://acme.example/0"}
    assert one == {f"http://acme.example/{i}" for i in range(12)} | {"http://acme.example/old"}
    assert {(r.n_urls, r.n_titles, r.views) for r in got} == {(13, 12, 23), (1, 0, 1)} and len(got) == 15


def test_facts_of_one_page_are_summed_once(spark):
    day = dt.date(2025, 2, 1)
    dimension = spark.createDataFrame([(5, "u?a"), (3, "v"), (9, "u"), (4, None), (6, None), (8, "w")], "page_id long, page_url string")
    identity = spark.createDataFrame([("u", "a"), ("v", "a")], "page_url string, page_key string")
    kept = kept_page_ids(dimension, identity)
    assert sorted(map(tuple, kept.collect())) == [(3, 3, 3), (4, 4, 1), (5, 3, 3), (6, 6, 1), (8, 8, 1), (9, 3, 3)]
    row = lambda page, value, added=1, k1="x": ("traffic_social", page, day, k1, None, None, None, value, dt.datetime(2025, 3, added))
    stored = spark.createDataFrame([row(5, 2), row(5, 2), row(5, 2, 2), row(9, 10), row(3, 1, k1="y"), row(77, 4)], STORED_FACTS_SCHEMA)
    merged = merge_page_facts(stored, kept)
    assert sorted((r.page_id, r.k1, r.value, r.n_pages) for r in merged.collect()) == [(3, "x", 14, 3), (3, "y", 1, 3), (77, "x", 4, 0)]
    again = merge_page_facts(merged.drop("n_pages").withColumn("date_added", F.lit(None)), kept)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_components_of_texts(spark):
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(30)] + [("z", f"y{i:03}") for i in range(200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"n{i:02}": "n00" for i in range(31)} | {f"y{i:03}": "y000" for i in range(200)} | {"z": "y000"}


def test_merged_facts_keep_their_totals(spark):
    base = sf_dir("sf0.01")
    totals = lambda df: sorted(map(tuple, df.groupBy("fact", "date").agg(F.sum("value")).collect()))
    merged = jobs.page_id_merge(spark, base)
    assert totals(merged) == totals(Tables(spark, base).stored_facts.distinct())
    assert merged.where("n_pages > 1").count() > 0
