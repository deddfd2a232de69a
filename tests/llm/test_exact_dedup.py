"""Exact duplicates against a plain grouping in Python."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from sitepulse.llm.exact_dedup import drop_duplicates, duplicate_groups


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def odd_rows(prose):
    texts = [prose(i % 40, 5 + i % 7) for i in range(120)]
    texts += [None, "", "", "a  b", "a\tb", "a b ", " ", "\n", " a b", "x" * 300_000, "x" * 300_000, "é b", "é b"]
    ids = list(range(len(texts)))[::-1]
    ids[3], ids[10] = None, None
    return texts + ["same row", "same row"], ids + [900, 900]


def test_groups_match_a_plain_grouping(make_docs, prose):
    texts, ids = odd_rows(prose)
    groups = defaultdict(list)
    for t, i in zip(texts, ids):
        groups[normal(t)].append(i)
    want = []
    for text, members in groups.items():
        first = min(members, key=lambda i: (i is None, i or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, first, len(members), sha) for i in members]
    rows = duplicate_groups(make_docs(texts, ids)).collect()
    assert sorted(map(repr, want)) == sorted(
        repr((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in rows)
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_a_full_filter_changes_nothing(make_docs, prose):
    texts, ids = odd_rows(prose)
    docs = make_docs(texts * 3, list(range(3 * len(texts))))
    small = duplicate_groups(docs, max_bytes=1 << 18).drop("row")
    assert sorted(small.collect()) == sorted(duplicate_groups(docs).collect())


def test_kept_rows_have_all_their_columns(make_docs, prose):
    texts, ids = odd_rows(prose)
    docs = make_docs(texts, ids).withColumn("kept", F.lit("own")).withColumn("row", F.lit(None).cast("string"))
    rows = drop_duplicates(docs)
    assert rows.dtypes == docs.dtypes
    got = rows.collect()
    assert len(got) == len({normal(t) for t in texts})
    assert {normal(r.text) for r in got} == {normal(t) for t in texts}


def test_empty_table(make_docs):
    docs = make_docs([])
    assert duplicate_groups(docs).collect() == [] and drop_duplicates(docs).collect() == []
