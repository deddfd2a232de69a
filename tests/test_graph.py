"""Random-surfer scores equal a dense power iteration done by hand."""

import numpy as np

from sitepulse.operators.graph import page_rank


def _dense(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[idx[u], idx[v]] += x
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[out == 0].sum()
        flow = (s[out > 0, None] * (w[out > 0] / out[out > 0, None])).sum(axis=0)
        s = (1 - damping) / n + damping * (flow + dangling / n)
    return dict(zip(nodes, s))


def test_scores_match_dense_iteration(spark):
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "A", 1), ("C", "D", 1), ("E", "A", 5),
             ("B", "D", 2)]
    df = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r.page_title: r.score for r in page_rank(df).collect()}
    want = _dense(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]


def test_page_rank_reads_its_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    moves = spark.sparkContext.parallelize([("a", "b", 1), ("b", "a", 2), ("b", "b", 1)], 1).map(count)
    scores = page_rank(spark.createDataFrame(moves, "src string, dst string, w long")).collect()
    assert abs(sum(r["score"] for r in scores) - 1) < 1e-6 and read.value == 3
