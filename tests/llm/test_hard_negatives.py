"""Hard negatives against a comparison of every anchor with every row."""

from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from sitepulse.llm import hard_negatives as hn

ROW = "vec_id long, embedding array<float>, label int"


def plain(rows, every, positives, negatives):
    good = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and isfinite(x) for x in v):
            good[i] = [floor(256 * float(np.float32(x))) for x in v], label
    out = []
    for a, (v, label) in good.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in good.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, i, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(fits)]
    return sorted(out)


def vectors(n, width, seed=1):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, width))
    return (centres[r.integers(0, 12, n)] + 0.7 * r.normal(size=(n, width))) / width ** 0.5


@pytest.mark.parametrize("width, scale", [(16, 1), (7, 1), (1, 1), (6, 10 ** 6)])
def test_results_match_all_pairs(spark, monkeypatch, width, scale):
    monkeypatch.setattr(hn, "FILE_ROWS", 300)
    monkeypatch.setattr(hn, "PASS", 40)
    monkeypatch.setattr(hn, "TOGETHER", 7)
    points = (vectors(900, width) * scale).astype(np.float32)
    rows = [(3 * i, [float(x) for x in v], i % 4) for i, v in enumerate(points)]
    rows += [(10_000 + i, rows[5][1], i % 2) for i in range(200)]  # one very common vector
    rows += [(20_000, None, 1), (20_010, [None] * width, 1), (20_020, [inf] * width, 1), (20_030, [nan] * width, 1),
             (20_040, rows[0][1], None), (None, rows[0][1], 1), (20_050, [0.0] * width, 2), (20_060, rows[0][1][:1], 3), rows[7]]
    got = hn.hard_negatives(spark.createDataFrame(rows, ROW), every=10, positives=3, negatives=6)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10, 3, 6)


def test_few_rows(spark):
    for n in (0, 1, 2):
        rows = [(100 * i, [1.0, 0.5], i) for i in range(n)]
        assert hn.hard_negatives(spark.createDataFrame(rows, ROW)).collect() == []


def test_cells_come_by_bound_and_hold_every_row():
    points = np.floor(vectors(3000, 8) * 256)
    books = hn.codebook(points[:, :4]), hn.codebook(points[:, 4:])
    index = hn.MultiIndex(np.arange(3000), np.zeros(3000), points, books, np.float64)
    anchors = points[:5]
    seen, last = [], np.inf
    for cell, most in index.cells(anchors):
        assert (anchors @ index.vectors[cell].T).max() <= most <= last * (1 + 1e-5) + 1
        seen, last = seen + list(index.ids[cell]), most
    assert sorted(seen) == list(range(3000))
