"""Hard negatives: rows that look like an anchor's positives but have another label.

Vectors are searched through an inverted multi-index. Each half of a vector is
assigned to the nearest entry of its half's codebook, and the two entries name
the vector's cell. By an entry's distance to its farthest member, a half can
score at most so much with an anchor, and the two halves' bounds add up to a
bound of the cell. A heap visits cells from the highest bound down, and a search
stops once no cell left can change its result: the best rows whose score lies
within a window.

Scores are exact inner products of rounded-down components, so the index decides
only how much is read, never what is found. Anchors are searched in blocks of
bounded size, each in one pass over all rows; every task searches its own rows
and Spark merges what the tasks found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.batches import in_light_batches
from sitepulse.plans.storage import stage

#: Entries of each half's codebook, and the sampled vectors they are fitted to (of a hash of the id, the smallest).
ENTRIES, SAMPLE = 16, 8_192
#: Anchors of one pass over the rows, about, and those that visit cells together.
PASS, TOGETHER = 16_384, 256
#: Rows of a task that are searched at once.
ROWS = 1 << 17
#: Rows per file of prepared vectors, about, so that a large table gives work to many tasks.
FILE_ROWS = 1 << 14


def codebook(halves: np.ndarray, entries: int = ENTRIES, steps: int = 8) -> np.ndarray:
    """Centres of a sample of half vectors (k-means from evenly spread rows)."""
    centres = halves[np.linspace(0, len(halves) - 1, min(entries, len(halves))).astype(int)].astype(np.float64)
    for _ in range(steps):
        near = nearest(halves, centres)
        for i in np.unique(near):
            centres[i] = halves[near == i].mean(axis=0)
    return centres


def nearest(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * halves @ centres.T, axis=1)


def _exact(vectors: np.ndarray, kind: type) -> np.ndarray:
    return vectors if kind is np.float64 else vectors.astype(np.int64).astype(kind)


class MultiIndex:
    """Some rows in cells of two half-space codebooks; ``kind`` is a type that holds their scores exactly."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray],
                 kind: type):
        half = vectors.shape[1] // 2
        self.books, self.halves = books, (slice(0, half), slice(half, None))
        codes = [nearest(vectors[:, part], book) for part, book in zip(self.halves, books)]
        self.radii = [np.array([np.sqrt(((vectors[codes[h] == i][:, self.halves[h]] - centre) ** 2).sum(axis=1)).max(
            initial=-np.inf) for i, centre in enumerate(books[h])]) for h in (0, 1)]
        cells = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cells))
        self.edges = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.ids, self.labels, self.vectors = ids[order], labels[order], _exact(vectors[order], kind)

    def cells(self, anchors: np.ndarray) -> Iterator[tuple[slice, float]]:
        """The filled cells from the highest bound down, and what any of ``anchors`` can score in them at most."""
        best = []
        for part, book, radius in zip(self.halves, self.books, self.radii):
            mine = anchors[:, part].astype(np.float64)
            best.append((mine @ book.T + np.sqrt((mine ** 2).sum(axis=1))[:, None] * np.maximum(radius, 0)).max(axis=0))
            best[-1][radius < 0] = -np.inf  # an entry without members
        first, second = (np.argsort(-b, kind="stable") for b in best)
        bound = lambda i, j: best[0][first[i]] + best[1][second[j]]
        heap, seen = [(-bound(0, 0), 0, 0)], {(0, 0)}
        while heap:
            most, i, j = heapq.heappop(heap)
            if most == np.inf:
                return
            cell = first[i] * len(self.books[1]) + second[j]
            if self.edges[cell] < self.edges[cell + 1]:
                # The bound is worked out in floating point, so it gets a little room.
                yield slice(self.edges[cell], self.edges[cell + 1]), -most + 1e-6 * abs(most) + 1e-3
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(first) and step[1] < len(second) and step not in seen:
                    seen.add(step)
                    heapq.heappush(heap, (-bound(*step), *step))


class Best:
    """For each of some searches the ``k`` highest scores within its window, equal scores by ascending id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.least = low.copy()  # what a row must score to count
        self.found = [(np.empty(0, low.dtype), np.empty(0, np.int64))] * len(low)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Offer rows to the searches ``at``: a score for each search and row, and whether the row may count."""
        good = fits & (scores >= self.least[at][:, None]) & (scores <= self.high[at][:, None])
        for i in np.flatnonzero(good.any(axis=1)):
            mine = np.flatnonzero(good[i])
            s, n = np.append(self.found[at[i]][0], scores[i, mine]), np.append(self.found[at[i]][1], ids[mine])
            order = np.lexsort((n, -s))[: self.k]
            self.found[at[i]] = s[order], n[order]
            if len(order) == self.k:
                self.least[at[i]] = s[order[-1]]


def _search(rows: DataFrame, books: tuple, kind: type, anchors: tuple[np.ndarray, ...], searches: tuple[np.ndarray, ...],
            k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of each search: ``search``, ``anchor_id``, ``id``, ``score``, ``rank``.

    ``anchors`` are ids, labels and vectors; ``searches`` are the number of the anchor and the lowest and highest score.
    """
    shared = rows.sparkSession.sparkContext.broadcast((books, anchors, searches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, (own_ids, own_labels, own), (anchor, low, high) = shared.value
        best = Best(low, high, k)
        half = own.shape[1] // 2  # anchors of one cell see the others in much the same order, so they go together
        alike = np.lexsort((nearest(own[:, half:], books[1]), nearest(own[:, :half], books[0])))
        for ids, labels, vectors in _blocks(batches, own.shape[1]):
            index = MultiIndex(ids, labels, vectors, books, kind)
            for a in range(0, len(alike), TOGETHER):
                group = np.sort(alike[a: a + TOGETHER])
                mine = np.flatnonzero(np.isin(anchor, group))
                place = np.searchsorted(group, anchor[mine])
                left, right = _exact(own[group], kind), own_labels[group][:, None]
                for cell, most in index.cells(own[group]):
                    if most < best.least[mine].min():
                        break
                    scores = left @ index.vectors[cell].T
                    fits = ((index.labels[cell] == right) == same_label) & (index.ids[cell] != own_ids[group][:, None])
                    best.add(mine, scores[place], index.ids[cell], fits[place])
        sizes = [len(s) for s, _ in best.found]
        if any(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.repeat(own_ids[anchor], sizes)),
                 pa.array(np.concatenate([n for _, n in best.found])),
                 pa.array(np.concatenate([s for s, _ in best.found]).astype(np.int64))],
                ["search", "anchor_id", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    found = stage(rows.mapInArrow(run, "search long, anchor_id long, id long, score long").withColumn("rank", rank).where(
        F.col("rank") <= k), "neighbours")
    shared.destroy()
    return found


def _arrays(batch: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (batch.column(c) for c in ("id", "label", "vector"))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return ids.to_numpy(), labels.to_numpy(), vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), width)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """A task's rows as arrays, about ROWS at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(_arrays(batch, width))
        n += batch.num_rows
        if n >= ROWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*held)))


def _prepared(rows: DataFrame, vector: str, label: str, row_id: str, scale: int) -> DataFrame:
    """``id``, ``label`` (as a hash) and whole-number ``vector`` of the rows that take part, dealt evenly over files."""
    item = F.col(vector)
    finite = ~F.exists(item, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    kept = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & item.isNotNull() & finite).select(
        F.col(row_id).cast("long").alias("id"), F.xxhash64(label).alias("label"),
        F.transform(item, lambda x: F.floor(scale * x.cast("double"))).alias("vector"))
    spread = kept.repartition(max(1, -(-rows.count() // FILE_ROWS)), "id")
    one = spread.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return stage(one.select("id", "row.label", "row.vector"), "vectors")


def hard_negatives(rows: DataFrame, vector: str = "embedding", label: str = "label", row_id: str = "vec_id",
                   every: int = 100, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score within a window of the positive's score.

    Anchors are the rows whose id ``every`` divides. A score is the inner
    product of two vectors whose components were multiplied by ``scale`` and
    rounded down; higher scores come first, equal ones by ascending id. An
    anchor's positives are its best ``positives`` other rows of the same label.
    Their negatives are the best ``negatives`` rows with another label that
    score from ``window[0]`` to ``window[1]`` hundredths of the positive's
    score. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector, or with a missing or infinite
    component or one that is no number, take no part. Of rows that share an id
    one counts. Shorter vectors count as if filled up with zeros. Scores must
    fit 64 bits. An empty table gives an empty result; other columns are ignored.
    """
    spark = in_light_batches(rows).sparkSession
    ready = _prepared(rows, vector, label, row_id, scale)
    n, shortest, width, largest = ready.agg(
        F.count("*"), F.min(F.size("vector")), F.coalesce(F.max(F.size("vector")), F.lit(0)),
        F.coalesce(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.lit(0))).head()
    if n and shortest < width:
        ready = ready.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))
    kind = np.float64 if width * largest ** 2 < 1 << 53 else object  # the type that holds every score exactly
    anchors = ready.where(F.col("id") % every == 0)
    passes = -(-anchors.count() // PASS)
    mined = [spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")]
    if not passes:
        return mined[0]
    sample = ready.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()  # SAMPLE rows at most
    points = _arrays(sample, width)[2]
    books = codebook(points[:, : width // 2]), codebook(points[:, width // 2:])
    for i in range(passes):
        own = _arrays(anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow(), width)  # about PASS rows
        many = len(own[0])
        anywhere = np.full(many, -np.inf).astype(kind), np.full(many, np.inf).astype(kind)
        alike = _search(ready, books, kind, own, (np.arange(many), *anywhere), positives, True)
        # A search for each positive: the anchor's number times ``positives``, plus the positive's rank.
        low, high = (np.full(many * positives, v).astype(kind) for v in (np.inf, -np.inf))
        for row in alike.select((F.col("search") * positives + F.col("rank") - 1).alias("at"), "score").collect():
            if row["score"] >= 0:  # a window of negative scores is empty
                low[row["at"]], high[row["at"]] = -(-window[0] * row["score"] // 100), window[1] * row["score"] // 100
        other = _search(ready, books, kind, own, (np.repeat(np.arange(many), positives), low, high), negatives, False)
        other = other.select(F.expr(f"search div {positives}").alias("search"),
                             (F.col("search") % positives + 1).cast("int").alias("positive"), F.col("rank").alias("place"),
                             F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        mined.append(alike.withColumn("positive", F.col("rank")).join(other, ["search", "positive"]).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("place").alias("rank"), "negative_id",
            F.col("score").alias("positive_score"), "negative_score"))
    return reduce(DataFrame.unionByName, mined[1:])
