"""Packs tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full windows and a remainder.
How many remainders of which length there are decides the packing: every way
to fill a sequence with up to three lengths is a recipe, and non-negative
least squares says how often to use each so that together they use up the
histogram of lengths. The counts are rounded down, and the lengths left over
are packed greedily, largest first; where they leave a wide gap, one more is cut
to fill it.

Only the histogram (one count per length class) reaches the Spark driver. Each
piece then finds its place from its rank within its length class, so the work
per piece is one lookup, wherever it lies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitepulse.llm.batches import in_small_batches
from sitepulse.llm.ranks import rank_in_class
from sitepulse.llm.tokens import Encoder, load_tokenizer

WINDOW = 2048
#: Length classes per sequence; a piece counts as the full length of its class.
CLASSES = 128
#: Smallest gap, in length classes, for which a piece is cut: 3 % of a sequence.
LEAST_GAP = 4
#: Largest number of ids in one batch that a task hands on.
BATCH_IDS = 2_000_000

#: Classes of the whole pieces in a sequence, class of the piece cut to fill the rest (0: none), number of such sequences.
Fill = tuple[tuple[int, ...], int, int]


def cut_documents(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                  window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, cut into pieces of at most ``window``.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit). A NULL
    text counts as empty and gives one piece holding ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(docs.sparkSession, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)  # for this task only, as a worker may serve other jobs for hours
        for batch in batches:
            rows, held = [], 0
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for a in range(0, len(ids), window):
                    piece = ids[a: a + window]
                    rows.append((i, a, len(piece), len(ids), piece.tobytes()))
                held += len(ids)
                if held >= BATCH_IDS:
                    yield pieces(batch, rows)
                    rows, held = [], 0
            if rows:
                yield pieces(batch, rows)

    def pieces(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        at, start, length, total, ids = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(at)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
             pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def recipes(classes: int) -> list[tuple[int, ...]]:
    """Every way to write ``classes`` as a sum of one to three lengths, largest first."""
    out = [(classes,)]
    for a in range(classes - 1, 0, -1):
        for b in range(min(a, classes - a), 0, -1):
            c = classes - a - b
            if c <= b:
                out.append((a, b, c) if c else (a, b))
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that minimises |a x - b| (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[chosen] = trial
                break
            low = trial <= 0
            now = x[chosen]
            step = np.min(now[low] / np.maximum(now[low] - trial[low], 1e-300))
            x[chosen] = now + step * (trial - now)
            gone = chosen[(x[chosen] <= 1e-15) & low]
            x[gone], active[gone] = 0, False
    return x


def plan_sequences(histogram: np.ndarray, least_gap: int = LEAST_GAP) -> list[Fill]:
    """How to fill sequences so that every piece is used exactly once.

    ``histogram[k]`` is the number of pieces of length class k (1 to the last
    index, a whole sequence). Where the pieces left over leave a gap of
    ``least_gap`` classes or more, the longest of them is cut: its head fills
    the gap, and its tail is one more piece to pack.
    """
    classes = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [((classes,), 0, int(left[classes]))] if left[classes] else []
    left[classes] = 0
    if total := int(left.sum()):
        ways = recipes(classes)[1:]
        a = np.zeros((classes, len(ways)))
        for j, way in enumerate(ways):
            for k in way:
                a[k, j] += 1
        counts = np.floor(non_negative_least_squares(a, left[:classes] / total) * total + 1e-6).astype(np.int64)
        for j in np.argsort(-counts, kind="stable"):
            n = min(int(counts[j]), *(int(left[k]) // ways[j].count(k) for k in ways[j]))
            if n > 0:
                plan.append((ways[j], 0, n))
                for k in ways[j]:
                    left[k] -= n
    while left.any():
        way, room, cut = [], classes, 0
        free = left.copy()
        while room and free[1: room + 1].any():
            k = int(np.flatnonzero(free[: room + 1])[-1])
            take = min(int(free[k]), room // k)
            way += [k] * take
            free[k] -= take
            room -= take * k
        if room >= least_gap and free.any():
            cut = int(np.flatnonzero(free)[-1])
        used = Counter([*way, cut] if cut else way)
        n = min(int(left[k]) // times for k, times in used.items())
        plan.append((tuple(way), cut, n))
        for k, times in used.items():
            left[k] -= n * times
        if cut:
            left[cut - room] += n
    return plan


def _places(plan: list[Fill], histogram: np.ndarray) -> np.ndarray:
    """Rows (class, first rank, first sequence, position, head, tail's first rank), sorted: which ranks go where.

    ``head`` is 0 for whole pieces. Tails are ranked after all other pieces of their class.
    """
    rows, sequence, classes = [], 0, len(histogram) - 1
    used, known = np.zeros(classes + 1, np.int64), histogram.astype(np.int64).copy()
    for way, cut, n in plan:
        for position, k in enumerate(way):
            rows.append((k, used[k], sequence, position, 0, 0))
            used[k] += n
        if cut:
            head = classes - sum(way)
            rows.append((cut, used[cut], sequence, len(way), head, known[cut - head]))
            used[cut] += n
            known[cut - head] += n
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def choose_sequences(pieces: DataFrame, window: int = WINDOW, classes: int = CLASSES) -> DataFrame:
    """Adds ``sequence_id`` and ``position`` (order within the sequence) to pieces, some of them cut to fill gaps.

    Pieces have ``start`` and ``length`` (1 to ``window``), and may have
    ``ids``; all three follow the cuts. Every row keeps its other columns, but
    columns called ``sequence_id`` or ``position`` are replaced. An empty input
    gives an empty result. ``classes`` must divide ``window``.
    """
    unit = window // classes
    kind = F.ceil(F.col("length") / unit).cast("long")
    ranked = rank_in_class(pieces.select(F.struct("*").alias("piece"), F.col("length").cast("long").alias("length"),
                                         kind.alias("pack_class")), "pack_class", classes + 1)
    histogram = np.zeros(classes + 1, np.int64)
    for row in ranked.groupBy("pack_class").agg(F.count("*").alias("n")).collect():  # one row per class
        histogram[row["pack_class"]] = row["n"]
    places = _places(plan_sequences(histogram), histogram)
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            length, kind, rank = (batch.column(c).to_numpy() for c in ("length", "pack_class", "rank"))
            while len(row):  # once, and again for the tails of pieces that are cut
                _, first, sequence, position, head, tail = places[np.searchsorted(keys, (kind << 48) + rank, "right") - 1].T
                size = np.where(head > 0, head * unit, length[row] - done)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("piece").take(pa.array(row)), *map(pa.array, (done, size, sequence + rank - first, position))],
                    ["piece", "skip", "size", "sequence", "position"])
                more = head > 0
                row, done = row[more], (done + size)[more]
                kind, rank = (kind - head)[more], (tail + rank - first)[more]

    numbers = [StructField(name, LongType()) for name in ("skip", "size", "sequence", "position")]
    placed = ranked.mapInArrow(place, StructType([ranked.schema["piece"], *numbers]))
    cut = {"start": F.col("piece.start") + F.col("skip"), "length": F.col("size"),
           "ids": F.substr("piece.ids", (4 * F.col("skip") + 1).cast("int"), (4 * F.col("size")).cast("int"))}
    kept = [cut.get(c, F.col("piece")[c]).alias(c) for c in pieces.columns if c.lower() not in ("sequence_id", "position")]
    return placed.select(*kept, F.col("sequence").alias("sequence_id"), "position")


def with_offsets(placed: DataFrame) -> DataFrame:
    """Replaces ``position`` by ``offset``: the tokens that lie before a piece in its sequence."""
    ahead = Window.partitionBy("sequence_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("long")).drop("position")


def pack(pieces: DataFrame, window: int = WINDOW, classes: int = CLASSES) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``, as ``choose_sequences`` and ``with_offsets`` give them.

    The pieces of a sequence lie one after another from offset 0 and together
    hold at most ``window`` tokens.
    """
    return with_offsets(choose_sequences(pieces, window, classes))


def packed_digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids (``ids_crc32``) in place of the ids."""
    return with_offsets(choose_sequences(pieces).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
