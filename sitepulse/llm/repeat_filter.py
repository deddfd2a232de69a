"""A Bloom filter of the hashes that a distributed table holds at least twice.

Each task marks the filter positions of its hashes, a position marked twice or
more anywhere is set, and a hash whose positions are all set *may* repeat. A
hash that does repeat is always found; one that does not is reported with a
probability of a few percent while the filter has ``BITS_PER_HASH`` bits per
hash. Filters are never larger than ``max_bytes``: beyond that only the share
of false reports rises, so what is built on them stays exact and just shuffles
more rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

BITS_PER_HASH = 8
MAX_BYTES = 64 << 20
#: A segment is the part of the filter in which both positions of a hash lie.
SEGMENT_BITS = 16
#: Segments merged by one group; each group returns this many segments' bits.
GROUP_SEGMENTS = 32
#: Hashes a task gathers before it hands their positions on.
FLUSH = 1_000_000

MARKS = "part int, segment int, marks binary, size int"
_ZSTD = pa.Codec("zstd", compression_level=1)


def filter_segments(n_hashes: int, max_bytes: int = MAX_BYTES) -> int:
    """Segments of a filter for ``n_hashes`` hashes: a power of two, bounded by ``max_bytes``."""
    wanted = max(1, n_hashes) * BITS_PER_HASH >> SEGMENT_BITS
    most = max_bytes * 8 >> SEGMENT_BITS
    return min(1 << max(5, int(wanted).bit_length()), most)


def _positions(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment and the two positions inside it, all taken from different bits of the hash."""
    segment = (hashes >> np.uint64(32)) & np.uint64(segments - 1)
    return (segment.astype(np.int64), (hashes & np.uint64(0xFFFF)).astype(np.uint16),
            ((hashes >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.uint16))


def mark(hash_arrays: Iterable[np.ndarray], segments: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``MARKS`` for the uint64 hashes of one task."""
    held, size = [], 0
    for hashes in hash_arrays:
        held.append(hashes)
        size += len(hashes)
        if size >= FLUSH:
            yield _marks(np.concatenate(held), segments)
            held, size = [], 0
    if size:
        yield _marks(np.concatenate(held), segments)


def _marks(hashes: np.ndarray, segments: int) -> pa.RecordBatch:
    # A hash that this batch holds often is marked twice, which says all there is to say.
    hashes = np.sort(hashes)
    if len(hashes) > 2:
        hashes = hashes[np.concatenate([[True, True], hashes[2:] != hashes[:-2]])]
    segment, first, second = _positions(hashes, segments)
    order = np.argsort((segment << SEGMENT_BITS) + first)
    found, starts = np.unique(segment[order], return_index=True)
    first, second = first[order], second[order].astype("<u2").tobytes()
    # Of sorted positions the steps between them are stored, low bytes apart from high ones, as most high ones are alike.
    steps = np.diff(first, prepend=np.uint16(0))
    steps[starts] = first[starts]
    low, high = (steps & 0xFF).astype(np.uint8).tobytes(), (steps >> 8).astype(np.uint8).tobytes()
    marks = [low[a:b] + high[a:b] + second[2 * a: 2 * b] for a, b in zip(starts, [*starts[1:], len(order)])]
    return pa.RecordBatch.from_arrays(
        [pa.array((found // GROUP_SEGMENTS).astype(np.int32)), pa.array(found.astype(np.int32)),
         pa.array([_ZSTD.compress(m, asbytes=True) for m in marks], pa.binary()),
         pa.array([len(m) for m in marks], pa.int32())], ["part", "segment", "marks", "size"])


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    part = int(rows["part"].iloc[0])
    counts = np.zeros(GROUP_SEGMENTS << SEGMENT_BITS, np.uint8)

    def add(segment: int, positions: list[np.ndarray]) -> None:
        base = (segment % GROUP_SEGMENTS) << SEGMENT_BITS
        view = counts[base: base + (1 << SEGMENT_BITS)]
        seen = np.bincount(np.concatenate(positions), minlength=1 << SEGMENT_BITS)
        np.minimum(view + np.minimum(seen, 2), 2, out=view, casting="unsafe")

    # Counting goes through a whole segment, so the marks of many tasks are counted at once.
    for segment, of_segment in rows.groupby("segment"):
        held, total = [], 0
        for marks, size in zip(of_segment["marks"], of_segment["size"]):
            raw, n = np.frombuffer(_ZSTD.decompress(marks, int(size), asbytes=True), np.uint8), int(size) // 4
            first = np.cumsum(raw[:n] + (raw[n: 2 * n].astype(np.int64) << 8))
            second = raw[2 * n:].view("<u2")
            # Equal positions of one hash count once, else a single hash could set its bit alone.
            held += [first, second[first != second]]
            total += 2 * n
            if total >= FLUSH:
                add(int(segment), held)
                held, total = [], 0
        if held:
            add(int(segment), held)
    return pd.DataFrame({"part": [part], "bits": [np.packbits(counts >= 2).tobytes()]})


def merge_marks(marks: DataFrame, segments: int) -> Broadcast:
    """Combine all tasks' marks into the filter and broadcast it (``max_bytes`` at most)."""
    size = GROUP_SEGMENTS << SEGMENT_BITS >> 3
    bits = np.zeros(max(1, segments // GROUP_SEGMENTS) * size, np.uint8)
    merged = marks.groupBy("part").applyInPandas(_merge, "part int, bits binary")
    for row in merged.collect():  # ``max_bytes`` at most; an iterator would merge one partition after another
        bits[row["part"] * size: (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return marks.sparkSession.sparkContext.broadcast(bits)


def may_repeat(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each uint64 hash may occur twice or more in the table the filter was built from."""
    segments = len(bits) * 8 >> SEGMENT_BITS
    segment, first, second = _positions(hashes, segments)
    base = segment << SEGMENT_BITS
    out = _set_at(bits, base + first)
    out[out] = _set_at(bits, (base + second)[out])
    return out


def _set_at(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def marker(read: Callable[[pa.RecordBatch], np.ndarray], segments: int):
    """A ``mapInArrow`` function that marks the hashes ``read`` takes from each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return mark((read(b) for b in batches if b.num_rows), segments)
    return run
