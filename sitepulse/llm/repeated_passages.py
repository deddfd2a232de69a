"""Removes passages that an earlier document already holds, byte for byte.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Equal strings are found by sorting suffixes, in
the column-wise way of multi-string Burrows-Wheeler construction: one symbol
of every string is inserted per round, from the last column to the first, and
the order of the suffixes and their common prefixes are updated from those of
the round before.

Sorting every suffix of a large collection in one place is neither possible
nor needed. Every string of ``length`` bytes holds an anchor: its short
substring with the smallest hash. Equal strings have equal anchors at the same
place, so texts are cut into pieces around those anchors that occur more than
once, pieces with the same anchor are brought together, and because they are
aligned at it, equal strings lie in the same column. Each bucket of anchors is
then sorted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import repeat_filter as rf
from sitepulse.llm.batches import in_small_batches
from sitepulse.llm.shingles import Powers, mix

#: Bytes that a repeated string has at least.
LENGTH = 50
#: Bytes of an anchor.
ANCHOR = 24
#: Text per bucket of anchors, which bounds what one sort holds.
BUCKET_BYTES = 8 << 20
#: Text searched at once.
BLOCK = 1 << 18
#: An id that sorts after all others, for rows without one.
LAST = np.iinfo(np.int64).max

_BYTE = np.random.default_rng(50).integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` values in a row."""
    out, done = values, 1
    while 2 * done <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    return pick(out[: len(values) - width + 1], out[width - done:]) if done < width else out


class _Hashes:
    """Hashes of any substring of a text, from running sums."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = Powers.get(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.up[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        down = self.down[: len(self.sums) - 1]
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])


class Anchors:
    """The anchors of one block of text: positions in the text, and hashes."""

    def __init__(self, offset: int, found: np.ndarray, hashes: np.ndarray, order: np.ndarray, low: np.ndarray, span: int):
        self.at, self.hashes = found + offset, hashes[found]
        self._found, self._order, self._low, self._span = found, order, low, span

    def own_strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far before each chosen anchor the first and the last string begin whose anchor it is."""
        found = self._found[chosen]
        own = np.lib.stride_tricks.sliding_window_view(self._low, self._span)[found] == self._order[found][:, None]
        return self._span - 1 - own.argmax(axis=1), own[:, ::-1].argmax(axis=1)


def anchors(data: np.ndarray, length: int) -> Iterator[Anchors]:
    """Anchors of a text, block by block. A text shorter than ``length`` has none."""
    span = length - ANCHOR + 1
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        block = data[at: at + BLOCK + length - 1]
        hashes = _Hashes(block).of(slice(0, len(block) - ANCHOR + 1), slice(ANCHOR, None))
        order = (hashes >> np.uint64(32)).astype(np.uint32)
        low = _sliding(order, span, np.minimum)
        # An anchor is the lowest of some string, so it equals the highest low of the strings that hold it.
        edge = np.zeros(span - 1, np.uint32)
        low = np.concatenate([edge, low, edge])
        yield Anchors(at, np.flatnonzero(_sliding(low, span, np.maximum) == order), hashes, order, low, span)


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for text in batch.column("text"):
        yield np.frombuffer(text.as_buffer() or b"", np.uint8)


def _repeated_anchors(docs: DataFrame, length: int, n_bytes: int) -> Broadcast:
    segments = rf.filter_segments(2 * n_bytes // (length - ANCHOR + 2))

    def read(batch: pa.RecordBatch) -> np.ndarray:
        found = [a.hashes for data in _texts(batch) for a in anchors(data, length)]
        return np.concatenate(found) if found else np.empty(0, np.uint64)
    return rf.merge_marks(docs.select("text").mapInArrow(rf.marker(read, segments), rf.MARKS), segments)


#: What is kept of each piece of text around an anchor: its row, id, position, and the columns that hold text.
_PIECE = np.dtype([("row", "<i8"), ("id", "<i8"), ("at", "<i8"), ("low", "<i2"), ("high", "<i2")])
_SPAN = np.dtype([("row", "<i8"), ("start", "<i8"), ("end", "<i8")])


def _pieces(docs: DataFrame, repeated: Broadcast, length: int, buckets: int) -> DataFrame:
    """Pieces of text around repeated anchors, packed by bucket, and spans already known to repeat."""
    before, width = length - ANCHOR, 2 * length - ANCHOR
    column = np.arange(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        infos, texts, keys, held = [], [], [], 0
        for batch in batches:
            rows = batch.column("row").to_numpy()
            ids = batch.column("id").to_numpy()
            for row, doc, data in zip(rows, ids, _texts(batch)):
                padded = None
                for block in anchors(data, length):
                    keep = rf.may_repeat(repeated.value, block.hashes)
                    at = block.at[keep]
                    if not len(at):
                        continue
                    first, last = block.own_strings(keep)
                    if padded is None:
                        padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)])
                    info = np.empty(len(at), _PIECE)
                    info["row"], info["id"], info["at"] = row, doc, at - before
                    info["low"], info["high"] = before - first, before - last + length
                    # Only text of strings that have this anchor is compared, so only that goes on.
                    inside = (column >= info["low"][:, None]) & (column < info["high"][:, None])
                    piece = np.lib.stride_tricks.sliding_window_view(padded, width)[at] * inside
                    infos.append(info)
                    texts.append(piece)
                    keys.append(block.hashes[keep])
                    held += len(at)
                if held > 200_000:
                    yield pack(infos, texts, keys)
                    infos, texts, keys, held = [], [], [], 0
        if held:
            yield pack(infos, texts, keys)

    weights = mix(np.arange(1, width // 4 + 2, dtype=np.uint64)) | np.uint64(1)

    def pack(infos: list, texts: list, keys: list) -> pa.RecordBatch:
        info, text, key = np.concatenate(infos), np.concatenate(texts), np.concatenate(keys)
        # Of pieces that are alike from end to end only the smallest id's go on; the others repeat it whole.
        words = np.zeros((len(text), -(-width // 4) * 4), np.uint8)
        words[:, :width] = text
        alike = mix((words.view("<u4").astype(np.uint64) * weights[: words.shape[1] // 4]).sum(axis=1, dtype=np.uint64)
                    + info["low"].astype(np.uint64) * np.uint64(1009) + info["high"].astype(np.uint64))
        order = np.lexsort((info["id"], alike))
        new = np.concatenate([[True], alike[order][1:] != alike[order][:-1]])
        first = info["id"][order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = np.zeros(len(info), bool)
        later[order] = info["id"][order] > first
        spans = np.empty(int(later.sum()), _SPAN)
        spans["row"] = info["row"][later]
        spans["start"] = info["at"][later] + info["low"][later]
        spans["end"] = info["at"][later] + info["high"][later]
        info, text, key = info[~later], text[~later], (key[~later] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(key, kind="stable")
        found, starts = np.unique(key[order], return_index=True)
        blobs = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
            part = order[a:b]
            # Fields and text go column by column, which compresses better.
            fields = b"".join(info[name][part].tobytes() for name in _PIECE.names)
            blobs.append(_pressed(fields + text[part].tobytes()))
        buckets_of, counts = found.tolist(), np.diff([*starts, len(order)]).tolist()
        if len(spans):
            buckets_of.append(int(spans["row"][0] % buckets))
            counts.append(-len(spans))
            blobs.append(_pressed(spans.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(buckets_of, pa.int64()), pa.array(counts, pa.int64()),
                                           pa.array(blobs, pa.binary())], ["bucket", "n", "pieces"])

    return docs.mapInArrow(run, "bucket long, n long, pieces binary")


def _pressed(raw: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def _unpressed(raw: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(raw, size, asbytes=True)


def repeated_columns(text: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each row has a string that a row with a smaller id has there too.

    ``text`` holds one aligned piece per row, with text from column ``low`` up
    to ``high``. Rows without such a string get -1.
    """
    n, width = text.shape
    columns = np.ascontiguousarray(text.T)
    first, last = np.full(n, -1), np.full(n, -1)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)  # common[i]: prefix shared with the suffix before
    for c in range(width - 1, -1, -1):
        symbols = columns[c][order]
        moved = np.argsort(symbols, kind="stable")
        order = order[moved]
        symbols = symbols[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        a, b = moved[same - 1] + 1, moved[same] + 1  # suffixes between two that stay together
        shared = common[b - 1]
        far = np.flatnonzero(b - a > 1)
        if len(far):
            shared[far] = np.minimum.reduceat(common, np.stack([a[far], b[far]], axis=1).ravel())[::2]
        common = np.zeros(n + 1, np.int32)
        common[same] = shared + 1
        if c + length > width:
            continue
        starts = np.flatnonzero(common[:n] < length)
        if len(starts) == n:
            continue
        valid = (low[order] <= c) & (high[order] >= c + length)
        smallest = np.minimum.reduceat(np.where(valid, ids[order], LAST), starts)
        again = order[valid & (ids[order] > np.repeat(smallest, np.diff([*starts, n])))]
        first[again] = c
        last[again] = np.where(last[again] < 0, c, last[again])
    return first, last


def _spans(pieces: DataFrame, length: int) -> DataFrame:
    width = 2 * length - ANCHOR

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        known, parts = [], []
        for n, raw in zip(rows["n"], rows["pieces"]):
            if n < 0:
                known.append(np.frombuffer(_unpressed(raw, -n * _SPAN.itemsize), _SPAN))
                continue
            data, at, info = _unpressed(raw, n * (_PIECE.itemsize + width)), 0, np.empty(n, _PIECE)
            for name in _PIECE.names:
                info[name] = np.frombuffer(data, _PIECE[name], n, at)
                at += n * _PIECE[name].itemsize
            parts.append((info, np.frombuffer(data, np.uint8, offset=at).reshape(n, width)))
        if parts:
            info, text = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            first, last = repeated_columns(text, info["id"], info["low"], info["high"], length)
            hit = first >= 0
            spans = np.empty(int(hit.sum()), _SPAN)
            spans["row"], spans["start"] = info["row"][hit], info["at"][hit] + first[hit]
            spans["end"] = info["at"][hit] + last[hit] + length
            known.append(spans)
        found = np.concatenate(known)
        return pd.DataFrame({name: found[name].astype(np.int64) for name in _SPAN.names})

    return pieces.groupBy("bucket").applyInPandas(run, "row long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row's text without the strings that a document with a smaller id holds.

    Texts are UTF-8 bytes, and strings are judged on the input, not on what is
    left. Columns: ``doc_id``, ``n_bytes``, ``removed`` (array of maximal
    removed spans, ``start`` and exclusive ``end``), ``kept`` (the remaining
    bytes). A NULL text counts as empty. Rows without an id come after all
    others, rows with the same id never take from each other, and other columns
    are ignored. ``length`` is more than ANCHOR; ids are whole numbers.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be more than {ANCHOR}")
    docs = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("id"),
                       F.xxhash64("doc_id", "text").alias("row"), F.encode("text", "UTF-8").alias("text"))
    n_bytes = docs.agg(F.sum(F.length("text"))).head()[0] or 0
    pieces = _pieces(docs.select("id", "row", "text"), _repeated_anchors(docs, length, n_bytes), length,
                     1 + n_bytes // BUCKET_BYTES)
    spans = _spans(pieces, length).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for data, found in zip(_texts(batch), batch.column("spans").to_pylist()):
                runs: list[dict] = []
                for s in sorted(found or [], key=lambda s: s["start"]):
                    if runs and s["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                    else:
                        runs.append(s)
                edges = [0, *(e for s in runs for e in (s["start"], s["end"])), len(data)]
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
