"""Ranked full-text search over an inverted index, by Block-Max MaxScore.

The index is a table of shards. A shard lists, for each term, the documents that
hold it, in blocks that also say the most occurrences and the shortest document
in them. From these follows the most that any document of a block, or of a whole
list, can gain by the term.

A query reads a shard's lists in the order of these bounds. Once the lists that
are left cannot lift a new document into the results, they are no longer
essential: only documents found so far are looked up in them, and a block is
decompressed only if its bound still lets one of those reach the results. Each
task keeps its best documents from shard to shard, and Spark merges the tasks'.

A term is a run of letters, digits and characters beyond ASCII; A to Z count as
a to z. Terms are kept as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from sitepulse.llm.batches import in_light_batches
from sitepulse.llm.shingles import text_blocks, word_hashes
from sitepulse.plans.storage import stage

#: A shard ends once it has so many bytes of text or so many documents (at most 65,536, as offsets take two bytes).
SHARD_BYTES, SHARD_DOCS = 8 << 20, 1 << 16
#: Postings per block.
BLOCK = 128
#: Queries and characters of queries that one pass over the index answers.
PASS_QUERIES, PASS_CHARS = 2_000, 4_000_000
#: Stands for a missing id, so that it ranks last among equal scores.
NO_ID = (1 << 63) - 1

#: ASCII bytes that are neither letters nor digits.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

SHARD = ("docs long, tokens long, ids binary, lengths binary, terms binary, ends binary, firsts binary, "
         "most binary, shortest binary, offsets binary, counts binary, large_at binary, large binary")


def _build(ids: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> list:
    """The shard of some documents, given the term hashes of each run of texts and the terms before each text.

    A posting takes three bytes: how far its document lies behind the first of
    its block, and how often it holds the term. Counts from 255 on lie apart.
    """
    sizes = np.concatenate([np.diff(bounds) for _, bounds in texts])
    hashes = np.concatenate([h for h, _ in texts])
    order = np.argsort(hashes, kind="stable")  # documents stay in order within a term
    hashes, of = hashes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    new_term = np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0
    start = np.flatnonzero(new_term | (np.diff(of, prepend=-1) != 0))
    tf, of, hashes = np.diff(start, append=len(hashes)), of[start], hashes[start]
    begins = np.flatnonzero(new_term[start])
    held = np.diff(begins, append=len(hashes))
    blocks = np.flatnonzero((np.arange(len(hashes)) - np.repeat(begins, held)) % BLOCK == 0)
    offsets = of - np.repeat(of[blocks], np.diff(blocks, append=len(hashes)))
    most, shortest = (np.maximum.reduceat(tf, blocks), np.minimum.reduceat(sizes[of], blocks)) if len(tf) else (tf, tf)
    arrays = [ids.astype("<i8"), sizes.astype("<u4"), hashes[begins].astype("<u8"), np.cumsum(held).astype("<u4"),
              of[blocks].astype("<u2"), most.astype("<u4"), shortest.astype("<u4"), offsets.astype("<u2"),
              np.minimum(tf, 255).astype("u1"), np.flatnonzero(tf >= 255).astype("<u4"), tf[tf >= 255].astype("<u4")]
    return [int((sizes > 0).sum()), int(sizes.sum()), *(a.tobytes() for a in arrays)]


def build_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The inverted index of all documents: a table of shards, written to the shared folder.

    Ids must be whole numbers and may be missing or repeated. A NULL text has no
    terms. Other columns are ignored.
    """
    names = [part.split()[0] for part in SHARD.split(", ")]

    def shard(ids: list[np.ndarray], texts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in _build(np.concatenate(ids), texts)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, rows, size = [], [], 0, 0
        for batch in batches:
            at, known = 0, batch.column("doc_id").to_numpy()
            for data, starts in text_blocks(batch.column("text")):
                n = len(starts) - 1
                if rows and (rows + n > SHARD_DOCS or size + len(data) > SHARD_BYTES):
                    yield shard(ids, texts)
                    ids, texts, rows, size = [], [], 0, 0
                hashes, _, _, bounds = word_hashes(data, starts, GAP)
                ids.append(known[at: at + n])
                texts.append((hashes, bounds))
                at, rows, size = at + n, rows + n, size + len(data)
        if rows:
            yield shard(ids, texts)

    rows = in_light_batches(docs).select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                                         F.col(text).alias("text"))
    return stage(rows.mapInArrow(run, SHARD), "search-index")


def gain(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a document gains by ``tf`` occurrences of a term of weight 1; ``norm`` grows with its length."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


class Shard:
    """One shard's lists; postings are decompressed block by block, when a query asks for them."""

    def __init__(self, row: dict, docs: int, tokens: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        norm = lambda n: 100 - 25 + 25 * n.astype(np.int64) * docs // max(1, tokens)
        self.ids, self.norms, self.terms = read("ids", "<i8"), norm(read("lengths", "<u4")), read("terms", "<u8")
        ends = read("ends", "<u4").astype(np.int64)
        self.begins = np.concatenate([[0], ends])
        self.blocks = np.concatenate([[0], np.cumsum(-(-np.diff(self.begins) // BLOCK))])
        self.firsts = read("firsts", "<u2")
        self.bounds = gain(read("most", "<u4").astype(np.int64), norm(read("shortest", "<u4")))
        self.offsets, self.counts = read("offsets", "<u2"), read("counts", "u1")
        self.large_at, self.large = read("large_at", "<u4"), read("large", "<u4")

    def lists(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term's list, -1 where the shard has none."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def decompress(self, term: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and counts in those blocks of a list that ``wanted`` marks."""
        begin, end = self.begins[term], self.begins[term + 1]
        first = np.repeat(self.firsts[self.blocks[term]: self.blocks[term + 1]], BLOCK)[: end - begin]
        if wanted.all():
            at = slice(begin, end)
        else:
            inside = np.flatnonzero(np.repeat(wanted, BLOCK)[: end - begin])
            first, at = first[inside], begin + inside
        tf = self.counts[at].astype(np.int64)
        if len(self.large) and (many := np.flatnonzero(tf == 255)).size:
            where = many + begin if isinstance(at, slice) else at[many]
            tf[many] = self.large[np.searchsorted(self.large_at, where)]
        return first.astype(np.int64) + self.offsets[at], tf

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the best ``k``, all of them scoring ``least`` or more."""
        lists = self.lists(terms)
        lists, weights = lists[lists >= 0], weights[lists >= 0]
        if not len(lists):
            return self.ids[:0], self.norms[:0]
        bounds = [self.bounds[self.blocks[t]: self.blocks[t + 1]] * w for t, w in zip(lists, weights)]
        most = np.array([b.max() for b in bounds])
        order = np.argsort(-most, kind="stable")
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # what the lists from here on can add
        scores, done = np.zeros(len(self.ids), np.int64), 0
        while done < len(order) and rest[done] >= least:  # essential lists
            i = order[done]
            docs, tf = self.decompress(lists[i], np.ones(len(bounds[i]), bool))
            scores[docs] += weights[i] * gain(tf, self.norms[docs])
            done += 1
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero((scores > 0) & (scores + rest[done] >= least))
        for at in range(done, len(order)):
            i = order[at]
            block = np.searchsorted(self.firsts[self.blocks[lists[i]]: self.blocks[lists[i] + 1]], found, "right") - 1
            bound = np.where(block >= 0, bounds[i][block], 0)
            alive = scores[found] + bound + rest[at + 1] >= least
            found, block = found[alive], block[alive]
            wanted = np.zeros(len(bounds[i]), bool)
            wanted[block[block >= 0]] = True
            if wanted.any():
                docs, tf = self.decompress(lists[i], wanted)
                scores[docs] += weights[i] * gain(tf, self.norms[docs])
        found = found[scores[found] >= least]
        return self.ids[found], scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _passes(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in runs of bounded size."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        held.append(row)
        size += len(row["text"])
        if len(held) >= PASS_QUERIES or size >= PASS_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the ascending ``terms`` occurs."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                here, ends = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["ends"], "<u4")
                if len(here):
                    at = np.minimum(np.searchsorted(here, shared.value), len(here) - 1)
                    total += np.where(here[at] == shared.value, np.diff(ends, prepend=np.uint32(0))[at], 0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    counts = np.zeros(len(terms), np.int64)
    found = index.select("terms", "ends").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in found.collect():  # at most one row per term of this pass
        counts[row["term"]] = row["n"]
    shared.destroy()
    return counts


def search(index: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The ``k`` documents of an index that score highest for each query, as far as they score above 0.

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``. Equal scores
    rank by ascending id, a missing id last. A document scores, for each term of
    the query and as often as the query repeats it, the term's rarity times a
    share that grows with its occurrences and shrinks with the document's
    length. A NULL query or one without terms has no results; a repeated query
    row has its own. Queries are answered in passes of bounded size.
    """
    spark = in_light_batches(index).sparkSession
    docs, tokens = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).head()
    kind = queries.schema[item_id].dataType.simpleString()
    answers = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for rows in _passes(queries.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))):
        counted = [np.unique(np.concatenate([word_hashes(data, starts, GAP)[0] for data, starts in text_blocks(
            pa.array([row["text"]]))]), return_counts=True) for row in rows]
        terms = np.unique(np.concatenate([t for t, _ in counted]))
        held = _document_frequencies(index, terms)
        weights = np.array([floor(1000 * log((2 * docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        asked = spark.sparkContext.broadcast([(t, n * weights[np.searchsorted(terms, t)]) for t, n in counted])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked.value)
            for batch in batches:
                for row in batch.to_pylist():
                    shard = Shard(row, docs, tokens)
                    for q, (terms, weights) in enumerate(asked.value):
                        ids, scores = best[q]
                        more = shard.search(terms, weights, k, int(scores[-1]) if len(scores) == k else 1)
                        if len(more[0]):
                            best[q] = _best(np.append(ids, more[0]), np.append(scores, more[1]), k)
            sizes = [len(ids) for ids, _ in best]
            if any(sizes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([i for i, _ in best])),
                     pa.array(np.concatenate([s for _, s in best]))], ["query", "doc_id", "score"])

        found = index.drop("docs", "tokens").mapInArrow(run, "query long, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"query long, item_id {kind}")
        answers.append(stage(found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"), "answers"))
        asked.destroy()
    return reduce(DataFrame.unionByName, answers[1:] or answers)
