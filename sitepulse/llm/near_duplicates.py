"""Texts whose sets of word n-grams are nearly equal, by a prefix-filtered similarity join.

Two sets link when their Jaccard similarity reaches a threshold. Order every
set from rare to frequent n-grams: two sets that link must then share an
n-gram within their first few, so only these prefixes are joined. A pair is
dropped unless its lengths, the positions of the shared n-gram and the
division of both sets into classes still allow enough overlap, and each pair
that remains is verified once on the whole sets.

Equal sets are one node. Links are looked for in two steps, so that a large
group of near copies does not cost a pair for each two of its members: first
every member of an n-gram's list is compared with the list's member that has
the fewest rare n-grams before it, then only members that are still in
different groups are compared with each other. No link between different
groups is lost, so the groups are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import repeat_filter as rf
from sitepulse.llm.batches import in_small_batches
from sitepulse.llm.shingles import mix, shingle_sets
from sitepulse.operators.components import components
from sitepulse.plans.storage import stage

#: Counters of n-gram frequency; n-grams that share one count as equally frequent.
COUNTERS = 1 << 20
_PARTS = 64
#: Classes into which the suffix filter divides a set.
CLASSES = 64


def _set_key(found: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([found.sum(dtype=np.uint64) * np.uint64(3) + np.bitwise_xor.reduce(found)
                                 + np.uint64(len(found))])).view(np.int64)[0])


def ngram_frequencies(docs: DataFrame, size: int) -> Broadcast:
    """How many texts hold the n-grams of each counter, over all texts (COUNTERS numbers)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for found in shingle_sets(batch.column("text"), size):
                np.add.at(counts, (found >> np.uint64(44)).astype(np.int64), np.uint32(1))
        parts = counts.reshape(_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint32).astype(np.uint64) for c in rows["counts"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})

    out = np.zeros((_PARTS, COUNTERS // _PARTS), np.uint64)
    sums = docs.select("text").mapInArrow(count, "part int, counts binary")
    for row in sums.groupBy("part").applyInPandas(add, "part int, counts binary").collect():  # _PARTS rows
        out[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    return docs.sparkSession.sparkContext.broadcast(np.minimum(out.ravel(), 0xFFFFFFFF).astype(np.uint32))


def _prefixes(docs: DataFrame, frequencies: Broadcast, size: int, percent: int) -> DataFrame:
    """Per text: id, node (key of its set), set size, the hashes of its prefix from rare to frequent, class sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequencies.value
        for batch in batches:
            nodes, sizes, heads, classes = [], [], [], []
            for found in shingle_sets(batch.column("text"), size):
                n = len(found)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((found, often[(found >> np.uint64(44)).astype(np.int64)]))[:keep]
                nodes.append(_set_key(found) if n else None)
                sizes.append(n)
                heads.append(found[order].tobytes())
                parts = np.bincount((found & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
                classes.append(parts.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(heads, pa.binary()), pa.array(classes, pa.binary())],
                ["doc_id", "node", "n", "head", "classes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, node long, n long, head binary, classes binary")


def _postings(heads: DataFrame, repeated: Broadcast) -> DataFrame:
    """A row for each prefix n-gram that another set may hold too: gram, node, n, position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(h.as_py()) // 8 for h in batch.column("head")])
            grams = np.frombuffer(b"".join(h.as_py() for h in batch.column("head")), np.uint64)
            at = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            row = np.repeat(np.arange(len(sizes)), sizes)
            keep = rf.may_repeat(repeated.value, grams)
            row = pa.array(row[keep])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[keep].view(np.int64)), batch.column("node").take(row), batch.column("n").take(row),
                 pa.array(at[keep].astype(np.int64))], ["gram", "node", "n", "at"])
    return heads.select("node", "n", "head").mapInArrow(run, "gram long, node long, n long, at long")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for the first n-gram that two sets share."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n_a - F.col(f"{a}.at"), n_b - F.col(f"{b}.at"))  # shared n-grams from here on
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * most >= percent * (n_a + n_b)))


def _leads(percent: int) -> Column:
    """Whether a set can share this n-gram first with a set that is no smaller, and still link.

    The positional filter asks this of the smaller set of every pair, so texts
    that share a frequent template need not be paired to be told apart.
    """
    return (100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n")


def _pairs(left: DataFrame, right: DataFrame, condition: Column, percent: int) -> DataFrame:
    """Pairs of a left and a right set with a common n-gram, of which the smaller one leads."""
    sides = {"x": (left, "left"), "y": (right, "right")}
    x, y = (rows.withColumn("smaller", F.explode(F.when(_leads(percent), F.array(F.lit("left"), F.lit("right"))).otherwise(
        F.array(F.lit("right" if side == "left" else "left"))))).alias(name) for name, (rows, side) in sides.items())
    in_order = F.struct("x.n", "x.node") < F.struct("y.n", "y.node")
    return _ordered(x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.smaller") == F.col("y.smaller"))
                           & (in_order == (F.col("x.smaller") == "left")) & condition))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _suffix_filtered(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets may still overlap enough when each class is compared on its own.

    Two sets share at most the smaller number of n-grams in every class, so
    most pairs end here, before their sets are fetched.
    """
    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), "<u4").reshape(-1, CLASSES).astype(np.int64) for s in (a, b))
        most = np.minimum(x, y).sum(axis=1)
        return pd.Series((100 + percent) * most >= percent * (x.sum(axis=1) + y.sum(axis=1)))

    classes = heads.where("n > 0").groupBy("node").agg(F.first("classes").alias("classes"))
    both = (pairs.join(classes.withColumnsRenamed({"node": "a", "classes": "x"}), "a")
            .join(classes.withColumnsRenamed({"node": "b", "classes": "y"}), "b"))
    return both.where(may_link("x", "y")).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets overlap enough."""
    @F.pandas_udf("boolean")
    def links(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for left, right in zip(a, b):
            x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
            out.append((100 + percent) * shared >= percent * (len(x) + len(y)))
        return pd.Series(out, dtype=bool)

    with_sets = (pairs.join(sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b")
                 .join(sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a"))
    return with_sets.where(links("grams_a", "grams_b")).select("a", "b")


def _whole_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The whole sets of some nodes, one row per node: read off the texts again, as most sets are never needed."""
    wanted = _filter_of(nodes.select("node").unionAll(nodes.select("node")), nodes.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            nodes, grams = [], []
            sets = [s for s in shingle_sets(batch.column("text"), size) if len(s)]
            keys = np.array([_set_key(s) for s in sets], np.int64)
            for k in np.flatnonzero(rf.may_repeat(wanted.value, keys.view(np.uint64))):
                if keys[k] not in given:
                    given.add(keys[k])
                    nodes.append(int(keys[k]))
                    grams.append(sets[k].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(grams, pa.binary())],
                                             ["node", "grams"])
    found = docs.select("text").mapInArrow(run, "node long, grams binary").join(nodes, "node", "left_semi")
    sets = stage(found.groupBy("node").agg(F.first("grams").alias("grams")), "sets")
    wanted.destroy()
    return sets


def _filter_of(longs: DataFrame, n: int) -> Broadcast:
    segments = rf.filter_segments(n)
    read = rf.marker(lambda b: b.column(0).to_numpy().view(np.uint64), segments)
    return rf.merge_marks(longs.mapInArrow(read, rf.MARKS), segments)


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """Every row with its group of near duplicates.

    Two texts link when their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` hundredths. Columns: ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest id that links lead to. A
    text with fewer words counts as one n-gram; one without words (or NULL)
    has an empty set and is a group of its own. Rows without an id take the
    smallest id of their group, NULL if it has none. Repeated rows stay, and
    other columns are ignored.
    """
    docs = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    frequencies = ngram_frequencies(docs, size)
    heads = stage(_prefixes(docs, frequencies, size, percent), "prefixes")
    frequencies.destroy()
    # One row per node would need a shuffle of the prefixes; a task drops only the copies it holds itself.
    n_grams = heads.agg(F.sum(F.length("head") / 8)).head()[0] or 0
    segments = rf.filter_segments(int(n_grams))
    flat = lambda b: np.frombuffer(b"".join(dict(zip(b.column("node").to_pylist(), b.column("head").to_pylist()))
                                            .values()), np.uint64)
    repeated = rf.merge_marks(heads.select("node", "head").mapInArrow(rf.marker(flat, segments), rf.MARKS), segments)
    postings = stage(_postings(heads, repeated).distinct(), "postings")
    repeated.destroy()
    lists = postings.groupBy("gram").agg(F.min(F.struct("at", "n", "node")).alias("hub"), F.count("*").alias("members"),
                                          F.max(_leads(percent)).alias("leads"))
    # Most n-grams of exact copies end here: they belong to one set only.
    postings = stage(postings.join(lists.where("members > 1 and leads").select("gram", "hub"), "gram"), "postings")
    to_hub = postings.select(F.struct("node", "n", "at").alias("x"), F.col("hub").alias("y")).where(
        (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent))
    first = stage(_suffix_filtered(_ordered(to_hub), heads, percent), "pairs")
    sets = _whole_sets(docs, _ends(first), size)
    links = stage(_verified(first, sets, percent), "links")

    groups = components(links)
    member = stage(postings.join(groups, "node", "left").select(
        "gram", "node", "n", "at", F.coalesce("component", "node").alias("group")), "postings")
    mixed = member.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                       F.min_by("group", F.struct("at", "n", "node")).alias("main")).where("low < high")
    member = member.join(mixed.select("gram", "main"), "gram")
    apart = (F.col("x.group") != F.col("y.group")) & (
        (F.col("y.group") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
    rest = _pairs(member.where("group != main"), member, apart & _may_link("x", "y", percent), percent)
    rest = stage(_suffix_filtered(rest.join(first, ["a", "b"], "left_anti"), heads, percent), "pairs")
    more = _verified(rest, _whole_sets(docs, _ends(rest), size), percent)
    groups = components(links.unionByName(more))

    keyed = heads.select("doc_id", "node", "n").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    ids = keyed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (keyed.join(ids, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest id.

    Rows are told apart by a number of their own, so ids may be missing or
    repeated: of rows that share the smallest id one stays, and a row without
    an id stays only if its whole group has none.
    """
    docs = stage(docs.withColumn("_near_row", F.monotonically_increasing_id()), "documents")
    place = F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), F.col("_near_row").alias("row"))
    groups = near_duplicate_groups(docs.select(place.alias("place"), F.col(text).alias("text")), size, percent,
                                   "text", "place")
    gone = groups.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias("_near_row"))
    return docs.join(gone, "_near_row", "left_anti").drop("_near_row")
