"""Shards of nearly equal size, by ranges of a key between sampled splitters.

Every row has a size and a key, by default a hash of its text, so that equal
texts lie next to each other. A sample of keys, drawn by size, gives splitters
that cut the keys into many small ranges of about equal size. The ranges' exact
sizes are then added up: a range that came out too large (one text with very
many copies, say) is subdivided, and consecutive ranges go to one shard until it
has its share. Equal texts share a shard unless they had to be subdivided.

All of it is DataFrame work. Rows are numbered within their small range, and
only one row per range is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.plans.storage import stage

#: Ranges per shard, about. A shard's size is off by about one range at most.
RANGES = 256
#: Sampled keys per range, about.
SAMPLES = 8
#: A range may have so many times its share before it is subdivided.
SLACK = 2


def splitters(keyed: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the rows into about ``ranges`` ranges of equal size; fewer where keys repeat.

    A row is drawn once for every ``total / (ranges * SAMPLES)`` of its size, and
    once more by chance for the rest of it, so the sample holds about
    ``ranges * SAMPLES`` keys however many rows there are.
    """
    step = max(1.0, total / (ranges * SAMPLES))
    chance = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    sample = (keyed.select("key", F.floor(F.col("size") / step + chance).alias("drawn")).where("drawn > 0")
              .groupBy("key").agg(F.sum("drawn").alias("drawn")))
    # The sample is bounded, so one task may order it.
    ordered = sample.withColumn("until", F.sum("drawn").over(Window.orderBy("key")))
    cuts = ordered.groupBy(F.floor(F.col("until") / SAMPLES).alias("range")).agg(F.min("key").alias("key"))
    return sorted(row["key"] for row in cuts.collect())


def range_of(key: str, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are not above the key, by binary search."""
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    table = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")  # a constant once Spark has planned it
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= F.col(key), at + step).otherwise(at))


def shard_by_size(docs: DataFrame, size: Column, shards: int, text: str = "text", doc_id: str = "doc_id",
                  ranges: int = RANGES) -> DataFrame:
    """One row per input row with its place: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Shards are numbered from 0 to ``shards`` - 1 and slots from 0 in each shard,
    without gaps. ``size`` must not be negative; NULL counts as 0. A NULL text counts as
    empty. Ids are only carried, so they may be missing or repeated, and repeated
    rows stay. No row is divided, so a row larger than a shard's share makes its
    shard larger. An empty table gives an empty result; other columns are ignored.
    """
    whole = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    keyed = stage(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.crc32(whole).alias("text_crc32"), F.xxhash64(whole).alias("key"),
        F.monotonically_increasing_id().alias("row")), "shard-keys")
    total = keyed.agg(F.sum("size")).head()[0] or 0
    cuts = splitters(keyed, total, shards * ranges)
    ranged = keyed.withColumn("range", range_of("key", cuts))

    most = max(1, SLACK * total // (shards * ranges))
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / most).alias("parts"))
    # Both small tables have a row per range or part, of which there are about ``shards * ranges``.
    divided = stage(ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.greatest("parts", F.lit(1)))).drop("parts"), "shard-ranges")
    cells = divided.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
    before = Window.orderBy("range", "part")
    middle = F.sum("held").over(before) - F.col("held") / 2
    placed = cells.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"))
    inside = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("range", "part", "shard", F.coalesce(F.sum("rows").over(inside), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id", "row"))
    return divided.withColumn("number", number).join(F.broadcast(placed), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
