"""Telling where rows are read whether their key may be in a long list, so that only those rows are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that mark the listed keys' hashes: 16 MB, whatever the number of keys.
KEY_BITS = 1 << 27


def split_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in ``keys``, and those whose key surely is not.

    The first part holds every row of a listed key and, by equal hashes, a few
    others. A NULL key is a key like any other.
    """
    at = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(KEY_BITS)) + 1
    part, bit = F.bitmap_bucket_number(at), F.bitmap_bit_position(at)
    marks = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = rows.withColumn("_part", part).join(F.broadcast(marks), "_part", "left")
    listed = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return marked.where(listed).drop("_part", "_bits"), marked.where(~listed).drop("_part", "_bits")
