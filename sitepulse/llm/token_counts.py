"""Token counts of whole texts by a two-tier lookup on the map side.

A text is cut into pre-tokens, and each pre-token's token count is looked up:
first in a broadcast table of frequent pre-tokens, then in the worker's own
memory of those it met before. Only what neither holds is encoded. No
pre-token is ever shuffled.

The frequent table comes from the tokenizer itself: its vocabulary lists the
most frequent pieces of the text it was made from, so every vocabulary entry
that is a pre-token of its own is in the table. Its size is that of the
vocabulary, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.batches import in_small_batches
from sitepulse.llm.tokens import Encoder, load_tokenizer

#: Pre-tokens a worker remembers before it starts afresh from the frequent ones.
MEMORY = 1_000_000

# The byte-level split for texts of settled characters; the signs in NUMBER are numbers that Python's \w holds.
NUMBER = "0-9²³¹¼½¾"
PRE_TOKEN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W_{NUMBER}]+| ?[{NUMBER}]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def frequent_lengths(encoder: Encoder) -> dict[str, int]:
    """Token counts of the vocabulary entries that are whole pre-tokens; empty for other kinds of tokenizer."""
    table = {}
    for raw in (encoder.ranks if encoder.fast else ()):
        piece = raw.decode("utf-8", "ignore")
        if piece.encode() == raw and encoder.is_plain(piece) and PRE_TOKEN.fullmatch(piece):
            table[piece] = len(encoder.fast.encode_ordinary(piece))
    return table


class PreTokenLengths(dict):
    """Token counts by pre-token; encodes and remembers those it lacks."""

    def __init__(self, encoder: Encoder, frequent: dict[str, int]):
        super().__init__(frequent)
        self.encoder, self.frequent = encoder, frequent

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
            self.update(self.frequent)
        n = self[piece] = len(self.encoder.fast.encode_ordinary(piece))
        return n

    def count(self, text: str) -> int:
        if self.encoder.is_plain(text):
            return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))
        return len(self.encoder.by_library(text))


_WORKER: dict[int, PreTokenLengths] = {}


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file. Columns:
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens). A NULL text counts as empty (0 bytes, 0 tokens); rows
    that repeat stay; other columns are ignored.
    """
    spark = docs.sparkSession
    content = load_tokenizer(spark, tokenizer)
    shared = spark.sparkContext.broadcast((content, frequent_lengths(Encoder(content))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value[0])
        if key not in _WORKER:  # kept while the worker lives
            _WORKER.clear()
            _WORKER[key] = PreTokenLengths(Encoder(shared.value[0]), shared.value[1])
        lengths = _WORKER[key]
        for batch in batches:
            counts = pa.array([lengths.count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
