"""Jobs over a folder of tables: each reads ``<folder>/documents.parquet`` whole and returns a digest.

The operators' own outputs (token ids, texts, spans) stay in their modules;
these jobs reduce them to one row per document or piece, fit for comparison
between runs and for joining back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import (
    exact_dedup,
    licenses,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    ranked_search,
    repeated_passages,
    sharding,
    token_counts,
    toxicity,
)
from sitepulse.llm.tokens import tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.cut_documents(_documents(spark, folder), tokenizer_path(TOKENIZER))
    return packing.packed_digest(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_path(TOKENIZER))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_dedup.duplicate_groups(_documents(spark, folder))


def held_out() -> Column:
    """Whether a document's label is kept from training, so that accuracy can be measured: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    """A toxicity model of ``docs``, trained on the labels that are not held out."""
    return toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, and whether its label was held out from training."""
    docs = _documents(spark, folder).select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    return personal_data.digest(_documents(spark, folder))


def near_duplicates_by_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to: four-word n-grams, similarity 0.85 or more."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), size=4, percent=85)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of 50 bytes or more that an earlier one holds."""
    rows = repeated_passages.remove_repeats(_documents(spark, folder))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document, with texts labelled as good for trusted ones."""
    docs = _documents(spark, folder).select("doc_id", "text")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    ratios = quality.log_ratios(quality.with_trusted(docs, good), F.col("trusted"))
    return quality.measure(docs, ratios).select("doc_id", "quality.*").drop("score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.taken_words(_documents(spark, folder), mixing.word_count("text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices found in the documents, with coverage and position."""
    return licenses.find_licenses(_documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each item of ``benchmark.parquet``."""
    index = ranked_search.build_index(_documents(spark, folder))
    return ranked_search.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal size, a row counting 8 bytes more than its text."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    placed = sharding.shard_by_size(_documents(spark, folder), size, shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
