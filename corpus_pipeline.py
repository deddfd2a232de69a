"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed pieces. Stages
write Parquet under the session's ``spark.checkpoint.dir`` and the next one
reads it, so a run can lose executors at any time without starting over.

    from corpus_pipeline import run
    pieces = run(spark, "/data/corpus")  # reads documents.parquet and labels.parquet there
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import exact_dedup, mixing, near_duplicates, packing, toxicity
from sitepulse.llm.batches import in_light_batches
from sitepulse.llm.queries import toxicity_model
from sitepulse.llm.tokens import tokenizer_path
from sitepulse.plans.storage import stage

TOKENIZER = "byte_bpe_50k.json"
#: Text that Spark hands to a Python worker at once, about.
BATCH_BYTES = 4 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches the threshold."""
    # The session's first stage sets the size of batches for all: executors hold several of them at once.
    scored = toxicity.score_texts(in_light_batches(docs, BATCH_BYTES), toxicity_model(spark, docs, sf_dir), into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word n-grams, similarity 0.8 or more."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks for."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and say where each piece lies in the training sequences."""
    pieces = packing.cut_documents(docs, tokenizer_path(TOKENIZER))
    return packing.packed_digest(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
