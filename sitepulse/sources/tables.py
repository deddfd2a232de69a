"""Declared schemas and readers of the load's input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reading with the declared schema (instead of inferring it) keeps types stable
across files and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HITS_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("page_referrer", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("engagement_sec", T.DecimalType(12, 2)),
    T.StructField("received_at", T.TimestampNTZType()),
])

PAGE_HTML_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

REFERRAL_SITES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("media_subtype", T.StringType()),
])

FIELD_LIST_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
])

DIM_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("icon", T.IntegerType()),
    T.StructField("date_added", T.TimestampNTZType()),
])

LOAD_MARKS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("date_added", T.TimestampNTZType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("rows_written", T.LongType()),
])

PAGE_SCRAPES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

# Fact rows written by earlier loads, in one long form.
STORED_FACTS_SCHEMA = T.StructType([
    T.StructField("fact", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(k, T.StringType()) for k in ("k1", "k2", "k3", "k4")],
    T.StructField("value", T.LongType()),
    T.StructField("date_added", T.TimestampNTZType()),
])

# Hand-kept list of the pages that belong to each campaign.
CAMPAIGN_PAGES_SCHEMA = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("page_url", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "hits": HITS_SCHEMA,
    "page_html": PAGE_HTML_SCHEMA,
    "referral_sites": REFERRAL_SITES_SCHEMA,
    "field_list": FIELD_LIST_SCHEMA,
    "warehouse_pages": DIM_PAGE_SCHEMA,
    "load_marks": LOAD_MARKS_SCHEMA,
    "page_scrapes": PAGE_SCRAPES_SCHEMA,
    "stored_facts": STORED_FACTS_SCHEMA,
    "campaign_pages": CAMPAIGN_PAGES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a hand-kept sheet (referral lookup, field list) exported as CSV with a header row.

    The declared schema is enforced, so a sheet edited by hand cannot change
    column types; empty cells are NULL.
    """
    return spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "PERMISSIVE").csv(path)


class Tables:
    """The input tables of one load, read lazily from one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
