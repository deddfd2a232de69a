"""Basic hit-table operators: de-duplication, date windows, normalised titles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.text import normalize_title
from sitepulse.operators.marks import split_by_key


def dedup_hits(hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``; re-delivered copies of an event are dropped.

    Copies are whole-row repeats, so which copy survives does not matter.
    Catalyst prunes unused columns through the de-duplicating aggregate, so
    the shuffle carries only what the caller reads. Copies are equal in every
    column, so filter first: only hits that a report needs are then shuffled.
    """
    return hits.dropDuplicates(["hit_id"])


def dedup_whole_hits(hits: DataFrame) -> DataFrame:
    """The same, for reports that keep every hit with its text columns.

    Ids are counted first, which shuffles nothing else; then only hits whose id
    may occur more than once are shuffled whole.
    """
    repeated = hits.groupBy("hit_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hit_id")
    likely, others = split_by_key(hits, repeated, "hit_id")
    return dedup_hits(likely).unionByName(others).select(*hits.columns)


def in_window(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "date") -> DataFrame:
    """Rows whose date lies in ``[start, end]``; a bound of None is open. Literal bounds reach the scan."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    return df if end is None else df.where(F.col(col) <= F.lit(end))


def with_normalized_title(df: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG,
                          col: str = "page_title") -> DataFrame:
    return df.withColumn(col, normalize_title(col, cfg.suffix))


def title_normalization(hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct non-NULL title with its suffix-free form."""
    titles = hits.select("page_title").where(F.col("page_title").isNotNull()).distinct()
    return titles.select("page_title", normalize_title("page_title", cfg.suffix).alias("normalized"))


def is_event(name: str) -> F.Column:
    return F.coalesce(F.col("event_name") == F.lit(name), F.lit(False))


def is_any_event(names: tuple[str, ...] | list[str]) -> F.Column:
    return F.coalesce(F.col("event_name").isin(list(names)), F.lit(False))


# DuckDB statements used by the tests. They state the default window
# (2025-01-01 to 2025-03-31) and site suffix literally.
DEDUP_HITS_SQL = "SELECT DISTINCT ON (hit_id) * FROM hits"
WINDOW_HITS_SQL = (
    "SELECT DISTINCT ON (hit_id) * FROM hits "
    "WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"
)
WINDOW_HITS_NORM_SQL = f"SELECT * REPLACE (replace(page_title, ' - Acme', '') AS page_title) FROM ({WINDOW_HITS_SQL})"
TITLE_NORMALIZE_SQL = (
    "SELECT DISTINCT page_title, replace(page_title, ' - Acme', '') AS normalized "
    "FROM hits WHERE page_title IS NOT NULL"
)
