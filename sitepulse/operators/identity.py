"""Which titles and URLs belong to one page, although it was renamed or moved.

A hit says that a URL carried a title, and a scrape says where a URL led and
which title was found there. Titles and URLs that such links connect, over any
number of steps, are one page. Its key is its lowest URL, so it stays the same
until an even lower one appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.text import normalize_title, prefixed_url
from sitepulse.operators.components import components
from sitepulse.operators.hits import dedup_hits, is_event
from sitepulse.plans.storage import stage

# Nodes are texts with a mark in front, so that a page's lowest node is its lowest URL.
_URL, _TITLE = "0", "1"


def page_address(url: Column | str) -> Column:
    """A URL without its query string."""
    return F.substring_index(url, "?", 1)


def _url_node(url: Column) -> Column:
    return F.concat(F.lit(_URL), page_address(url))


def _title_node(title: str, cfg: SiteConfig) -> Column:
    clean = normalize_title(title, cfg.suffix)
    says_nothing = [t.replace(cfg.suffix, "") for t in cfg.excluded_titles]
    return F.when(~clean.isin(says_nothing), F.concat(F.lit(_TITLE), clean))


def page_names(hits: DataFrame, scrapes: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every URL and every linked title (``node``) with the lowest node of its page (``page``)."""
    seen = prefixed_url("page_url", cfg.url_prefix)
    pairs = [hits.select(_url_node(seen).alias("a"), _title_node("page_title", cfg).alias("b")),
             scrapes.select(_url_node(F.col("url")).alias("a"), _url_node(F.col("final_url")).alias("b")),
             scrapes.select(_url_node(F.col("final_url")).alias("a"), _title_node("page_title", cfg).alias("b"))]
    # Hits name the same few pages over and over, so each source is reduced before they meet.
    links = stage(pairs[0].distinct().unionByName(pairs[1].distinct()).unionByName(pairs[2].distinct()), "page-links")
    joined = components(links.where("a is not null and b is not null"))
    urls = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).where(
        F.col("node").startswith(_URL)).distinct()
    alone = urls.join(joined, "node", "left_anti")
    return joined.select("node", F.col("component").alias("page")).unionByName(
        alone.select("node", F.col("node").alias("page")))


def page_identity(hits: DataFrame, scrapes: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per URL: ``page_url``, ``page_key``, ``n_urls``, ``n_titles``, ``views``.

    The last three belong to the page: its URLs, its titles, and the page views
    on any of its URLs under whatever title. A missing title, or one that says
    nothing about the page, links nothing.
    """
    names = stage(page_names(hits, scrapes, cfg), "page-names")
    is_url = F.col("node").startswith(_URL)
    viewed = dedup_hits(hits.where(is_event(cfg.page_view_event) & F.col("page_url").isNotNull()))
    views = viewed.groupBy(_url_node(prefixed_url("page_url", cfg.url_prefix)).alias("node")).agg(F.count("*").alias("views"))
    pages = names.join(views, "node", "left").groupBy("page").agg(
        F.count_if(is_url).alias("n_urls"), F.count_if(~is_url).alias("n_titles"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"))
    return names.where(is_url).join(pages, "page").select(
        F.substring("node", 2, 1 << 30).alias("page_url"), F.substring("page", 2, 1 << 30).alias("page_key"),
        "n_urls", "n_titles", "views")


def kept_page_ids(dimension: DataFrame, identity: DataFrame) -> DataFrame:
    """For every row of the page dimension the id that its page keeps: ``page_id``, ``kept_id``, ``n_pages``.

    Rows are one page if they share an address or a page key; the lowest id
    stays. A row without a URL is a page of its own. ``n_pages`` counts the rows.
    """
    keys = identity.select(F.col("page_url").alias("address"), "page_key")
    rows = dimension.select("page_id", page_address("page_url").alias("address")).join(keys, "address", "left").select(
        "page_id", F.coalesce("page_key", "address").alias("page"))
    known = rows.where("page is not null")
    pages = known.groupBy("page").agg(F.min("page_id").alias("kept_id"), F.count("*").alias("n_pages"))
    alone = rows.where("page is null").select("page_id", F.col("page_id").alias("kept_id"), F.lit(1).cast("long").alias("n_pages"))
    return known.join(pages, "page").select("page_id", "kept_id", "n_pages").unionByName(alone)


def merge_page_facts(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """Stored fact rows in long form, under the kept ids and summed where they meet.

    Rows that are equal in all columns count once. Ids that the dimension lacks
    stay, with ``n_pages`` 0.
    """
    keys = ["fact", "page_id", "date", "k1", "k2", "k3", "k4"]
    moved = stored.distinct().join(kept, "page_id", "left").withColumn("page_id", F.coalesce("kept_id", "page_id"))
    return moved.groupBy(*keys).agg(F.sum("value").alias("value"), F.coalesce(F.max("n_pages"), F.lit(0)).alias("n_pages"))
