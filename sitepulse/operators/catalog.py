"""The catalogue of tracked pages and their scraped metadata.

``page_catalog`` picks the on-site (title, URL) pairs with enough views in a
window; ``page_html_latest`` attaches each page's latest usable stored fetch;
``page_metadata`` reads title, program and keywords out of that HTML, types
the page and keeps one row per title. The catalogue is the page set every
daily report is restricted to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions import html as H
from sitepulse.functions.text import matches, normalize_title, prefixed_url
from sitepulse.operators.hits import WINDOW_HITS_SQL, dedup_whole_hits, is_event


def _title_allowed(cfg: SiteConfig) -> F.Column:
    t = F.col("page_title")
    return t.isNotNull() & ~t.isin(list(cfg.excluded_titles))


def page_views_by_title_url(window_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG,
                            onsite_only: bool = True) -> DataFrame:
    """Views per exact (title, URL) pair of allowed titles (before the threshold).

    Re-delivered copies of a hit count once. Titles, URLs and events are
    tested first, so only page views that may count are shuffled; a pair
    without views has no row.
    """
    keep = _title_allowed(cfg) & F.col("page_url").isNotNull() & is_event(cfg.page_view_event)
    if onsite_only:
        keep = keep & matches("page_url", cfg.site_url_pattern) & ~matches("page_url", cfg.excluded_url_pattern)
    return (dedup_whole_hits(window_hits.where(keep))
            .groupBy("page_title", "page_url")
            .agg(F.count("*").alias("views")))


def page_catalog(window_hits: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """On-site (title, URL) pairs with at least ``min_catalog_views`` views.

    Output: ``page_title`` (suffix removed), ``page_url`` (``http://`` +
    URL), ``views``. Several rows may share a normalised title.
    """
    pairs = page_views_by_title_url(window_hits, cfg, onsite_only=True)
    return (pairs.where(F.col("views") >= cfg.min_catalog_views)
            .select(normalize_title("page_title", cfg.suffix).alias("page_title"),
                    prefixed_url("page_url", cfg.url_prefix).alias("page_url"),
                    "views"))


def latest_usable_fetch(page_html: DataFrame) -> DataFrame:
    """Per URL, the latest fetch with status 200 and HTML (url, fetched_at, html)."""
    ok = page_html.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    # Times are compared before any HTML moves; repeated rows of one fetch give one.
    latest = ok.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return ok.select("url", "fetched_at", "html").join(latest, ["url", "fetched_at"]).dropDuplicates(
        ["url", "fetched_at"])


def page_html_latest(catalog: DataFrame, page_html: DataFrame) -> DataFrame:
    """Each catalogue row with its latest usable fetch (NULLs when none).

    Stored pages are first reduced to the catalogue's URLs (a semi-join), so
    fetches of untracked pages are never grouped or parsed.
    """
    urls = catalog.select(F.col("page_url").alias("url")).distinct()
    fetches = latest_usable_fetch(page_html.join(urls, "url", "left_semi"))
    joined = catalog.join(fetches, catalog["page_url"] == fetches["url"], "left")
    return joined.select(catalog["page_title"], catalog["page_url"], catalog["views"],
                         fetches["fetched_at"], fetches["html"])


def describe_html(df: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG, html_col: str = "html") -> DataFrame:
    """Adds ``scraped_title``, ``block``, ``program``, ``metadata``, ``page_type``, ``icon``."""
    block = H.jsonld_block(html_col, cfg.jsonld_block_index)
    return (df.withColumn("scraped_title", H.head_title(html_col))
              .withColumn("block", block)
              .withColumn("program", H.article_section("block"))
              .withColumn("metadata", H.keywords_text("block"))
              .withColumn("page_type", H.page_type_of("metadata"))
              .withColumn("icon", H.icon_of("metadata")))


def keep_one_per_title(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per ``page_title``: most ``views``, then the lowest ``page_url``.

    ``min_by`` combines partially, so a title shared by many URLs never
    gathers its rows in one task.
    """
    order = F.struct((-F.col("views")).alias("nv"), F.col("page_url").alias("u"))
    picked = df.groupBy("page_title").agg(F.min_by(F.struct(*value_cols), order).alias("_r"))
    return picked.select("page_title", *[F.col(f"_r.{c}").alias(c) for c in value_cols])


METADATA_COLUMNS = ["page_url", "views", "program", "metadata", "page_type", "icon"]


def page_metadata(html_latest: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scraped title, program, keywords, type and icon; one row per title.

    The title is the page's own ``<title>`` when a usable fetch has one,
    otherwise the catalogue title, with the suffix removed either way.
    """
    described = describe_html(html_latest, cfg)
    titled = described.withColumn(
        "page_title", normalize_title(F.coalesce(F.col("scraped_title"), F.col("page_title")), cfg.suffix))
    return keep_one_per_title(titled, METADATA_COLUMNS)


def offsite_page_metadata(pairs: DataFrame, page_html: DataFrame,
                          cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Like ``page_metadata`` over all well-viewed pairs, typing other hosts as ``New Website``."""
    catalog = (pairs.where(F.col("views") >= cfg.min_catalog_views)
               .select(normalize_title("page_title", cfg.suffix).alias("page_title"),
                       prefixed_url("page_url", cfg.url_prefix).alias("page_url"), "views"))
    latest = page_html_latest(catalog, page_html)
    host = F.regexp_extract(F.col("page_url"), r"^http://([^/]*)", 1)
    onsite = F.coalesce(host == F.lit(cfg.site), F.lit(False))
    described = describe_html(latest, cfg)
    typed = (described
             .withColumn("page_title", normalize_title(
                 F.coalesce(F.col("scraped_title"), F.col("page_title")), cfg.suffix))
             .withColumn("program", F.when(onsite, F.col("program")))
             .withColumn("metadata", F.when(onsite, F.col("metadata")))
             .withColumn("page_type", F.when(onsite, F.col("page_type")).otherwise(F.lit("New Website")))
             .withColumn("icon", F.when(onsite, F.col("icon")).otherwise(F.lit(5)).cast("int")))
    return keep_one_per_title(typed, METADATA_COLUMNS)


def duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Normalised titles shared by several catalogue rows and the URL kept for each."""
    order = F.struct((-F.col("views")).alias("nv"), F.col("page_url").alias("u"))
    grouped = catalog.groupBy("page_title").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.min_by("page_url", order).alias("kept_url"),
        F.sum("views").alias("total_views"),
    )
    return grouped.where(F.col("n_urls") >= 2)


def catalogued(hits: DataFrame, page_set: DataFrame) -> DataFrame:
    """Hits (titles already normalised) whose title is in the page set.

    A semi-join: with adaptive execution the page set, which is small in
    practice, is broadcast once its measured size is known.
    """
    return hits.join(page_set.select("page_title").distinct(), "page_title", "left_semi")


# DuckDB statements of the catalogue chain for the default window; the tests
# compare the Spark results with them.
PAGE_CATALOG_SQL = f"""
SELECT replace(page_title, ' - Acme', '') AS page_title, 'http://' || page_url AS page_url, views
FROM (
  SELECT page_title, page_url, count(*) FILTER (WHERE event_name = 'page_view') AS views
  FROM ({WINDOW_HITS_SQL})
  WHERE page_title IS NOT NULL AND page_title NOT IN ('Page not found - Acme', '(not set)', '')
    AND page_url IS NOT NULL
    AND regexp_matches(page_url, 'acme.example') AND NOT regexp_matches(page_url, 'acme.example/people')
  GROUP BY page_title, page_url
) WHERE views >= 100
"""

PAGE_HTML_LATEST_SQL = f"""
WITH cat AS ({PAGE_CATALOG_SQL}),
latest AS (
  SELECT url, max(fetched_at) AS fetched_at, arg_max(html, fetched_at) AS html
  FROM page_html WHERE http_status = 200 AND html IS NOT NULL GROUP BY url
)
SELECT c.page_title, c.page_url, c.views, l.fetched_at, l.html
FROM cat c LEFT JOIN latest l ON c.page_url = l.url
"""

_SQL_HEAD = (r"regexp_extract(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), "
             r"'(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'), '(?is)<head\b[^>]*>(.*?)(?:</head\s*>|<body\b|$)', 1)")
_SQL_TITLE_RE = r"'(?is)<title\b[^>]*>(.*?)</title\s*>'"
SQL_HEAD_TITLE = (
    f"CASE WHEN regexp_matches({_SQL_HEAD}, {_SQL_TITLE_RE}) THEN "
    f"replace(replace(replace(replace(replace(regexp_extract({_SQL_HEAD}, {_SQL_TITLE_RE}, 1), "
    "'&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&') END"
)
SQL_BLOCK = (r"list_filter(regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), "
             r"'(?is)<script\b[^>]*>(.*?)</script\s*>', 1), lambda x: regexp_matches(x, 'schema.org'))")
SQL_PROGRAM = "nullif(regexp_extract(block, 'articleSection\":\"([^\"]+)\"', 1), '')"
SQL_KEYWORDS = r"""regexp_replace(regexp_replace(block, '(?s)^.*keywords":\[', ''), '(?s)\].*$', '')"""
SQL_PAGE_TYPE = ("CASE WHEN contains(lower(metadata), 'article') THEN 'Article' "
                 "WHEN contains(lower(metadata), 'report') THEN 'Report' ELSE '' END")
SQL_ICON = ("CAST(CASE WHEN contains(lower(metadata), 'article') THEN 4 "
            "WHEN contains(lower(metadata), 'report') THEN 1 ELSE 5 END AS INTEGER)")

HTML_TITLE_SQL = f"SELECT url, fetched_at, {SQL_HEAD_TITLE} AS title FROM page_html"
JSONLD_BLOCK_SQL = (f"SELECT url, fetched_at, {SQL_BLOCK}[2] AS block, "
                    f"CAST(coalesce(len({SQL_BLOCK}), 0) AS INTEGER) AS n_blocks FROM page_html")
PAGE_PROGRAM_SQL = f"SELECT url, fetched_at, {SQL_PROGRAM} AS program FROM ({JSONLD_BLOCK_SQL})"
PAGE_KEYWORDS_SQL = f"SELECT url, fetched_at, {SQL_KEYWORDS} AS metadata FROM ({JSONLD_BLOCK_SQL})"
PAGE_CLASSIFY_SQL = (f"SELECT url, fetched_at, {SQL_PAGE_TYPE} AS page_type, {SQL_ICON} AS icon "
                     f"FROM ({PAGE_KEYWORDS_SQL})")

PAGE_METADATA_SQL = f"""
WITH ph AS ({PAGE_HTML_LATEST_SQL}),
b AS (SELECT *, {SQL_HEAD_TITLE} AS scraped, {SQL_BLOCK}[2] AS block FROM ph),
m AS (SELECT *, replace(coalesce(scraped, page_title), ' - Acme', '') AS title, {SQL_PROGRAM} AS program,
             {SQL_KEYWORDS} AS metadata FROM b)
SELECT title AS page_title, page_url, views, program, metadata, {SQL_PAGE_TYPE} AS page_type, {SQL_ICON} AS icon
FROM m
QUALIFY row_number() OVER (PARTITION BY title ORDER BY views DESC, page_url) = 1
"""

DUPLICATE_TITLE_SQL = f"""
SELECT page_title, count(*) AS n_urls, first(page_url ORDER BY views DESC, page_url) AS kept_url,
       sum(views) AS total_views
FROM ({PAGE_CATALOG_SQL}) GROUP BY page_title HAVING count(*) >= 2
"""

PAGE_SAMPLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, page_title, page_url) AS INTEGER) AS rank,
       page_title, page_url, views
FROM ({PAGE_CATALOG_SQL}) ORDER BY views DESC, page_title, page_url LIMIT 5
"""

CATALOGUED_HITS_SQL = (
    f"SELECT * FROM (SELECT * REPLACE (replace(page_title, ' - Acme', '') AS page_title) FROM ({WINDOW_HITS_SQL})) "
    f"WHERE page_title IN (SELECT page_title FROM ({PAGE_METADATA_SQL}))"
)

CATALOGUED_PAGE_HITS_SQL = f"""
SELECT page_title, date, count(*) AS hits, count(*) FILTER (WHERE event_name = 'page_view') AS views
FROM ({CATALOGUED_HITS_SQL}) GROUP BY page_title, date
"""

_ALL_PAIRS_SQL = f"""
SELECT replace(page_title, ' - Acme', '') AS page_title, 'http://' || page_url AS page_url, views
FROM (
  SELECT page_title, page_url, count(*) FILTER (WHERE event_name = 'page_view') AS views
  FROM ({WINDOW_HITS_SQL})
  WHERE page_title IS NOT NULL AND page_title NOT IN ('Page not found - Acme', '(not set)', '')
    AND page_url IS NOT NULL
  GROUP BY page_title, page_url
) WHERE views >= 100
"""

OFFSITE_PAGE_TYPE_SQL = f"""
WITH cat AS ({_ALL_PAIRS_SQL}),
latest AS (
  SELECT url, max(fetched_at) AS fetched_at, arg_max(html, fetched_at) AS html
  FROM page_html WHERE http_status = 200 AND html IS NOT NULL GROUP BY url
),
ph AS (SELECT c.*, l.html FROM cat c LEFT JOIN latest l ON c.page_url = l.url),
b AS (SELECT *, {SQL_HEAD_TITLE} AS scraped, {SQL_BLOCK}[2] AS block,
             regexp_extract(page_url, '^http://([^/]*)', 1) = 'acme.example' AS onsite FROM ph),
m AS (SELECT *, replace(coalesce(scraped, page_title), ' - Acme', '') AS title, {SQL_KEYWORDS} AS metadata FROM b)
SELECT title AS page_title, page_url,
       CASE WHEN onsite THEN {SQL_PAGE_TYPE} ELSE 'New Website' END AS page_type,
       CASE WHEN onsite THEN {SQL_ICON} ELSE 5 END AS icon
FROM m
QUALIFY row_number() OVER (PARTITION BY title ORDER BY views DESC, page_url) = 1
"""
