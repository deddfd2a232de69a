"""What happened to stored pages and facts after they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.html import page_type_of
from sitepulse.functions.text import normalize_title
from sitepulse.operators.warehouse import STAR_FACTS_SQL


def page_dimension_history(pages: DataFrame, scrapes: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The versions of each stored page whose scraped title, URL or type changed later.

    The dimension never updates its rows, so the stored row is version 1. Each
    later successful scrape of its URL that differs from the version before it
    starts a new one; a scrape without a title leaves the title as it was.
    """
    stored = pages.select("page_id", F.col("date_added").alias("valid_from"), "page_title", "page_url", "page_type")
    seen = scrapes.where(F.col("final_url").isNotNull()).select(
        "url", "scraped_at", normalize_title("page_title", cfg.suffix).alias("new_title"), "final_url",
        page_type_of("metadata").alias("new_type"))
    later = stored.join(seen, (F.col("page_url") == F.col("url")) & (F.col("scraped_at") > F.col("valid_from"))).select(
        "page_id", F.col("scraped_at").alias("valid_from"), F.col("new_title").alias("page_title"),
        F.col("final_url").alias("page_url"), F.col("new_type").alias("page_type")).distinct()
    by_page = Window.partitionBy("page_id").orderBy("valid_from")
    values = F.struct("page_title", "page_url", "page_type")
    states = stored.unionByName(later).withColumn("page_title", F.last("page_title", ignorenulls=True).over(by_page))
    changed = states.withColumn("_before", F.lag(values).over(by_page)).where(
        F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    versions = changed.select(
        "page_id", F.row_number().over(by_page).alias("version"), "page_title", "page_url", "page_type", "valid_from",
        F.lead("valid_from").over(by_page).alias("valid_to"))
    return versions.where((F.col("version") > 1) | F.col("valid_to").isNotNull())


def fact_freshness(marks: DataFrame, hits: DataFrame) -> DataFrame:
    """Per fact and date the load that last wrote it, and the hits of that date that arrived later.

    Any later hit may change a fact, so such dates are worth loading again.
    """
    covered = marks.where(F.col("window_start") <= F.col("window_end")).select(
        F.col("table_name").alias("fact"), F.explode(F.sequence("window_start", "window_end")).alias("date"),
        F.struct("date_added", "load_id").alias("load"))
    last = covered.groupBy("fact", "date").agg(F.max("load").alias("load")).select(
        "fact", "date", F.col("load.load_id").alias("load_id"), F.col("load.date_added").alias("loaded_at"))
    times = last.select("date", "loaded_at").distinct()
    late = (hits.select("hit_id", "date", "received_at").join(times, "date")
            .where(F.col("received_at") > F.col("loaded_at"))
            .groupBy("date", "loaded_at").agg(F.count_distinct("hit_id").alias("n")))
    return last.join(late, ["date", "loaded_at"], "left").select(
        "fact", "date", "load_id", "loaded_at", F.coalesce("n", F.lit(0)).alias("late_hits"))


def reload_late_facts(stored: DataFrame, fresh: DataFrame, freshness: DataFrame) -> DataFrame:
    """Fact rows in long form, renewed for every fact and date that gained hits after its last load.

    ``stored`` are the rows as they are and ``fresh`` those that today's hits
    give. ``reloaded`` tells the renewed rows from those left alone, which stay
    as they are, repeats included.
    """
    stale = freshness.where(F.col("late_hits") > 0).select("fact", "date")
    columns = ["fact", "page_id", "date", "k1", "k2", "k3", "k4", "value"]
    return (stored.join(stale, ["fact", "date"], "left_anti").select(*columns, F.lit(False).alias("reloaded"))
            .unionByName(fresh.join(stale, ["fact", "date"], "left_semi").select(*columns, F.lit(True).alias("reloaded"))))


def fact_audit(stored: DataFrame, fresh: DataFrame, freshness: DataFrame) -> DataFrame:
    """Every fact key whose stored rows are not what today's hits give, with the first fault that applies.

    ``fresh`` are the right rows, of which those on dates that ``freshness``
    lists for their fact count. Faults are ``missing`` (no stored row),
    ``surplus`` (no right row), ``repeated`` (several stored rows) and ``value``.
    ``stored_value`` is the sum over the stored rows, as a report would show it.
    """
    keys = ["fact", "page_id", "date", "k1", "k2", "k3", "k4"]
    right = fresh.join(freshness.select("fact", "date").distinct(), ["fact", "date"], "left_semi")
    # One aggregation instead of a join, so that missing keys match each other.
    both = stored.select(*keys, F.col("value").alias("stored"), F.lit(None).cast("long").alias("right")).unionByName(
        right.select(*keys, F.lit(None).cast("long").alias("stored"), F.col("value").alias("right")))
    found = both.groupBy(*keys).agg(
        F.count("stored").alias("stored_rows"), F.sum("stored").alias("stored_value"), F.max("right").alias("right_value"))
    fault = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("right_value").isNull(), "surplus")
             .when(F.col("stored_rows") > 1, "repeated").when(F.col("stored_value") != F.col("right_value"), "value"))
    return found.withColumn("fault", fault).where("fault is not null").select(
        *keys, "fault", "stored_rows", "stored_value", "right_value")


# DuckDB statements of the reports; the tests compare against them.
PAGE_DIMENSION_HISTORY_SQL = """
WITH states AS (
  SELECT page_id, date_added AS valid_from, page_title, page_url, page_type FROM warehouse_pages
  UNION
  SELECT p.page_id, s.scraped_at, replace(s.page_title, ' - Acme', ''), s.final_url,
         CASE WHEN lower(s.metadata) LIKE '%article%' THEN 'Article'
              WHEN lower(s.metadata) LIKE '%report%' THEN 'Report' ELSE '' END
  FROM warehouse_pages p JOIN page_scrapes s ON s.url = p.page_url AND s.scraped_at > p.date_added
  WHERE s.final_url IS NOT NULL
), filled AS (
  SELECT page_id, valid_from, page_url, page_type,
         last_value(page_title IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY valid_from) AS page_title
  FROM states
), changed AS (
  SELECT *, row_number() OVER w AS rn, lag(page_title) OVER w AS t, lag(page_url) OVER w AS u, lag(page_type) OVER w AS y
  FROM filled WINDOW w AS (PARTITION BY page_id ORDER BY valid_from)
), versions AS (
  SELECT page_id, CAST(row_number() OVER w AS INTEGER) AS version, page_title, page_url, page_type, valid_from,
         lead(valid_from) OVER w AS valid_to, count(*) OVER (PARTITION BY page_id) AS n
  FROM changed
  WHERE rn = 1 OR page_title IS DISTINCT FROM t OR page_url IS DISTINCT FROM u OR page_type IS DISTINCT FROM y
  WINDOW w AS (PARTITION BY page_id ORDER BY valid_from)
)
SELECT * EXCLUDE (n) FROM versions WHERE n > 1
"""

FACT_FRESHNESS_SQL = """
WITH covered AS (
  SELECT table_name AS fact, CAST(unnest(generate_series(window_start, window_end, INTERVAL 1 DAY)) AS DATE) AS date,
         load_id, date_added
  FROM load_marks
), last AS (
  SELECT DISTINCT ON (fact, date) fact, date, load_id, date_added AS loaded_at
  FROM covered ORDER BY fact, date, date_added DESC, load_id DESC
)
SELECT fact, date, load_id, loaded_at,
       (SELECT count(DISTINCT hit_id) FROM hits h WHERE h.date = last.date AND h.received_at > last.loaded_at) AS late_hits
FROM last
"""

FACT_AUDIT_SQL = f"""
WITH fresh AS (
  SELECT * FROM ({STAR_FACTS_SQL}) SEMI JOIN (SELECT fact, date FROM ({FACT_FRESHNESS_SQL})) USING (fact, date)
), s AS (
  SELECT fact, page_id, date, k1, k2, k3, k4, count(*) AS stored_rows, CAST(sum(value) AS BIGINT) AS stored_value
  FROM stored_facts GROUP BY ALL
), j AS (
  SELECT coalesce(s.fact, r.fact) AS fact, coalesce(s.page_id, r.page_id) AS page_id, coalesce(s.date, r.date) AS date,
         coalesce(s.k1, r.k1) AS k1, coalesce(s.k2, r.k2) AS k2, coalesce(s.k3, r.k3) AS k3, coalesce(s.k4, r.k4) AS k4,
         coalesce(stored_rows, 0) AS stored_rows, stored_value, r.value AS right_value
  FROM s FULL JOIN fresh r ON s.fact = r.fact AND s.page_id = r.page_id AND s.date = r.date
    AND s.k1 IS NOT DISTINCT FROM r.k1 AND s.k2 IS NOT DISTINCT FROM r.k2
    AND s.k3 IS NOT DISTINCT FROM r.k3 AND s.k4 IS NOT DISTINCT FROM r.k4
)
SELECT fact, page_id, date, k1, k2, k3, k4,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN right_value IS NULL THEN 'surplus'
            WHEN stored_rows > 1 THEN 'repeated' ELSE 'value' END AS fault, stored_rows, stored_value, right_value
FROM j WHERE stored_rows <> 1 OR right_value IS NULL OR stored_value <> right_value
"""
