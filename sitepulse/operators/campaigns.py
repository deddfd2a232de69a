"""Reports on the pages of campaigns, which may share pages.

A hit counts in every campaign that lists its page. Each of these hits is turned
into the cells it counts in, over all reports at once, so hits are read once
however many campaigns and reports there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.attribution import correct_attribution, correction_sql
from sitepulse.functions.text import prefixed_url
from sitepulse.operators.hits import is_any_event, is_event
from sitepulse.operators.identity import page_address
from sitepulse.operators.sessions import SESSIONIZED_HITS_SQL


def _cell(when: Column | bool, report: str, k1: Column | str, k2: Column | None = None, amount: Column | int = 1,
          unit: Column | None = None) -> Column:
    """What a hit adds to a report, NULL unless ``when`` holds; hits with the same ``unit`` add it only once."""
    text = lambda c: (F.lit(c) if isinstance(c, str) or c is None else c).cast("string")
    amount = F.lit(amount) if isinstance(amount, int) else amount
    cell = F.struct(F.lit(report).alias("report"), text(k1).alias("k1"), text(k2).alias("k2"),
                    text(unit).alias("unit"), amount.cast("decimal(20,2)").alias("amount"))
    return F.when(when, cell)


def campaign_report(session_hits: DataFrame, campaign_pages: DataFrame, lookup: DataFrame,
                    cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Traffic of each campaign's pages: ``campaign``, ``report``, ``k1``, ``k2``, ``value`` (above 0).

    Takes sessionised hits. Reports are ``metrics`` (views, users, seconds of
    engagement), ``sessions`` per corrected channel, ``conversions`` per
    corrected channel of the hit and event, ``social`` sessions per network,
    ``geography`` (views per country and region) and ``media`` (referral sessions
    per outlet of the lookup). A session counts in a campaign if one of its hits
    does, with the source of its first hit on any page.
    """
    pages = campaign_pages.select("campaign", "page_url").distinct()
    address = page_address(prefixed_url("page_url", cfg.url_prefix))
    hits = session_hits.withColumn("address", address).drop("page_url").join(
        pages.select("campaign", F.col("page_url").alias("address")), "address")
    outlets = lookup.groupBy(F.col("source").alias("session_source")).agg(
        F.collect_set(F.struct("media")).alias("outlets"))
    hits = hits.join(outlets, "session_source", "left").withColumn("referred_by", F.col("session_medium"))
    hits = correct_attribution(correct_attribution(hits, cfg), cfg, "session_source", "session_medium", "session_channel",
                               "session_referrer")
    view, session = is_event(cfg.page_view_event), F.col("session_id")
    cells = F.array(
        _cell(view, "metrics", "views"),
        _cell(F.col("user_id").isNotNull(), "metrics", "users", unit=F.col("user_id")),
        _cell(F.col("engagement_sec").isNotNull(), "metrics", "engagement_sec", amount=F.col("engagement_sec")),
        _cell(F.lit(True), "sessions", F.col("session_channel"), unit=session),
        _cell(is_any_event((cfg.form_event, cfg.download_event)), "conversions", F.col("channel"), F.col("event_name")),
        _cell(F.col("session_medium") == cfg.social_medium, "social", F.col("session_source"), unit=session),
        _cell(view, "geography", F.col("country"), F.col("region")))
    media = F.when(F.col("referred_by") == cfg.referral_medium, F.transform("outlets", lambda o: _cell(
        F.lit(True), "media", o["media"], unit=session)))
    counted = hits.select("campaign", F.explode(F.concat(cells, F.coalesce(media, F.array().cast(
        "array<struct<report:string,k1:string,k2:string,unit:string,amount:decimal(20,2)>>")))).alias("c"))
    keys = ["campaign", "report", "k1", "k2"]
    # Units first: a session or user with very many hits is folded before it is counted.
    units = counted.where("c is not null").select("campaign", "c.*").groupBy(*keys, "unit").agg(
        F.when(F.col("unit").isNull(), F.sum("amount")).otherwise(F.max("amount")).alias("amount"))
    return units.groupBy(*keys).agg(F.sum("amount").cast("double").alias("value")).where("value > 0")


# DuckDB statement for the default window; the tests compare against it.
CAMPAIGN_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT campaign, page_url AS address FROM campaign_pages),
s AS (SELECT * FROM ({SESSIONIZED_HITS_SQL}) WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'),
h AS (SELECT p.campaign, s.* FROM s JOIN p ON 'http://' || split_part(s.page_url, '?', 1) = p.address),
v AS (SELECT DISTINCT campaign, session_id, session_source AS source, session_medium AS medium,
             session_channel AS channel, session_referrer AS page_referrer FROM h),
c AS ({correction_sql("SELECT * FROM v")}),
rows AS (
  SELECT campaign, 'metrics' AS report, 'views' AS k1, NULL AS k2, count(*) AS value FROM h
  WHERE event_name = 'page_view' GROUP BY ALL
  UNION ALL SELECT campaign, 'metrics', 'users', NULL, count(DISTINCT user_id) FROM h GROUP BY ALL
  UNION ALL SELECT campaign, 'metrics', 'engagement_sec', NULL, sum(engagement_sec) FROM h GROUP BY ALL
  UNION ALL SELECT campaign, 'sessions', channel, NULL, count(*) FROM c GROUP BY ALL
  UNION ALL SELECT campaign, 'social', source, NULL, count(*) FROM c WHERE medium = 'social' GROUP BY ALL
  UNION ALL SELECT campaign, 'conversions', channel, event_name, count(*) FROM ({correction_sql("SELECT * FROM h")})
  WHERE event_name IN ('form_submit', 'download') GROUP BY ALL
  UNION ALL SELECT campaign, 'geography', country, region, count(*) FROM h WHERE event_name = 'page_view' GROUP BY ALL
  UNION ALL SELECT campaign, 'media', media, NULL, count(*)
  FROM v JOIN (SELECT DISTINCT source, media FROM referral_sites) r ON v.source = r.source
  WHERE v.medium = 'referral' GROUP BY ALL
)
SELECT campaign, report, k1, k2, CAST(value AS DOUBLE) AS value FROM rows WHERE value > 0
"""
