"""Runnable jobs: each reads the input tables under ``base_dir`` and returns a DataFrame.

Every job takes ``(spark, base_dir)`` plus keyword parameters (window dates,
thresholds, run date) with the site's defaults, and returns a lazy DataFrame
whose columns are the report's published columns. Jobs that write (loads,
exports) do their writing before returning and return what they stored,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig, as_date
from sitepulse.functions import html as H
from sitepulse.functions.attribution import correct_attribution
from sitepulse.functions.text import referrer_host
from sitepulse.operators import (
    approx, audience, behaviour, campaigns, catalog, domains, fields, graph, history, identity, lookup, models, sitewide,
    traffic, warehouse,
)
from sitepulse.functions.text import normalize_title
from sitepulse.operators.hits import in_window
from sitepulse.operators.hits import dedup_hits, dedup_whole_hits, title_normalization, with_normalized_title
from sitepulse.plans import load as loads
from sitepulse.plans.storage import stage
from sitepulse.plans.stores import SessionStore, UserTable, weekly_arrivals
from sitepulse.plans.workbench import Workbench
from sitepulse.session import fresh_dir
from sitepulse.sources import ingest
from sitepulse.sources.tables import Tables

Date = dt.date | str | None


def _bench(spark, base_dir, start=None, end=None, cfg=DEFAULT_CONFIG) -> Workbench:
    return Workbench(spark, base_dir, start, end, cfg)


# ---------------------------------------------------------------- hits basics
def hits_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event; re-delivered copies removed."""
    return dedup_whole_hits(Tables(spark, base_dir).hits)


def title_normalize(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct title and its suffix-free form."""
    return title_normalization(Tables(spark, base_dir).hits, cfg)


def referrer_hosts(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct referrer, its host as the self-referral filter sees it, and whether it is a self-referral."""
    refs = Tables(spark, base_dir).hits.select("page_referrer").distinct()
    host = referrer_host("page_referrer")
    return refs.select("page_referrer", host.alias("host"),
                       F.when(host.isNotNull(), host == F.lit(cfg.site)).alias("self_referral"))


def attribution_correct(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Event-level source, medium and channel after the ordered rules, per hit."""
    h = with_normalized_title(dedup_whole_hits(Tables(spark, base_dir).hits), cfg)
    return correct_attribution(h, cfg).select("hit_id", "page_title", "source", "medium", "channel")


def sessionize_hits(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each hit's session id, position and session attribution."""
    s = _bench(spark, base_dir, cfg=cfg).sessionized
    return s.select("hit_id", "session_id", "hit_number", "session_source", "session_medium", "session_channel")


def session_table(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per session."""
    return _bench(spark, base_dir, cfg=cfg).sessions.drop("referrer")


# ----------------------------------------------------------------- catalogue
def page_catalog(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                 cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """On-site pages with enough views in the window."""
    return _bench(spark, base_dir, start, end, cfg).catalog


def page_sample(spark: SparkSession, base_dir: str, n: int = 5, start: Date = None, end: Date = None,
                cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n most viewed catalogue rows (a quick look; the limit is the feature)."""
    cat = _bench(spark, base_dir, start, end, cfg).catalog
    top = cat.orderBy(F.desc("views"), F.asc("page_title"), F.asc("page_url")).limit(n)
    w = Window.orderBy(F.desc("views"), F.asc("page_title"), F.asc("page_url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "page_title", "page_url", "views")


def duplicate_title_report(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                           cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return catalog.duplicate_titles(_bench(spark, base_dir, start, end, cfg).catalog)


def page_html_latest(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                     cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).html_latest.select(
        "page_title", "page_url", "fetched_at", "html")


def html_title_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    html = Tables(spark, base_dir).page_html
    return html.select("url", "fetched_at", H.head_title("html").alias("title"))


def jsonld_block_extract(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    html = Tables(spark, base_dir).page_html
    return html.select("url", "fetched_at", H.jsonld_block("html", cfg.jsonld_block_index).alias("block"),
                       H.jsonld_block_count("html").alias("n_blocks"))


def page_program(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    html = Tables(spark, base_dir).page_html
    block = H.jsonld_block("html", cfg.jsonld_block_index)
    return html.select("url", "fetched_at", H.article_section(block).alias("program"))


def page_keywords(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    html = Tables(spark, base_dir).page_html
    block = H.jsonld_block("html", cfg.jsonld_block_index)
    return html.select("url", "fetched_at", H.keywords_text(block).alias("metadata"))


def page_classify(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    html = Tables(spark, base_dir).page_html
    meta = H.keywords_text(H.jsonld_block("html", cfg.jsonld_block_index))
    return html.select("url", "fetched_at", H.page_type_of(meta).alias("page_type"),
                       H.icon_of(meta).alias("icon"))


def page_metadata(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                  cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    m = _bench(spark, base_dir, start, end, cfg).metadata
    return m.select("page_title", "page_url", "views", "program", "metadata", "page_type", "icon")


def offsite_page_type(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                      cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    pairs = catalog.page_views_by_title_url(b.window_as_sent, cfg, onsite_only=False)
    m = catalog.offsite_page_metadata(pairs, b.tables.page_html, cfg)
    return m.select("page_title", "page_url", "page_type", "icon")


def catalogued_page_hits(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                         cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    h = _bench(spark, base_dir, start, end, cfg).cat_hits
    return h.groupBy("page_title", "date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("event_name") == cfg.page_view_event).alias("views"))


# ------------------------------------------------------------------- reports
def session_source_report(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                          cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).session_report


def conversion_report(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                      cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).conversion_report


def page_event_metrics(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return traffic.page_event_metrics(_bench(spark, base_dir, start, end, cfg).window_norm, cfg)


def page_metrics(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                 cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).page_metrics


def engagement_label(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                     cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return traffic.engagement_labels(_bench(spark, base_dir, start, end, cfg).page_metrics)


def social_traffic(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                   cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).social


def geo_traffic(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).geo


def acquisition(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).share_catalogued().acquisition


def media_referrals(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                    cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).media


def channel_fact(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                 cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return _bench(spark, base_dir, start, end, cfg).share_catalogued().channel_fact


def view_allocation(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                    cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return traffic.view_allocation(_bench(spark, base_dir, start, end, cfg).share_catalogued().channel_rows)


def goal_conversions(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                     goals: tuple[str, ...] | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return traffic.goal_conversions(
        _bench(spark, base_dir, start, end, cfg).cat_events(*(goals or cfg.goals)), cfg, goals)


def engaged_views(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                  min_sec: float | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return traffic.engaged_views(
        _bench(spark, base_dir, start, end, cfg).cat_events(cfg.page_view_event), cfg, min_sec)


def email_traffic(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                  cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.email_traffic(_bench(spark, base_dir, start, end, cfg).share_catalogued().acquisition, cfg)


def content_type_performance(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                             cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return sitewide.content_type_performance(b.cat_hits, b.metadata, cfg)


def program_performance(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                        cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return sitewide.program_performance(b.cat_hits, b.metadata, cfg)


def country_page_ranking(spark: SparkSession, base_dir: str, k: int = 5, start: Date = None,
                         end: Date = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.country_page_ranking(_bench(spark, base_dir, start, end, cfg).cat_hits, cfg, k)


def top_pages_per_channel(spark: SparkSession, base_dir: str, k: int = 10, start: Date = None,
                          end: Date = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.top_pages_per_channel(_bench(spark, base_dir, start, end, cfg).cat_session_hits, cfg, k)


def social_network_weekly(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                          cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.social_network_weekly(_bench(spark, base_dir, start, end, cfg).social)


def media_outlet_monthly(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                         cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.media_outlet_monthly(_bench(spark, base_dir, start, end, cfg).media)


# ------------------------------------------------------------ site-wide daily
def monthly_views(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                  cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.monthly_views(_bench(spark, base_dir, start, end, cfg).window, cfg)


def sitewide_geography(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.sitewide_geography(
        _bench(spark, base_dir, start, end, cfg).window_events(cfg.page_view_event), cfg)


def daily_users_sessions(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                         cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.daily_users_sessions(_bench(spark, base_dir, start, end, cfg).session_window_norm, cfg)


def daily_site_summary(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.daily_site_summary(_bench(spark, base_dir, start, end, cfg).session_window_norm, cfg)


def new_returning_users(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                        cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return behaviour.new_returning_users(b.hits, b.window)


def weekly_user_cohorts(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                        cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return behaviour.weekly_user_cohorts(b.hits, b.window).select(
        "cohort_week", "week_offset", "active_users", "cohort_size")


def late_hit_report(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                    cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return sitewide.late_hit_report(_bench(spark, base_dir, start, end, cfg).window)


# ------------------------------------------------------------------ sessions
def landing_pages(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                  cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return behaviour.landing_pages(_bench(spark, base_dir, start, end, cfg).sessions_in_window, cfg)


def exit_pages(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
               cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    hits = _bench(spark, base_dir, start, end, cfg).hits_of_window_sessions
    return behaviour.exit_pages(stage(hits, "session-hits"), cfg)


def page_transitions(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                     cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return behaviour.page_transitions(_bench(spark, base_dir, start, end, cfg).hits_of_window_sessions, cfg)


def session_length_distribution(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                                cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return behaviour.session_length_distribution(
        _bench(spark, base_dir, start, end, cfg).sessions_in_window, cfg)


def conversion_funnel(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                      cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return behaviour.conversion_funnel(_bench(spark, base_dir, start, end, cfg).hits_of_window_sessions, cfg)


def first_last_touch_conversions(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                                 cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg).share_sessions()
    conv_hits = b.sessionized.where(F.col("date").between(F.lit(b.start), F.lit(b.end)))
    return behaviour.first_last_touch(conv_hits, b.sessions, cfg)


def channel_mix_weekly(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return behaviour.channel_mix_weekly(_bench(spark, base_dir, start, end, cfg).sessions_in_window, cfg)


def referral_categories(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                        cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return behaviour.referral_categories(b.sessions_in_window, b.referral_lookup, cfg)


def unlisted_referrers(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return behaviour.unlisted_referrers(b.sessions_in_window, b.referral_lookup, cfg)


# ------------------------------------------------------------------- lookups
def field_list_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.field_roles(Tables(spark, base_dir).field_list)


def referral_lookup_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lookup with one row per source and a conflict flag; the report is written too."""
    report = lookup.referral_conflicts(Tables(spark, base_dir).referral_sites)
    out = out_dir or fresh_dir(spark, "lookup-conflicts")
    report.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def hits_ingest_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw hits into valid rows and a quarantine; count rows per reason."""
    return ingest.validate_hits(spark, base_dir, out_dir or fresh_dir(spark, "hits-ingest"))


# ----------------------------------------------------------------- warehouse
def load_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.watermark(Tables(spark, base_dir).load_marks)


def incremental_window(spark: SparkSession, base_dir: str, run_date: Date = None, initial_start: Date = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    window = loads.load_window(Tables(spark, base_dir).load_marks, as_date(run_date, cfg.default_run_date),
                               as_date(initial_start, cfg.default_start))
    return loads.window_row(spark, window)


def load_window_hits(spark: SparkSession, base_dir: str, run_date: Date = None, initial_start: Date = None,
                     cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    run = as_date(run_date, cfg.default_run_date)
    t = Tables(spark, base_dir)
    window = loads.load_window(t.load_marks, run, as_date(initial_start, cfg.default_start))
    b = _bench(spark, base_dir, window.start, window.end, cfg)
    return sitewide.load_window_hits(b.window, run)


def new_pages(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
              cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return warehouse.new_pages(b.metadata, b.tables.warehouse_pages).select(
        "page_title", "page_url", "page_type", "icon")


def _fresh_warehouse(spark: SparkSession, base_dir: str, root: str | None) -> loads.Warehouse:
    t = Tables(spark, base_dir)
    return loads.seed_warehouse(spark, root or fresh_dir(spark, "warehouse"), t.warehouse_pages, t.load_marks)


def _with_dimension(spark: SparkSession, base_dir: str, start: Date, end: Date, run_date: Date,
                    warehouse_root: str | None, cfg: SiteConfig,
                    whole_table: bool = True) -> tuple[Workbench, DataFrame]:
    """The reports of a window (by default the whole table), and the dimension once it knows their pages."""
    wh = _fresh_warehouse(spark, base_dir, warehouse_root)
    b = Workbench(spark, base_dir, start, end, cfg, whole_table)
    added_at = dt.datetime.combine(as_date(run_date, cfg.default_run_date), dt.time())
    wh.append_dimension(warehouse.dimension_additions(b.metadata, wh.dimension(), added_at))
    return b, wh.dimension()


def page_dimension_upsert(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                          run_date: Date = None, warehouse_root: str | None = None,
                          cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append unseen pages to a warehouse's dimension and return the dimension read back."""
    return _with_dimension(spark, base_dir, start, end, run_date, warehouse_root, cfg)[1]


def star_facts(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
               run_date: Date = None, warehouse_root: str | None = None,
               cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The four facts keyed by page id, in one long form."""
    b, dim = _with_dimension(spark, base_dir, start, end, run_date, warehouse_root, cfg)
    return loads.star_facts(b.share_catalogued(), dim)


def bundle_export(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                  out_dir: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the four keyed facts as delimited text and return how many rows each has."""
    root = out_dir or fresh_dir(spark, "bundle")
    b, dim = _with_dimension(spark, base_dir, start, end, None, f"{root}/warehouse", cfg)
    return loads.bundle_export(b.share_catalogued(), dim, f"{root}/export")


def fact_partition_write(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                         warehouse_root: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the main fact by date twice (idempotent) and return the table read back."""
    b = _bench(spark, base_dir, start, end, cfg)
    wh = _fresh_warehouse(spark, base_dir, warehouse_root)
    added_at = dt.datetime.combine(b.end + dt.timedelta(days=1), dt.time())
    wh.append_dimension(warehouse.dimension_additions(b.metadata, wh.dimension(), added_at))
    keyed = warehouse.key_fact(b.share_catalogued().channel_fact, wh.dimension(), "traffic_all").withColumn(
        "date_added", F.lit(b.end + dt.timedelta(days=1)))
    keyed = stage(keyed, "keyed-fact")  # computed once for both writes
    loads.fact_partition_write(keyed, wh)
    return loads.fact_partition_write(keyed, wh)


def incremental_load(spark: SparkSession, base_dir: str, run_date: Date = None,
                     warehouse_root: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One whole load into a warehouse started from the given dimension and marks."""
    wh = _fresh_warehouse(spark, base_dir, warehouse_root)
    return loads.incremental_load(spark, base_dir, wh, run_date, cfg=cfg)


def historical_backfill(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                        warehouse_root: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    wh = _fresh_warehouse(spark, base_dir, warehouse_root)
    return loads.historical_backfill(spark, base_dir, wh, start, end, cfg)


def load_restart(spark: SparkSession, base_dir: str, run_date: Date = None,
                 warehouse_root: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rerun the load after a stopped one; every window date ends with one copy of its rows.

    Without a warehouse it starts from the stored dimension, marks and fact rows.
    """
    if warehouse_root:
        wh = loads.Warehouse(spark, warehouse_root)
    else:
        wh = _fresh_warehouse(spark, base_dir, None)
        wh.seed_facts(Tables(spark, base_dir).stored_facts)
    return loads.load_restart(spark, base_dir, wh, run_date, cfg)



def legacy_load(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                second_root: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load the dimension and the facts that the field list asks for into a second warehouse."""
    b, dim = _with_dimension(spark, base_dir, start, end, None, None, cfg, whole_table=False)
    return loads.legacy_load(b.share_catalogued(), dim, loads.Warehouse(spark, second_root or fresh_dir(spark, "second-warehouse")))


def late_fact_reload(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored fact rows, renewed on every date that gained hits after its last load."""
    stored = Tables(spark, base_dir).stored_facts
    return history.reload_late_facts(stored, star_facts(spark, base_dir, cfg=cfg), fact_freshness(spark, base_dir))


def fact_audit(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored fact rows that are missing, surplus, repeated or wrong by the hits as they are today."""
    stored = Tables(spark, base_dir).stored_facts
    return history.fact_audit(stored, star_facts(spark, base_dir, cfg=cfg), fact_freshness(spark, base_dir))


def page_dimension_history(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Versions of stored pages that changed after they entered the dimension."""
    t = Tables(spark, base_dir)
    return history.page_dimension_history(t.warehouse_pages, t.page_scrapes, cfg)


def fact_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact and date, the load that last wrote it and the hits that arrived later."""
    t = Tables(spark, base_dir)
    return history.fact_freshness(t.load_marks, t.hits)


def media_domain_referrals(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                           cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Referral sessions per referring host and media outlet, subdomains included."""
    b = _bench(spark, base_dir, start, end, cfg)
    return domains.media_domain_referrals(b.sessions_in_window, b.tables.referral_sites, cfg)


# ------------------------------------------------- tables kept up to date by loads
def user_table_load(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                    cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The table of users after weekly loads of all hits, in the order in which they were received."""
    table = UserTable(spark, table_dir)
    for _, arrived in weekly_arrivals(Tables(spark, base_dir).hits):
        table.load(arrived, cfg)
    return table.users()


def session_store_load(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The sessions that each weekly load adds to the stored session table, changes or removes."""
    store = SessionStore(spark, table_dir, cfg)
    for week, arrived in weekly_arrivals(Tables(spark, base_dir).hits):
        store.load(week, arrived)
    return store.changes().select("load_week", "session_id", "change", "user_id", "start_ts", "end_ts", "n_hits",
                                  "n_views", "source", "medium", "channel")


def period_users(spark: SparkSession, base_dir: str, summary_dir: str | None = None,
                 cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated weekly and monthly users of each page and of the site, from stored daily summaries."""
    path = summary_dir or fresh_dir(spark, "daily-users")
    audience.daily_page_users(Tables(spark, base_dir).hits, cfg).write.mode("errorifexists").parquet(path)
    return audience.period_users(spark.read.parquet(path))


# ------------------------------------------------------- pages and campaigns
def page_identity(spark: SparkSession, base_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every URL with the page it belongs to, however often that was renamed or moved, and the page's views."""
    t = Tables(spark, base_dir)
    return identity.page_identity(t.hits, t.page_scrapes, cfg)


def page_id_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Give each page that entered the dimension several times one id, and bring its stored facts together.

    The kept ids and the merged facts are written to ``out_dir``, from where later loads can read them.
    """
    root = out_dir or fresh_dir(spark, "merged-pages")
    kept = identity.kept_page_ids(page_dimension_upsert(spark, base_dir, cfg=cfg), page_identity(spark, base_dir, cfg))
    kept.write.mode("errorifexists").parquet(f"{root}/page_ids")
    merged = identity.merge_page_facts(
        Tables(spark, base_dir).stored_facts, spark.read.parquet(f"{root}/page_ids"))
    merged.write.mode("errorifexists").parquet(f"{root}/facts")
    return spark.read.parquet(f"{root}/facts")


def campaign_report(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                    cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Traffic of each campaign's pages, in one long table of reports."""
    b = _bench(spark, base_dir, start, end, cfg)
    return campaigns.campaign_report(b.session_window, b.tables.campaign_pages, b.referral_lookup, cfg)


# ------------------------------------------------------------------- approx
def approx_daily_users(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return approx.approx_daily_users(in_window(b.hits, b.start, b.end))


def approx_page_sessions(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                         cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _bench(spark, base_dir, start, end, cfg)
    return approx.approx_page_sessions(b.session_window, cfg)


def approx_engagement_quantiles(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                                cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return approx.approx_engagement_quantiles(
        _bench(spark, base_dir, start, end, cfg).window_events(cfg.page_view_event), cfg)


def approx_top_pages(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                     cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return approx.approx_top_pages(_bench(spark, base_dir, start, end, cfg).window, cfg)


# -------------------------------------------------------------------- graph
def page_rank_transitions(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                          damping: float = 0.85, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Random-surfer score of each page over the page-to-page transition graph."""
    moves = page_transitions(spark, base_dir, start, end, cfg)
    edges = moves.select(F.col("from_title").alias("src"), F.col("to_title").alias("dst"),
                         F.col("transitions").alias("w"))
    return graph.page_rank(edges, damping)


# ------------------------------------------------------------- field lists
def field_report(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                 cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whatever dimensions and metrics the field list requests, over the window's hits."""
    b = _bench(spark, base_dir, start, end, cfg).share_sessions()
    dims, mets, _ = fields.requested_fields(b.tables.field_list)
    return fields.field_report(in_window(b.sessionized, b.start, b.end), b.hits, b.sessions, dims, mets, cfg)


def legacy_field_export(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                        out_dir: str | None = None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The field-list report written to a second warehouse (Parquet by date, plus gzipped CSV); read back."""
    root = out_dir or fresh_dir(spark, "legacy-warehouse")
    report = field_report(spark, base_dir, start, end, cfg)
    if "date" in report.columns:
        report.write.mode("errorifexists").partitionBy("date").parquet(f"{root}/field_report")
    else:
        report.write.mode("errorifexists").parquet(f"{root}/field_report")
    stored = spark.read.parquet(f"{root}/field_report")
    stored.write.mode("errorifexists").option("header", True).option("compression", "gzip").csv(f"{root}/export/field_report")
    return stored.select(*report.columns)


# ------------------------------------------------------------------- models
def _window_sessions_with_channel(b: Workbench) -> DataFrame:
    return (behaviour.with_corrected_channel(b.sessions_in_window, b.cfg)
            .withColumn("landing_title", normalize_title("landing_title", b.cfg.suffix)))


def markov_channel_attribution(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                               cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Conversions attributed to channels by their removal effect on users' journeys."""
    b = _bench(spark, base_dir, start, end, cfg).share_sessions()
    conv = models.converted_sessions(b.hits_of_window_sessions, cfg)
    sessions = _window_sessions_with_channel(b)
    transitions = models.channel_transitions(sessions, conv)
    total = (sessions.where(F.col("user_id").isNotNull()).join(conv, "session_id")
             .agg(F.sum("conversions")).head()[0] or 0)
    rows = models.removal_effects(transitions, total)
    return spark.createDataFrame(rows, "channel string, removal_effect double, conversions double")


def conversion_propensity(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                          train_fraction: float = 0.8, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each session's chance to convert, from facts known when it starts."""
    b = _bench(spark, base_dir, start, end, cfg).share_sessions()
    conv = models.converted_sessions(b.hits_of_window_sessions, cfg)
    features = models.session_features(_window_sessions_with_channel(b), conv, b.sessions)
    cutoff = b.start + dt.timedelta(days=int(((b.end - b.start).days + 1) * train_fraction))
    return models.propensity_scores(features, cutoff)


def daily_views_forecast(spark: SparkSession, base_dir: str, start: Date = None, end: Date = None,
                         horizon: int = 7, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Next week's daily views per catalogued page (same-weekday mean of the last four weeks).

    The window picks the pages; their views are read for all four weeks before its end.
    """
    b = _bench(spark, base_dir, start, end, cfg)
    past = _bench(spark, base_dir, b.end - dt.timedelta(days=7 * models.FORECAST_WEEKS - 1), b.end, cfg)
    views = dedup_hits(catalog.catalogued(with_normalized_title(past.window_as_sent.where(
        F.col("event_name") == cfg.page_view_event), cfg), b.metadata))
    daily = views.groupBy("page_title", "date").agg(F.count("*").alias("views"))
    pages = catalog.catalogued(with_normalized_title(b.window_as_sent, cfg), b.metadata).select("page_title")
    return models.views_forecast(pages, daily, b.end, horizon)
