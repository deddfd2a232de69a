"""The shared plan of one report window: every report as a lazy DataFrame.

A ``Workbench`` names each intermediate result of a load once (window hits,
sessions, catalogue, metadata, reports, facts) so that jobs compose them
instead of rebuilding them. Attributes are lazy Spark plans, not data;
``share_catalogued`` stores the few that several facts read.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig, as_date
from sitepulse.operators import behaviour, catalog, lookup, sessions, traffic
from sitepulse.operators.hits import dedup_hits, in_window, is_any_event, with_normalized_title
from sitepulse.plans.storage import stage, stage_gathered
from sitepulse.sources.tables import Tables


class Workbench:
    """Lazy building blocks of the reports for one date window.

    A missing date means the site's default window, or with ``whole_table`` no
    bound at all.
    """

    def __init__(self, spark: SparkSession, base_dir: str, start: dt.date | str | None = None,
                 end: dt.date | str | None = None, cfg: SiteConfig = DEFAULT_CONFIG,
                 whole_table: bool = False):
        self.spark = spark
        self.cfg = cfg
        self.tables = Tables(spark, base_dir)
        self.start = as_date(start, None if whole_table else cfg.default_start)
        self.end = as_date(end, None if whole_table else cfg.default_end)
        self._gathered = False

    # ---- hits -------------------------------------------------------------
    @cached_property
    def hits(self) -> DataFrame:
        return self.tables.hits

    @cached_property
    def window(self) -> DataFrame:
        """De-duplicated hits of the window, titles as stored."""
        return dedup_hits(self.window_as_sent)

    @cached_property
    def window_as_sent(self) -> DataFrame:
        """Hits of the window with re-delivered copies, for reports that filter before they remove them."""
        return in_window(self.hits, self.start, self.end)

    def window_events(self, *events: str) -> DataFrame:
        """De-duplicated window hits of some events; other hits are never shuffled."""
        return dedup_hits(self.window_as_sent.where(is_any_event(events)))

    @cached_property
    def window_norm(self) -> DataFrame:
        return with_normalized_title(self.window, self.cfg)

    # ---- sessions ---------------------------------------------------------
    @cached_property
    def sessionized(self) -> DataFrame:
        """All hits (whole table) with their session."""
        return sessions.sessionize(self.hits, self.cfg)

    @cached_property
    def session_window(self) -> DataFrame:
        """Sessionised hits dated in the window, titles as stored.

        Unless the whole table is sessionised already, only the window and the
        sessions open at its start are read.
        """
        done = self.__dict__.get("sessionized")
        if done is None:
            done = sessions.sessionize(
                sessions.with_open_sessions(self.hits, self.start, self.end, self.cfg), self.cfg)
        return in_window(done, self.start, self.end)

    @cached_property
    def session_window_norm(self) -> DataFrame:
        return with_normalized_title(self.session_window, self.cfg)

    @cached_property
    def sessions(self) -> DataFrame:
        return sessions.session_table(self.sessionized, self.cfg)

    @cached_property
    def whole_sessions(self) -> DataFrame:
        """Sessionised hits that hold every session beginning in the window, read from as few days as that takes."""
        if "sessionized" in self.__dict__:
            return self.sessionized
        return sessions.sessionize(sessions.with_whole_sessions(self.hits, self.start, self.end, self.cfg), self.cfg)

    @cached_property
    def sessions_in_window(self) -> DataFrame:
        return sessions.sessions_in_window(sessions.session_table(self.whole_sessions, self.cfg), self.start, self.end)

    @cached_property
    def hits_of_window_sessions(self) -> DataFrame:
        return behaviour.session_hits_in_window(self.whole_sessions, self.start, self.end)

    # ---- catalogue --------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.page_catalog(self.window_as_sent, self.cfg)

    @cached_property
    def html_latest(self) -> DataFrame:
        return catalog.page_html_latest(self.catalog, self.tables.page_html)

    @cached_property
    def metadata(self) -> DataFrame:
        """The page set of the window, written once to the shared folder and read back.

        Every report restricts hits to it and several join it back; storing
        it (one row per tracked page) keeps the catalogue and HTML work from
        being repeated in each branch of a plan, and gives the planner its
        exact size for broadcasting.
        """
        return stage(catalog.page_metadata(self.html_latest, self.cfg), "page-set")

    @cached_property
    def cat_hits(self) -> DataFrame:
        """De-duplicated window hits of catalogued pages (normalised titles)."""
        return self.cat_events()

    def cat_events(self, *events: str) -> DataFrame:
        """The same for some events only; events and pages are picked before copies are removed."""
        if "cat_hits" in self.__dict__:
            return self.cat_hits.where(is_any_event(events)) if events else self.cat_hits
        hits = self.window_as_sent.where(is_any_event(events)) if events else self.window_as_sent
        return dedup_hits(catalog.catalogued(with_normalized_title(hits, self.cfg), self.metadata))

    @cached_property
    def cat_session_hits(self) -> DataFrame:
        return catalog.catalogued(self.session_window_norm, self.metadata)

    # ---- reports ----------------------------------------------------------
    def _by_page_day(self, hits: DataFrame) -> DataFrame:
        """Hits gathered by page and day; those of ``share_catalogued`` are stored that way."""
        return hits if self._gathered else traffic.by_page_day(hits)

    @cached_property
    def session_report(self) -> DataFrame:
        return traffic.session_source_report(self._by_page_day(self.cat_session_hits), self.cfg)

    @cached_property
    def conversion_report(self) -> DataFrame:
        return traffic.conversion_report(self._by_page_day(self.cat_hits), self.cfg)

    @cached_property
    def page_metrics(self) -> DataFrame:
        return traffic.page_metrics(self._by_page_day(self.cat_hits), self.metadata, self.cfg)

    @cached_property
    def social(self) -> DataFrame:
        return traffic.social_traffic(self.session_report, self.cfg)

    @cached_property
    def geo(self) -> DataFrame:
        return traffic.geo_traffic(self.cat_events(self.cfg.page_view_event), self.cfg)

    @cached_property
    def acquisition(self) -> DataFrame:
        return traffic.acquisition(self.session_report, self.conversion_report, self.cfg)

    @cached_property
    def referral_lookup(self) -> DataFrame:
        return lookup.referral_lookup(self.tables.referral_sites)

    @cached_property
    def media(self) -> DataFrame:
        return traffic.media_referrals(self.session_report, self.referral_lookup, self.cfg)

    @cached_property
    def channel_rows(self) -> DataFrame:
        return traffic.channel_rows(self.acquisition, self.page_metrics, self.cfg)

    @cached_property
    def channel_fact(self) -> DataFrame:
        return self.channel_rows.drop("views")

    def facts(self) -> dict[str, DataFrame]:
        """The four facts by title, in the warehouse's column names.

        Three of them are cut from the session report, so that is stored first; it is far smaller than the hits.
        """
        self.__dict__["session_report"] = stage_gathered(self.session_report, traffic.PAGE_DAY, "session-report")
        return {
            "traffic_all": self.channel_fact,
            "traffic_social": self.social,
            "traffic_geography": self.geo,
            "referrals_media": self.media,
        }

    # ---- materialisation ---------------------------------------------------
    def share_sessions(self) -> "Workbench":
        """Store the sessionised hits once in the shared folder for reports that read them twice.

        Branches of one plan that read different columns of the sessionised
        hits cannot share Spark's exchanges, so each would sessionise the
        whole table again; reading one stored copy avoids that.
        """
        self.__dict__["sessionized"] = stage(self.sessionized, "sessionized-hits")
        for name in ("session_window", "session_window_norm", "sessions", "whole_sessions", "sessions_in_window",
                     "hits_of_window_sessions", "cat_session_hits", "session_report"):
            self.__dict__.pop(name, None)
        return self

    def share_catalogued(self) -> "Workbench":
        """Store the sessionised hits of catalogued pages once, for reports that read them several times.

        Only columns that the reports of pages and days read are kept. They are stored by page and day, so that no
        report shuffles them, and lie in the shared folder, so the loss of an executor costs nothing.
        """
        # The number of a session's first hit tells it from others as well as its whole id, in far less space.
        number = F.regexp_extract("session_id", r"-(-?\d+)$", 1).cast("long")
        hits = stage_gathered(self.cat_session_hits.select(*traffic.REPORT_COLUMNS).withColumn("session_id", number),
                              traffic.PAGE_DAY, "catalogued-hits")
        self._gathered = True
        own = [c for c in hits.columns if not c.startswith("session_")]
        self.__dict__.update(cat_session_hits=hits, cat_hits=hits.select(*own))
        return self
