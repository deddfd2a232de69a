"""Referring hosts matched to the listed media sites whose subdomains they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, SiteConfig
from sitepulse.functions.text import url_host
from sitepulse.operators.sessions import WINDOW_SESSIONS_SQL


def listed_domains(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """For each ``host`` the longest ``domain`` that it equals or lies under; hosts without one are left out.

    A host is cut into itself and every ending after a dot, so an equality join
    finds its domains without comparing it with the whole list.
    """
    parts = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    found = hosts.select("host", F.explode(endings).alias("domain")).join(domains.select("domain").distinct(), "domain")
    return found.groupBy("host").agg(F.max_by("domain", F.length("domain")).alias("domain"))


def media_domain_referrals(sessions: DataFrame, referral_sites: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Referral sessions per referring host and outlet: ``host``, ``domain``, ``media``, ``sessions``.

    A host under a listed domain counts for its outlet, under each of them if
    the domain is listed with several. Other hosts, and sessions whose referrer
    has none, have a row without an outlet.
    """
    referred = sessions.where(F.col("medium") == cfg.referral_medium)
    hosts = referred.groupBy(F.nullif(url_host("referrer"), F.lit("")).alias("host")).agg(F.count("*").alias("sessions"))
    listed = referral_sites.select(F.lower(F.trim("source")).alias("domain"), "media").where("domain != ''").distinct()
    domain_of = listed_domains(hosts.select("host"), listed)
    return hosts.join(domain_of, "host", "left").join(listed, "domain", "left").select("host", "domain", "media", "sessions")


# DuckDB statement for the default window; the tests compare against it.
MEDIA_DOMAIN_REFERRALS_SQL = f"""
WITH l AS (SELECT DISTINCT lower(trim(source, ' ')) AS domain, media FROM referral_sites WHERE trim(source, ' ') <> ''),
h AS (
  SELECT CASE WHEN contains(referrer, '://')
              THEN nullif(lower(regexp_extract(referrer, '(?s)^.*?://([^/?:]*)', 1)), '') END AS host, count(*) AS sessions
  FROM ({WINDOW_SESSIONS_SQL}) WHERE medium = 'referral' GROUP BY ALL
),
d AS (
  SELECT h.*, (SELECT arg_max(l.domain, length(l.domain)) FROM l
               WHERE h.host = l.domain OR ends_with(h.host, '.' || l.domain)) AS domain
  FROM h
)
SELECT d.host, d.domain, l.media, d.sessions FROM d LEFT JOIN l ON d.domain = l.domain
"""
