"""Settings of one site's analytics load.

Everything that is specific to a site (host, title suffix, excluded titles,
thresholds, conversion goals, the session gap and the attribution rules) lives
in one frozen object so that every operator takes it explicitly and no
operator reads a clock or a global.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AttributionRule:
    """One ordered rewrite: set ``target`` to ``value`` when any test holds.

    ``patterns`` are (column, regex) pairs tested with an unanchored,
    case-sensitive regex search; ``equals`` are (column, literal) pairs.
    Columns are named by role: ``source``, ``medium`` or ``referrer``.
    A test on NULL is false.
    """

    target: str
    value: str
    patterns: tuple[tuple[str, str], ...] = ()
    equals: tuple[tuple[str, str], ...] = ()


# The attribution rules, in the order they apply; each sees the result of the
# ones before it. Patterns are regular expressions, so a dot matches any
# character ('sf' also matches 'transfer').
DEFAULT_ATTRIBUTION_RULES: tuple[AttributionRule, ...] = (
    AttributionRule("medium", "email", (("source", "mail.google.com"), ("medium", "web-email|sf|outlook"))),
    AttributionRule("source", "linkedin", (("source", "linkedin|lnkd.in"),)),
    AttributionRule("source", "facebook", (("source", "facebook"),)),
    AttributionRule("source", "twitter", (("source", "dlvr.it|twitter"),), (("source", "t.co"),)),
    AttributionRule(
        "medium",
        "social",
        (("source", "linkedin|lnkd.in|facebook|twitter|instagram"), ("medium", "twitter|fbdvby")),
    ),
    AttributionRule("medium", "social", (("referrer", "/t.co/"),)),
    AttributionRule("source", "twitter", (("referrer", "/t.co/"),)),
    AttributionRule("source", "instagram", (("source", "instagram"),)),
)

# Last rule: the channel follows the corrected medium (medium -> channel);
# any other medium keeps its channel, and a NULL medium gives a NULL channel.
DEFAULT_CHANNEL_BY_MEDIUM: tuple[tuple[str, str], ...] = (
    ("social", "Organic Social"),
    ("email", "Email"),
)

# Event names counted as conversions, in report order.
DEFAULT_GOALS: tuple[str, ...] = ("form_submit", "download", "donation", "event_registration")


@dataclass(frozen=True)
class SiteConfig:
    """Site-specific settings of a load."""

    site: str = "acme.example"
    suffix: str = " - Acme"
    # Regex that on-site page URLs match, and the one that staff pages match.
    site_url_pattern: str = "acme.example"
    excluded_url_pattern: str = "acme.example/people"
    # Titles that never enter the catalogue (NULL is excluded as well).
    excluded_titles: tuple[str, ...] = ("Page not found - Acme", "(not set)", "")
    url_prefix: str = "http://"
    page_view_event: str = "page_view"
    engagement_event: str = "user_engagement"
    # Thresholds (inclusive minimums).
    min_catalog_views: int = 100
    min_region_views: int = 5
    min_referral_sessions: int = 3
    engaged_min_sec: float = 10.0
    session_gap_minutes: int = 30
    goals: tuple[str, ...] = DEFAULT_GOALS
    # The two goals of the acquisition report and their output columns.
    download_event: str = "download"
    form_event: str = "form_submit"
    referral_medium: str = "referral"
    social_medium: str = "social"
    email_channel: str = "Email"
    unassigned_channel: str = "Unassigned"
    attribution_rules: tuple[AttributionRule, ...] = DEFAULT_ATTRIBUTION_RULES
    channel_by_medium: tuple[tuple[str, str], ...] = DEFAULT_CHANNEL_BY_MEDIUM
    # Which schema.org script describes the page (1-based).
    jsonld_block_index: int = 2
    default_start: dt.date = dt.date(2025, 1, 1)
    default_end: dt.date = dt.date(2025, 3, 31)
    default_run_date: dt.date = dt.date(2025, 4, 1)


DEFAULT_CONFIG = SiteConfig()


def as_date(value: dt.date | str | None, fallback: dt.date | None) -> dt.date | None:
    """Accept a date, an ISO string or None (meaning ``fallback``)."""
    if value is None:
        return fallback
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
