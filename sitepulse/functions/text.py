"""Column expressions over titles, URLs, referrers and durations.

All are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: Column | str, pattern: str) -> Column:
    """Unanchored regex search that is false (not NULL) on a NULL input."""
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def equals(c: Column | str, value: str) -> Column:
    """Equality that is false (not NULL) on a NULL input."""
    return F.coalesce(col_of(c) == F.lit(value), F.lit(False))


def normalize_title(c: Column | str, suffix: str) -> Column:
    """Remove the site suffix wherever it occurs, until the title holds none.

    Removing one may join its neighbours to another, so those few titles are
    gone over again, as often as the suffix fits into them.
    """
    cut = lambda t: F.replace(t, F.lit(suffix), F.lit(""))
    once = cut(col_of(c))
    times = F.sequence(F.lit(1), F.floor(F.length(once) / len(suffix)).cast("int"))
    return F.when(once.contains(suffix), F.aggregate(times, once, lambda t, _: cut(t))).otherwise(once)


def prefixed_url(c: Column | str, prefix: str = "http://") -> Column:
    """Scheme-less page URL to the fetchable form, NULL stays NULL."""
    return F.concat(F.lit(prefix), col_of(c))


def referrer_host(c: Column | str) -> Column:
    """Host of a referring URL as the self-referral filter sees it.

    Drops everything through the last ``https://`` and then everything from
    the first ``/``; so ``http://host/x`` yields ``http:`` and ``''`` stays
    ``''``.
    """
    tail = F.regexp_replace(col_of(c), r"(?s)^.*https://", "")
    return F.regexp_replace(tail, r"(?s)/.*$", "")


def url_host(c: Column | str) -> Column:
    """Lower-cased host of a URL: text after ``://`` up to ``/``, ``?`` or ``:``."""
    after = F.regexp_extract(col_of(c), r"(?s)^.*?://([^/?:]*)", 1)
    return F.when(col_of(c).contains("://"), F.lower(after))


def duration_label(seconds: Column | str) -> Column:
    """Seconds as ``m:ss`` after rounding to whole seconds, halves to even."""
    s = F.bround(col_of(seconds).cast("double"), 0).cast("long")
    label = F.format_string("%d:%02d", F.floor(s / 60).cast("long"), F.pmod(s, F.lit(60)))
    return F.when(s.isNotNull(), label)


def year_month(c: Column | str) -> Column:
    return F.date_format(col_of(c), "yyyyMM")


def week_start(c: Column | str) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", col_of(c)).cast("date")
