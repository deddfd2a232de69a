"""Ordered correction of source, medium and channel.

Each rule is one projection, so every rule sees the columns as the rules
before it left them (a single ``withColumns`` call would evaluate all rules
against the original row). Rows are corrected where they lie: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, AttributionRule, SiteConfig
from sitepulse.functions.text import equals, matches


def _rule_test(rule: AttributionRule, cols: dict[str, str]) -> Column:
    tests = [matches(cols[role], pattern) for role, pattern in rule.patterns]
    tests += [equals(cols[role], value) for role, value in rule.equals]
    return reduce(lambda a, b: a | b, tests)


def correct_attribution(
    df: DataFrame,
    cfg: SiteConfig = DEFAULT_CONFIG,
    source: str = "source",
    medium: str = "medium",
    channel: str = "channel",
    referrer: str = "page_referrer",
) -> DataFrame:
    """Rewrite ``source``, ``medium`` and ``channel`` in place by the ordered rules.

    The corrected values leave through a generator of one row each. Filters on
    them would otherwise be moved before the rules, with all rules written out
    again at every mention of a column that an earlier rule had set.
    """
    columns = df.columns
    cols = {"source": source, "medium": medium, "channel": channel, "referrer": referrer}
    for rule in cfg.attribution_rules:
        target = cols[rule.target]
        df = df.withColumn(
            target,
            F.when(_rule_test(rule, cols), F.lit(rule.value)).otherwise(F.col(target)),
        )
    med = F.col(medium)
    chan = F.when(med.isNull(), F.lit(None).cast("string"))
    for value, channel_name in cfg.channel_by_medium:
        chan = chan.when(med == value, F.lit(channel_name))
    df = df.withColumn(channel, chan.otherwise(F.col(channel)))
    corrected = (source, medium, channel)
    return df.select(*[c for c in columns if c not in corrected], F.inline(F.array(F.struct(*corrected)))).select(*columns)


def correction_sql(inner_sql: str, cfg: SiteConfig = DEFAULT_CONFIG, source: str = "source",
                   medium: str = "medium", channel: str = "channel", referrer: str = "page_referrer") -> str:
    """DuckDB statement applying the same ordered rules to the rows of ``inner_sql``.

    One nested projection per rule, mirroring the DataFrame version; the
    tests use it as an independent statement of the correction.
    """
    cols = {"source": source, "medium": medium, "channel": channel, "referrer": referrer}
    sql = inner_sql
    for rule in cfg.attribution_rules:
        tests = [f"coalesce(regexp_matches({cols[c]}, '{p}'), false)" for c, p in rule.patterns]
        tests += [f"coalesce({cols[c]} = '{v}', false)" for c, v in rule.equals]
        target = cols[rule.target]
        sql = (f"SELECT * REPLACE (CASE WHEN {' OR '.join(tests)} THEN '{rule.value}' ELSE {target} END "
               f"AS {target}) FROM ({sql})")
    cases = " ".join(f"WHEN {medium} = '{m}' THEN '{c}'" for m, c in cfg.channel_by_medium)
    return (f"SELECT * REPLACE (CASE WHEN {medium} IS NULL THEN NULL {cases} ELSE {channel} END AS {channel}) "
            f"FROM ({sql})")
