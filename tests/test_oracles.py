"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from sitepulse import jobs
from sitepulse.oracles import ORACLE_SQL
from tests.conftest import assert_same, duck, sf_dir

JOBS = {
    "hits_dedup": jobs.hits_dedup,
    "campaign_report": jobs.campaign_report,
    "media_domain_referrals": jobs.media_domain_referrals,
    "fact_audit": jobs.fact_audit,
    "page_dimension_history": jobs.page_dimension_history,
    "fact_freshness": jobs.fact_freshness,
    "title_normalize": jobs.title_normalize,
    "attribution_correct": jobs.attribution_correct,
    "sessionize_hits": jobs.sessionize_hits,
    "session_table": jobs.session_table,
    "page_catalog": jobs.page_catalog,
    "page_sample": jobs.page_sample,
    "duplicate_title_report": jobs.duplicate_title_report,
    "page_html_latest": jobs.page_html_latest,
    "html_title_extract": jobs.html_title_extract,
    "jsonld_block_extract": jobs.jsonld_block_extract,
    "page_program": jobs.page_program,
    "page_keywords": jobs.page_keywords,
    "page_classify": jobs.page_classify,
    "page_metadata": jobs.page_metadata,
    "catalogued_page_hits": jobs.catalogued_page_hits,
    "session_source_report": jobs.session_source_report,
    "conversion_report": jobs.conversion_report,
    "page_event_metrics": jobs.page_event_metrics,
    "page_metrics": jobs.page_metrics,
    "engagement_label": jobs.engagement_label,
    "social_traffic": jobs.social_traffic,
    "geo_traffic": jobs.geo_traffic,
    "acquisition": jobs.acquisition,
    "media_referrals": jobs.media_referrals,
    "channel_fact": jobs.channel_fact,
    "view_allocation": jobs.view_allocation,
    "goal_conversions": jobs.goal_conversions,
    "engaged_views": jobs.engaged_views,
    "email_traffic": jobs.email_traffic,
    "content_type_performance": jobs.content_type_performance,
    "program_performance": jobs.program_performance,
    "country_page_ranking": jobs.country_page_ranking,
    "top_pages_per_channel": jobs.top_pages_per_channel,
    "social_network_weekly": jobs.social_network_weekly,
    "media_outlet_monthly": jobs.media_outlet_monthly,
    "monthly_views": jobs.monthly_views,
    "sitewide_geography": jobs.sitewide_geography,
    "daily_users_sessions": jobs.daily_users_sessions,
    "daily_site_summary": jobs.daily_site_summary,
    "new_returning_users": jobs.new_returning_users,
    "weekly_user_cohorts": jobs.weekly_user_cohorts,
    "late_hit_report": jobs.late_hit_report,
    "landing_pages": jobs.landing_pages,
    "exit_pages": jobs.exit_pages,
    "page_transitions": jobs.page_transitions,
    "session_length_distribution": jobs.session_length_distribution,
    "conversion_funnel": jobs.conversion_funnel,
    "first_last_touch_conversions": jobs.first_last_touch_conversions,
    "channel_mix_weekly": jobs.channel_mix_weekly,
    "referral_categories": jobs.referral_categories,
    "unlisted_referrers": jobs.unlisted_referrers,
    "field_list_split": jobs.field_list_split,
    "referral_lookup_load": jobs.referral_lookup_load,
    "load_watermark": jobs.load_watermark,
    "incremental_window": jobs.incremental_window,
    "load_window_hits": jobs.load_window_hits,
    "new_pages": jobs.new_pages,
    "page_dimension_upsert": jobs.page_dimension_upsert,
    "star_facts": jobs.star_facts,
    "referrer_host": jobs.referrer_hosts,
    "offsite_page_type": jobs.offsite_page_type,
    "hits_ingest_validation": jobs.hits_ingest_validation,
    "field_report": jobs.field_report,
    "legacy_field_export": jobs.legacy_field_export,
}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, name, scale):
    base = sf_dir(scale)
    df = JOBS[name](spark, base)
    assert_same(df, duck(base), ORACLE_SQL[name], df.columns)
