"""DuckDB statements of the reports, keyed by report name.

Each statement reads the input tables registered as views under their own
names and states the report for the default window and settings. The tests
compare every job with its statement; the statements live beside the code
that computes each report.
"""

from sitepulse.operators import behaviour as B
from sitepulse.operators import campaigns as CA
from sitepulse.operators import catalog as C
from sitepulse.operators import domains as DO
from sitepulse.operators import history as HI
from sitepulse.operators import hits as HT
from sitepulse.operators import lookup as L
from sitepulse.operators import sessions as S
from sitepulse.operators import sitewide as W
from sitepulse.operators import traffic as T
from sitepulse.sources import ingest as IN

ORACLE_SQL: dict[str, str] = {
    "hits_dedup": HT.DEDUP_HITS_SQL,
    "title_normalize": HT.TITLE_NORMALIZE_SQL,
    "attribution_correct": T.ATTRIBUTION_CORRECT_SQL,
    "sessionize_hits": S.SESSION_IDS_SQL,
    "session_table": S.SESSION_TABLE_SQL,
    "page_catalog": C.PAGE_CATALOG_SQL,
    "page_sample": C.PAGE_SAMPLE_SQL,
    "duplicate_title_report": C.DUPLICATE_TITLE_SQL,
    "page_html_latest": f"SELECT page_title, page_url, fetched_at, html FROM ({C.PAGE_HTML_LATEST_SQL})",
    "html_title_extract": C.HTML_TITLE_SQL,
    "jsonld_block_extract": C.JSONLD_BLOCK_SQL,
    "page_program": C.PAGE_PROGRAM_SQL,
    "page_keywords": C.PAGE_KEYWORDS_SQL,
    "page_classify": C.PAGE_CLASSIFY_SQL,
    "page_metadata": C.PAGE_METADATA_SQL,
    "catalogued_page_hits": C.CATALOGUED_PAGE_HITS_SQL,
    "session_source_report": T.SESSION_SOURCE_REPORT_SQL,
    "conversion_report": T.CONVERSION_REPORT_SQL,
    "page_event_metrics": T.PAGE_EVENT_METRICS_SQL,
    "page_metrics": T.PAGE_METRICS_SQL,
    "engagement_label": T.ENGAGEMENT_LABEL_SQL,
    "social_traffic": T.SOCIAL_TRAFFIC_SQL,
    "geo_traffic": T.GEO_TRAFFIC_SQL,
    "acquisition": T.ACQUISITION_SQL,
    "media_referrals": T.MEDIA_REFERRALS_SQL,
    "channel_fact": T.CHANNEL_FACT_SQL,
    "view_allocation": T.VIEW_ALLOCATION_SQL,
    "goal_conversions": T.GOAL_CONVERSIONS_SQL,
    "engaged_views": T.ENGAGED_VIEWS_SQL,
    "email_traffic": (f"SELECT page_title, date, sessions, downloads, form_submissions "
                      f"FROM ({T.ACQUISITION_SQL}) WHERE channel = 'Email'"),
    "content_type_performance": W.CONTENT_TYPE_PERFORMANCE_SQL,
    "program_performance": W.PROGRAM_PERFORMANCE_SQL,
    "country_page_ranking": W.COUNTRY_PAGE_RANKING_SQL,
    "top_pages_per_channel": W.TOP_PAGES_PER_CHANNEL_SQL,
    "social_network_weekly": (
        "SELECT CAST(date_trunc('week', date) AS DATE) AS week, source, CAST(sum(sessions) AS BIGINT) AS sessions, "
        f"CAST(sum(page_views) AS BIGINT) AS page_views, count(DISTINCT page_title) AS pages "
        f"FROM ({T.SOCIAL_TRAFFIC_SQL}) GROUP BY ALL"),
    "media_outlet_monthly": (
        "SELECT strftime(date, '%Y%m') AS year_month, media, media_type, CAST(sum(sessions) AS BIGINT) AS sessions, "
        f"count(DISTINCT page_title) AS pages, count(DISTINCT date) AS days FROM ({T.MEDIA_REFERRALS_SQL}) GROUP BY ALL"),
    "monthly_views": W.MONTHLY_VIEWS_SQL,
    "sitewide_geography": W.SITEWIDE_GEOGRAPHY_SQL,
    "daily_users_sessions": W.DAILY_USERS_SESSIONS_SQL,
    "daily_site_summary": W.DAILY_SITE_SUMMARY_SQL,
    "new_returning_users": B.NEW_RETURNING_USERS_SQL,
    "weekly_user_cohorts": B.WEEKLY_USER_COHORTS_SQL,
    "late_hit_report": W.LATE_HIT_REPORT_SQL,
    "landing_pages": B.LANDING_PAGES_SQL,
    "exit_pages": B.EXIT_PAGES_SQL,
    "page_transitions": B.PAGE_TRANSITIONS_SQL,
    "session_length_distribution": B.SESSION_LENGTH_DISTRIBUTION_SQL,
    "conversion_funnel": B.CONVERSION_FUNNEL_SQL,
    "first_last_touch_conversions": B.FIRST_LAST_TOUCH_SQL,
    "channel_mix_weekly": B.CHANNEL_MIX_WEEKLY_SQL,
    "referral_categories": B.REFERRAL_CATEGORIES_SQL,
    "unlisted_referrers": B.UNLISTED_REFERRERS_SQL,
    "field_list_split": L.FIELD_LIST_SPLIT_SQL,
    "referral_lookup_load": L.REFERRAL_LOOKUP_SQL,
    "page_dimension_history": HI.PAGE_DIMENSION_HISTORY_SQL,
    "campaign_report": CA.CAMPAIGN_REPORT_SQL,
    "media_domain_referrals": DO.MEDIA_DOMAIN_REFERRALS_SQL,
    "fact_audit": HI.FACT_AUDIT_SQL,
    "fact_freshness": HI.FACT_FRESHNESS_SQL,
    "referrer_host": T.REFERRER_HOST_SQL,
    "offsite_page_type": C.OFFSITE_PAGE_TYPE_SQL,
    "hits_ingest_validation": IN.HITS_INGEST_VALIDATION_SQL,
}
