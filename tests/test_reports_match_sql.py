"""Every report with a plain SQL statement equals it, on clean and on odd tables.

The SQL (run by DuckDB) uses the direct formulation - window row_number for
current rows, the many-to-many join of product views with confirmation views,
distinct counts - so it checks the rewrites the DataFrame jobs use for scale.
"""

from __future__ import annotations

import pytest

from clickmart import queries as q
from clickmart.plans import analytics_sql, journeys_sql, marts_sql, quality_sql, visitors_sql
from clickmart.sources import landing_sql
from helpers import duckdb_rows, rows_of
from conftest import table_folder

CASES = [
    (q.current_browser_events, analytics_sql.CURRENT_BROWSER_EVENTS_SQL),
    (q.current_location_events, analytics_sql.CURRENT_LOCATION_EVENTS_SQL),
    (q.current_device_events, analytics_sql.CURRENT_DEVICE_EVENTS_SQL),
    (q.current_geo_events, analytics_sql.CURRENT_GEO_EVENTS_SQL),
    (q.page_views, analytics_sql.PAGE_VIEWS_SQL),
    (q.session_confirmations, analytics_sql.SESSION_CONFIRMATIONS_SQL),
    (q.purchase_attribution, analytics_sql.PURCHASE_ATTRIBUTION_SQL),
    (q.events_per_hour, marts_sql.EVENTS_PER_HOUR_SQL),
    (q.products_per_hour, marts_sql.PRODUCTS_PER_HOUR_SQL),
    (q.top10_pages, marts_sql.TOP10_PAGES_SQL),
    (q.buys_by_source, marts_sql.BUYS_BY_SOURCE_SQL),
    (q.users_segment, marts_sql.USERS_SEGMENT_SQL),
    (q.events_per_hour_browser_device, marts_sql.EVENTS_PER_HOUR_BROWSER_DEVICE_SQL),
    (q.products_per_hour_browser_device, marts_sql.PRODUCTS_PER_HOUR_BROWSER_DEVICE_SQL),
    (q.top10_pages_browser_device, marts_sql.TOP10_PAGES_BROWSER_DEVICE_SQL),
    (q.buyer_profile, marts_sql.BUYER_PROFILE_SQL),
    (q.page_stage_events, analytics_sql.PAGE_STAGE_EVENTS_SQL),
    (q.product_labels, analytics_sql.PRODUCT_LABELS_SQL),
    (q.funnel_by_page, analytics_sql.FUNNEL_BY_PAGE_SQL),
    (q.lead_ratio, analytics_sql.LEAD_RATIO_SQL),
    (q.daily_funnel, analytics_sql.DAILY_FUNNEL_SQL),
    (q.purchases_per_visitor, analytics_sql.PURCHASES_PER_VISITOR_SQL),
    (q.top_products_per_day, analytics_sql.TOP_PRODUCTS_PER_DAY_SQL),
    (q.hourly_active_visitors, analytics_sql.HOURLY_ACTIVE_VISITORS_SQL),
    (q.session_summary, analytics_sql.SESSION_SUMMARY_SQL),
    (q.source_campaign_conversion, analytics_sql.SOURCE_CAMPAIGN_CONVERSION_SQL),
    (q.unique_purchases, analytics_sql.UNIQUE_PURCHASES_SQL),
    (q.orphan_events, analytics_sql.ORPHAN_EVENTS_SQL),
    (q.key_change_audit, quality_sql.KEY_CHANGE_AUDIT_SQL),
    (q.late_arrivals_report, quality_sql.LATE_ARRIVALS_REPORT_SQL),
    (q.duplicate_rows_report, quality_sql.DUPLICATE_ROWS_REPORT_SQL),
    (q.column_quality_summary, quality_sql.COLUMN_QUALITY_SUMMARY_SQL),
    (q.validity_history, quality_sql.VALIDITY_HISTORY_SQL),
    (q.archive_routes, landing_sql.ARCHIVE_ROUTES_SQL),
    (q.landing_parse_errors, landing_sql.PARSE_ERRORS_SQL),
    (q.landing_load_report, landing_sql.LOAD_REPORT_SQL),
    (q.landing_load_browser_events, landing_sql.LOAD_BROWSER_EVENTS_SQL),
    (q.landing_load_location_events, landing_sql.LOAD_LOCATION_EVENTS_SQL),
    (q.landing_load_device_events, landing_sql.LOAD_DEVICE_EVENTS_SQL),
    (q.landing_load_geo_events, landing_sql.LOAD_GEO_EVENTS_SQL),
    (q.promote_browser_events, landing_sql.PROMOTE_BROWSER_EVENTS_SQL),
    (q.promote_device_events, landing_sql.PROMOTE_DEVICE_EVENTS_SQL),
    (q.bootstrap_stores, landing_sql.BOOTSTRAP_ROWS_SQL),
    (q.compact_stores, landing_sql.COMPACTED_ROWS_SQL),
    (q.stream_landing_ingest, landing_sql.INGEST_SUMMARY_SQL),
    (q.stream_promote_landing, landing_sql.STREAM_PROMOTION_SQL),
    (q.refresh_all_marts, marts_sql.MART_ROWS_SQL),
    (q.landing_to_marts, landing_sql.LANDING_TO_MARTS_ROWS_SQL),
    (q.visitor_identity_components, journeys_sql.VISITOR_IDENTITY_COMPONENTS_SQL),
    (q.funnel_by_browser_family, analytics_sql.FUNNEL_BY_BROWSER_FAMILY_SQL),
    (q.cart_abandonment, analytics_sql.CART_ABANDONMENT_SQL),
    (q.purchases_by_browser_family, analytics_sql.PURCHASES_BY_BROWSER_FAMILY_SQL),
    (q.top_pages_by_browser_family, analytics_sql.TOP_PAGES_BY_BROWSER_FAMILY_SQL),
    (q.session_step_reach, visitors_sql.SESSION_STEP_REACH_SQL),
    (q.weekly_visitor_retention, visitors_sql.WEEKLY_VISITOR_RETENTION_SQL),
    (q.first_purchase_journey, visitors_sql.FIRST_PURCHASE_JOURNEY_SQL),
    (q.repeat_buyers, visitors_sql.REPEAT_BUYERS_SQL),
    (q.also_bought_products, visitors_sql.ALSO_BOUGHT_PRODUCTS_SQL),
    (q.purchase_restatements, visitors_sql.PURCHASE_RESTATEMENTS_SQL),
    (q.page_entries_exits, visitors_sql.PAGE_ENTRIES_EXITS_SQL),
    (q.flat_event_table, visitors_sql.FLAT_EVENT_TABLE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, folder_name, job, sql):
    folder = table_folder(folder_name)
    assert rows_of(job(spark, folder)) == duckdb_rows(folder, sql)
