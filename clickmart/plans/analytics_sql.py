"""Plain SQL statements of the further reports, for DuckDB (see :mod:`marts_sql`)."""

from __future__ import annotations

from clickmart.plans.marts_sql import CURRENT_ROWS_SQL, TOP10_PAGES_BROWSER_DEVICE_SQL, _FUNNEL, _current_cte

CURRENT_BROWSER_EVENTS_SQL = "WITH " + _current_cte("browser_events", "cur") + " SELECT * FROM cur"
CURRENT_LOCATION_EVENTS_SQL = "WITH " + _current_cte("location_events", "cur") + " SELECT * FROM cur"
CURRENT_DEVICE_EVENTS_SQL = "WITH " + _current_cte("device_events", "cur") + " SELECT * FROM cur"
CURRENT_GEO_EVENTS_SQL = "WITH " + _current_cte("geo_events", "cur") + " SELECT * FROM cur"

PAGE_VIEWS_SQL = CURRENT_ROWS_SQL + "SELECT * FROM views"

SESSION_CONFIRMATIONS_SQL = (
    CURRENT_ROWS_SQL + "SELECT click_id, count(*) AS confirmations FROM confirmation_views GROUP BY click_id"
)

PURCHASE_ATTRIBUTION_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT v.event_id, v.click_id, v.dt_hour, v.event_timestamp, v.page_url_path, v.browser_name,
       v.utm_source, v.utm_campaign, c.confirmations AS weight
FROM views v JOIN (SELECT click_id, count(*) AS confirmations FROM confirmation_views GROUP BY click_id) c
  ON c.click_id = v.click_id
WHERE starts_with(v.page_url_path, '/product')"""
)

PAGE_STAGE_EVENTS_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT event_id, page_url_path,
  CASE WHEN starts_with(page_url_path, '/product') THEN 'product' WHEN page_url_path = '/home' THEN 'home'
       WHEN page_url_path = '/cart' THEN 'cart' WHEN page_url_path = '/payment' THEN 'payment'
       WHEN page_url_path = '/confirmation' THEN 'confirmation' END AS stage
FROM views"""
)

PRODUCT_LABELS_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT page_url_path, replace(page_url_path, '/product_', '') AS product, count(*) AS views
FROM views WHERE starts_with(page_url_path, '/product') GROUP BY page_url_path"""
)

FUNNEL_BY_PAGE_SQL = CURRENT_ROWS_SQL + f"SELECT dt_hour, page_url_path, {_FUNNEL} FROM views GROUP BY ALL"

DAILY_FUNNEL_SQL = (
    CURRENT_ROWS_SQL
    + f"""SELECT CAST(to_timestamp(floor(epoch(event_timestamp) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  {_FUNNEL},
  count(DISTINCT click_id) AS sessions,
  count(DISTINCT click_id) FILTER (WHERE page_url_path = '/confirmation') AS confirmed_sessions
FROM views GROUP BY 1"""
)

PURCHASES_PER_VISITOR_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT de.user_custom_id, count(*) AS purchase_cnt, count(DISTINCT p.page_url_path) AS products,
       count(DISTINCT p.click_id) AS sessions
FROM purchases p JOIN de ON de.click_id = p.click_id GROUP BY de.user_custom_id"""
)

TOP_PRODUCTS_PER_DAY_SQL = (
    CURRENT_ROWS_SQL
    + """, daily AS (
  SELECT CAST(to_timestamp(floor(epoch(p.event_timestamp) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
         p.page_url_path, count(*) AS purchase_cnt
  FROM purchases p JOIN de ON de.click_id = p.click_id GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, page_url_path, purchase_cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY purchase_cnt DESC, page_url_path) AS rank FROM daily)
WHERE rank <= 10"""
)

HOURLY_ACTIVE_VISITORS_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT v.dt_hour, count(*) AS views, count(DISTINCT v.click_id) AS sessions,
       count(DISTINCT de.user_custom_id) AS visitors
FROM views v LEFT JOIN de ON de.click_id = v.click_id GROUP BY v.dt_hour"""
)

SESSION_SUMMARY_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT v.click_id, min(v.event_timestamp) AS first_event, max(v.event_timestamp) AS last_event,
  count(*) AS views, count(*) FILTER (WHERE starts_with(v.page_url_path, '/product')) AS product_views,
  count(*) FILTER (WHERE v.page_url_path = '/confirmation') AS confirmations,
  any_value(de.user_custom_id) AS user_custom_id, any_value(de.device_type) AS device_type,
  any_value(ge.geo_region_name) AS geo_region_name
FROM views v LEFT JOIN de ON de.click_id = v.click_id LEFT JOIN ge ON ge.click_id = v.click_id
GROUP BY v.click_id"""
)

SOURCE_CAMPAIGN_CONVERSION_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT utm_source, utm_campaign, count(DISTINCT click_id) AS sessions,
  count(DISTINCT click_id) FILTER (WHERE click_id IN (SELECT click_id FROM confirmation_views)) AS confirmed_sessions,
  count(DISTINCT click_id) FILTER (WHERE click_id IN (SELECT click_id FROM confirmation_views))
    / count(DISTINCT click_id) AS conversion
FROM views GROUP BY utm_source, utm_campaign"""
)

UNIQUE_PURCHASES_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT de.user_custom_id, p.page_url_path, min(p.event_timestamp) AS first_view
FROM purchases p JOIN de ON de.click_id = p.click_id GROUP BY 1, 2"""
)

LEAD_RATIO_SQL = (
    CURRENT_ROWS_SQL
    + f"""SELECT *, CASE WHEN product_page > 0 THEN round_even(confirm_page / product_page * 100, 0) / 100 END AS lead_ratio
FROM (SELECT dt_hour, browser_name, de.device_type, {_FUNNEL}
      FROM views v JOIN de ON de.click_id = v.click_id GROUP BY dt_hour, browser_name, de.device_type)"""
)

ORPHAN_EVENTS_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT 'browser_without_location' AS "check", count(*) AS rows FROM be
  WHERE event_id NOT IN (SELECT event_id FROM le)
UNION ALL SELECT 'location_without_browser', count(*) FROM le WHERE event_id NOT IN (SELECT event_id FROM be)
UNION ALL SELECT 'view_without_device', count(*) FROM views WHERE click_id NOT IN (SELECT click_id FROM de)
UNION ALL SELECT 'view_without_geo', count(*) FROM views WHERE click_id NOT IN (SELECT click_id FROM ge)"""
)

_FOLDED = "translate(regexp_replace({}, '^[\\t-\\r\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{85}}\\p{{Z}}]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_FAMILY_AND_PLATFORM = f"""CASE {_FOLDED.format("browser_name")} WHEN 'chrome' THEN 'Chrome' WHEN 'firefox' THEN 'Firefox'
    WHEN 'internetexplorer' THEN 'InternetExplorer' WHEN 'safari' THEN 'Safari' ELSE 'other' END AS browser_family,
  CASE WHEN {_FOLDED.format("device_type")} = 'mobile' THEN 'phone' ELSE 'other' END AS platform"""

FUNNEL_BY_BROWSER_FAMILY_SQL = (
    CURRENT_ROWS_SQL
    + f"""SELECT dt_hour, {_FAMILY_AND_PLATFORM}, {_FUNNEL}
FROM views v JOIN de ON de.click_id = v.click_id GROUP BY 1, 2, 3"""
)

PURCHASES_BY_BROWSER_FAMILY_SQL = (
    CURRENT_ROWS_SQL
    + f"""SELECT p.dt_hour, p.page_url_path, replace(p.page_url_path, '/product_', '') AS product, {_FAMILY_AND_PLATFORM},
  count(*) AS purchase_cnt
FROM purchases p JOIN de ON de.click_id = p.click_id GROUP BY 1, 2, 3, 4, 5"""
)

TOP_PAGES_BY_BROWSER_FAMILY_SQL = f"""SELECT page_url_path, {_FAMILY_AND_PLATFORM},
  CAST(sum(user_buy_cnt) AS BIGINT) AS user_buy_cnt
FROM ({TOP10_PAGES_BROWSER_DEVICE_SQL}) GROUP BY 1, 2, 3"""

CART_ABANDONMENT_SQL = (
    CURRENT_ROWS_SQL
    + """, sessions AS (
  SELECT click_id, min(event_timestamp) AS first_view,
         bool_or(page_url_path = '/cart') AS has_cart, bool_or(page_url_path = '/payment') AS has_payment,
         bool_or(page_url_path = '/confirmation') AS has_confirmation
  FROM views GROUP BY click_id)
SELECT CAST(to_timestamp(floor(epoch(s.first_view) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(de.device_type, 'unknown') AS device_type,
       count(*) AS cart_sessions, count(*) FILTER (WHERE has_payment) AS payment_sessions,
       count(*) FILTER (WHERE has_confirmation) AS confirmed_sessions,
       1.0 - (count(*) FILTER (WHERE has_confirmation)) / count(*) AS abandonment_rate
FROM sessions s LEFT JOIN de ON de.click_id = s.click_id
WHERE has_cart GROUP BY 1, 2"""
)
