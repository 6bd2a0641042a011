"""Plain SQL statements of the reports, for DuckDB over the four event tables.

They restate what each report computes in the most direct way - a window
``row_number`` for the current rows, the plain many-to-many join of product
views with confirmation views, distinct counts - and serve as an independent
check of the DataFrame jobs, which are written for scale instead.  They expect
the event tables registered as views named ``browser_events``,
``location_events``, ``device_events`` and ``geo_events``.
"""

from __future__ import annotations

from clickmart.schemas import COLUMNS, KEYS, ZERO_UUID

_SQL_DEFAULTS = {
    "uuid": f"'{ZERO_UUID}'",
    "text": "''",
    "bool": "false",
    "time": "TIMESTAMPTZ '1970-01-01 00:00:00+00'",
}


def _current_cte(table: str, alias: str, source: str | None = None) -> str:
    cols = COLUMNS[table]
    key = KEYS[table]
    filled = ", ".join(f"coalesce({n}, {_SQL_DEFAULTS[k]}) AS {n}" for n, k in cols)
    order = ", ".join(["insert_time DESC"] + [f"{n} DESC" for n, _ in cols if n != key])
    return (
        f"{alias}_filled AS (SELECT {filled}, insert_time FROM {source or table}),\n"
        f"{alias} AS (SELECT * FROM {alias}_filled "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"
    )


# Current rows of the four stores, page views and confirmation views.
CURRENT_ROWS_SQL = (
    "WITH "
    + ",\n".join(
        [
            _current_cte("browser_events", "be"),
            _current_cte("location_events", "le"),
            _current_cte("device_events", "de"),
            _current_cte("geo_events", "ge"),
        ]
    )
    + """,
views AS (
  SELECT be.event_id, be.event_timestamp,
         to_timestamp(floor(epoch(be.event_timestamp) / 3600) * 3600) AS dt_hour,
         be.click_id, be.browser_name, le.page_url_path, le.utm_source, le.utm_campaign
  FROM be JOIN le ON le.event_id = be.event_id),
confirmation_views AS (SELECT click_id FROM views WHERE page_url_path = '/confirmation'),
purchases AS (
  SELECT v.* FROM views v JOIN confirmation_views c ON c.click_id = v.click_id
  WHERE starts_with(v.page_url_path, '/product'))
"""
)

_FUNNEL = """
  count(*) FILTER (WHERE starts_with(page_url_path, '/product')) AS product_page,
  count(*) FILTER (WHERE page_url_path = '/home') AS home_page,
  count(*) FILTER (WHERE page_url_path = '/cart') AS cart_page,
  count(*) FILTER (WHERE page_url_path = '/payment') AS payment_page,
  count(*) FILTER (WHERE page_url_path = '/confirmation') AS confirm_page"""

EVENTS_PER_HOUR_SQL = CURRENT_ROWS_SQL + f"SELECT dt_hour, {_FUNNEL} FROM views GROUP BY dt_hour"

PRODUCTS_PER_HOUR_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT dt_hour, replace(page_url_path, '/product_', '') AS product, count(*) AS purchase_cnt
FROM purchases GROUP BY dt_hour, page_url_path"""
)

_PAGE_BUYS = """page_buys AS (
  SELECT page_url_path, count(*) AS user_buy_cnt
  FROM purchases p JOIN de ON de.click_id = p.click_id GROUP BY page_url_path),
top_pages AS (SELECT * FROM page_buys ORDER BY user_buy_cnt DESC, page_url_path LIMIT 10)
"""

TOP10_PAGES_SQL = CURRENT_ROWS_SQL.rstrip() + ",\n" + _PAGE_BUYS + "SELECT * FROM top_pages"

BUYS_BY_SOURCE_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT p.utm_source, p.utm_campaign, count(*) AS user_buy_cnt
FROM purchases p JOIN de ON de.click_id = p.click_id GROUP BY p.utm_source, p.utm_campaign"""
)

USERS_SEGMENT_SQL = (
    CURRENT_ROWS_SQL.rstrip()
    + """,
counted AS (SELECT v.utm_source, de.user_custom_id FROM views v JOIN de ON de.click_id = v.click_id),
total AS (SELECT count(DISTINCT user_custom_id) AS user_total_cnt FROM counted)
SELECT utm_source, count(DISTINCT user_custom_id) AS user_cnt, any_value(user_total_cnt) AS user_total_cnt,
       round_even(count(DISTINCT user_custom_id) / any_value(user_total_cnt) * 1000, 0) / 1000 AS share
FROM counted, total GROUP BY utm_source"""
)

EVENTS_PER_HOUR_BROWSER_DEVICE_SQL = (
    CURRENT_ROWS_SQL
    + f"""SELECT dt_hour, browser_name, de.device_type, {_FUNNEL}
FROM views v JOIN de ON de.click_id = v.click_id GROUP BY dt_hour, browser_name, de.device_type"""
)

PRODUCTS_PER_HOUR_BROWSER_DEVICE_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT dt_hour, replace(page_url_path, '/product_', '') AS product, browser_name, de.device_type,
       count(*) AS purchase_cnt
FROM purchases p JOIN de ON de.click_id = p.click_id
GROUP BY dt_hour, page_url_path, browser_name, de.device_type"""
)

TOP10_PAGES_BROWSER_DEVICE_SQL = (
    CURRENT_ROWS_SQL.rstrip()
    + ",\n"
    + _PAGE_BUYS
    + """SELECT p.page_url_path, p.browser_name, de.device_type, count(*) AS user_buy_cnt
FROM purchases p JOIN de ON de.click_id = p.click_id
WHERE p.page_url_path IN (SELECT page_url_path FROM top_pages)
GROUP BY p.page_url_path, p.browser_name, de.device_type"""
)

BUYER_PROFILE_SQL = (
    CURRENT_ROWS_SQL
    + """SELECT ge.geo_region_name, de.device_type, de.os_name, de.os, p.page_url_path, count(*) AS user_buy_cnt
FROM purchases p JOIN de ON de.click_id = p.click_id JOIN ge ON ge.click_id = p.click_id
GROUP BY ge.geo_region_name, de.device_type, de.os_name, de.os, p.page_url_path"""
)

MART_SQL = {
    "rep1_events_per_hour": EVENTS_PER_HOUR_SQL,
    "rep2_products_per_hour": PRODUCTS_PER_HOUR_SQL,
    "rep3_top10_pages_buy": TOP10_PAGES_SQL,
    "rep4_buys_source": BUYS_BY_SOURCE_SQL,
    "rep5_users_segment": USERS_SEGMENT_SQL,
    "rep6_1_events_per_our_browsers": EVENTS_PER_HOUR_BROWSER_DEVICE_SQL,
    "rep2_products_per_hour_browsers": PRODUCTS_PER_HOUR_BROWSER_DEVICE_SQL,
    "rep3_top10_pages_buy_browser": TOP10_PAGES_BROWSER_DEVICE_SQL,
    "rep6_4_profile": BUYER_PROFILE_SQL,
}

# Rows of each published reporting table after a refresh.
MART_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, (SELECT count(*) FROM ({sql})) AS rows" for name, sql in MART_SQL.items()
)
