"""Plain SQL statements of the session, visitor and restatement reports, for DuckDB (see :mod:`marts_sql`)."""

from __future__ import annotations

from clickmart.plans.marts_sql import CURRENT_ROWS_SQL
from clickmart.schemas import COLUMNS

_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
_TIMED = f", timed AS (SELECT * FROM views WHERE event_timestamp <> {_EPOCH})"
_VISITED = _TIMED + ", visited AS (SELECT t.*, de.user_custom_id FROM timed t JOIN de ON de.click_id = t.click_id WHERE de.user_custom_id <> '')"


def _utc_date(time: str) -> str:
    return f"CAST(timezone('UTC', {time}) AS DATE)"


def _monday(time: str) -> str:
    return f"CAST(date_trunc('week', timezone('UTC', {time})) AS DATE)"


SESSION_STEP_REACH_SQL = (
    CURRENT_ROWS_SQL
    + _TIMED
    + f""", s0 AS (SELECT click_id, min(event_timestamp) AS first_view FROM timed GROUP BY 1),
s1 AS (SELECT click_id, min(event_timestamp) AS at FROM timed WHERE starts_with(page_url_path, '/product') GROUP BY 1),
s2 AS (SELECT t.click_id, min(event_timestamp) AS at FROM timed t JOIN s1 ON s1.click_id = t.click_id AND t.event_timestamp >= s1.at
       WHERE page_url_path = '/cart' GROUP BY 1),
s3 AS (SELECT t.click_id, min(event_timestamp) AS at FROM timed t JOIN s2 ON s2.click_id = t.click_id AND t.event_timestamp >= s2.at
       WHERE page_url_path = '/payment' GROUP BY 1),
s4 AS (SELECT t.click_id, min(event_timestamp) AS at FROM timed t JOIN s3 ON s3.click_id = t.click_id AND t.event_timestamp >= s3.at
       WHERE page_url_path = '/confirmation' GROUP BY 1)
SELECT {_utc_date("first_view")} AS day, count(*) AS sessions, count(s1.at) AS reached_product, count(s2.at) AS reached_cart,
  count(s3.at) AS reached_payment, count(s4.at) AS reached_confirmation
FROM s0 LEFT JOIN s1 USING (click_id) LEFT JOIN s2 USING (click_id) LEFT JOIN s3 USING (click_id) LEFT JOIN s4 USING (click_id)
GROUP BY 1"""
)

WEEKLY_VISITOR_RETENTION_SQL = (
    CURRENT_ROWS_SQL
    + _VISITED
    + f""", weeks AS (SELECT DISTINCT user_custom_id, {_monday("event_timestamp")} AS week FROM visited),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY user_custom_id) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS visitors,
  count(*) / (SELECT count(DISTINCT user_custom_id) FROM cohorts c WHERE c.cohort_week = cohorts.cohort_week) AS share
FROM cohorts GROUP BY 1, 2"""
)

FIRST_PURCHASE_JOURNEY_SQL = (
    CURRENT_ROWS_SQL
    + _VISITED
    + """, buying AS (SELECT click_id FROM visited GROUP BY 1
  HAVING bool_or(starts_with(page_url_path, '/product')) AND bool_or(page_url_path = '/confirmation')),
bought AS (SELECT user_custom_id, min(event_timestamp) AS first_purchase FROM visited
  WHERE page_url_path = '/confirmation' AND click_id IN (SELECT click_id FROM buying) GROUP BY 1),
seen AS (SELECT * FROM visited QUALIFY row_number() OVER (PARTITION BY user_custom_id ORDER BY event_timestamp, event_id) = 1)
SELECT b.user_custom_id, s.event_timestamp AS first_seen, s.utm_source AS first_source, s.utm_campaign AS first_campaign, b.first_purchase,
  (SELECT count(DISTINCT click_id) FROM visited v WHERE v.user_custom_id = b.user_custom_id AND v.event_timestamp <= b.first_purchase) AS sessions
FROM bought b JOIN seen s USING (user_custom_id)"""
)

REPEAT_BUYERS_SQL = (
    CURRENT_ROWS_SQL
    + _TIMED
    + f""", weeks AS (SELECT click_id, {_monday("min(event_timestamp)")} AS week FROM timed WHERE page_url_path = '/confirmation' GROUP BY 1),
bought AS (SELECT de.user_custom_id, p.page_url_path, p.click_id, w.week FROM purchases p
  JOIN weeks w ON w.click_id = p.click_id JOIN de ON de.click_id = p.click_id WHERE de.user_custom_id <> ''),
buyers AS (SELECT user_custom_id, count(DISTINCT week) AS visitor_weeks FROM bought GROUP BY 1 HAVING count(DISTINCT week) > 1)
SELECT user_custom_id, page_url_path, any_value(visitor_weeks) AS visitor_weeks, count(DISTINCT week) AS product_weeks,
  count(DISTINCT click_id) AS product_sessions
FROM bought JOIN buyers USING (user_custom_id) GROUP BY 1, 2"""
)

ALSO_BOUGHT_PRODUCTS_SQL = (
    CURRENT_ROWS_SQL
    + """, bought AS (SELECT DISTINCT de.user_custom_id, p.page_url_path FROM purchases p JOIN de ON de.click_id = p.click_id
  WHERE de.user_custom_id <> ''),
pairs AS (SELECT a.page_url_path, b.page_url_path AS also_bought, count(*) AS buyers FROM bought a JOIN bought b
  ON a.user_custom_id = b.user_custom_id AND a.page_url_path <> b.page_url_path GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY page_url_path ORDER BY buyers DESC, also_bought) AS INTEGER) AS rank FROM pairs)
SELECT page_url_path, rank, also_bought, buyers,
  buyers / (SELECT count(*) FROM bought b WHERE b.page_url_path = ranked.page_url_path) AS share
FROM ranked WHERE rank <= 10"""
)

# Every load day's totals, each from the rows loaded by then.
PURCHASE_RESTATEMENTS_SQL = f"""WITH loads AS (
  SELECT {_utc_date("insert_time")} AS load_day FROM browser_events UNION SELECT {_utc_date("insert_time")} FROM location_events),
b AS (SELECT load_day, coalesce(event_id, '00000000-0000-0000-0000-000000000000') AS event_id, coalesce(event_timestamp, {_EPOCH}) AS happened,
        coalesce(event_type, '') AS kind, coalesce(click_id, '00000000-0000-0000-0000-000000000000') AS click_id, insert_time
      FROM loads JOIN browser_events ON {_utc_date("insert_time")} <= load_day),
l AS (SELECT load_day, coalesce(event_id, '00000000-0000-0000-0000-000000000000') AS event_id, coalesce(page_url, '') AS url,
        coalesce(page_url_path, '') AS path, insert_time
      FROM loads JOIN location_events ON {_utc_date("insert_time")} <= load_day),
be AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY load_day, event_id ORDER BY insert_time DESC, happened DESC, kind DESC, click_id DESC) = 1),
le AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY load_day, event_id ORDER BY insert_time DESC, url DESC, path DESC) = 1),
views AS (SELECT be.load_day, be.click_id, {_utc_date("be.happened")} AS day, le.path FROM be JOIN le ON le.load_day = be.load_day AND le.event_id = be.event_id),
totals AS (SELECT v.load_day, v.day, count(*) AS purchases FROM views v JOIN views c
    ON c.load_day = v.load_day AND c.click_id = v.click_id AND c.path = '/confirmation' WHERE starts_with(v.path, '/product') GROUP BY 1, 2),
every AS (SELECT load_day, day, coalesce(purchases, 0) AS purchases FROM loads CROSS JOIN (SELECT DISTINCT day FROM totals) LEFT JOIN totals USING (load_day, day)),
compared AS (SELECT load_day, day, coalesce(lag(purchases) OVER (PARTITION BY day ORDER BY load_day), 0) AS purchases_before, purchases AS purchases_after FROM every)
SELECT * FROM compared WHERE purchases_before <> purchases_after"""

PAGE_ENTRIES_EXITS_SQL = (
    CURRENT_ROWS_SQL
    + _TIMED
    + """, ordered AS (SELECT *, epoch(lead(event_timestamp) OVER s) - epoch(event_timestamp) AS stay,
    row_number() OVER s AS place, count(*) OVER (PARTITION BY click_id) AS n
  FROM timed WINDOW s AS (PARTITION BY click_id ORDER BY event_timestamp, event_id))
SELECT page_url_path, count(*) AS views, count(DISTINCT click_id) AS sessions, count(*) FILTER (WHERE place = 1) AS entries,
  count(*) FILTER (WHERE place = n) AS exits, count(*) FILTER (WHERE n = 1) AS bounces, avg(stay) AS avg_seconds
FROM ordered GROUP BY 1"""
)

_WIDE = {t: ", ".join(f"{a}.{n}" for n, _ in COLUMNS[t] if n not in skipped)
         for t, a, skipped in [("browser_events", "be", ()), ("location_events", "le", ("event_id",)),
                               ("device_events", "de", ("click_id",)), ("geo_events", "ge", ("click_id",))]}
FLAT_EVENT_TABLE_SQL = (
    CURRENT_ROWS_SQL
    + f"""SELECT {", ".join(_WIDE.values())}, (SELECT count(*) FROM confirmation_views c WHERE c.click_id = be.click_id) AS confirmations
FROM be JOIN le ON le.event_id = be.event_id LEFT JOIN de ON de.click_id = be.click_id LEFT JOIN ge ON ge.click_id = be.click_id"""
)
