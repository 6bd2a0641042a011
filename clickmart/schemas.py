"""Table layouts of the clickstream warehouse.

Four event tables arrive from the shop's tracker.  Each column has a *kind* that
fixes its Spark type and the default that replaces a missing value:

* ``uuid``  - lower-case 8-4-4-4-12 text, default the all-zero uuid
* ``text``  - free text, default ``''``
* ``time``  - UTC timestamp in whole seconds, default the Unix epoch
* ``bool``  - boolean, default ``false``

The RAW layer holds a table's business columns; the accumulated stores (ODS)
add ``insert_time``, the load time of the snapshot that delivered the row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

ZERO_UUID = "00000000-0000-0000-0000-000000000000"
EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)

EVENT_TABLES = ("browser_events", "location_events", "device_events", "geo_events")

# Business columns of each event table, in table order, with their kinds.
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "browser_events": [
        ("event_id", "uuid"),
        ("event_timestamp", "time"),
        ("event_type", "text"),
        ("click_id", "uuid"),
        ("browser_name", "text"),
        ("browser_user_agent", "text"),
        ("browser_language", "text"),
    ],
    "location_events": [
        ("event_id", "uuid"),
        ("page_url", "text"),
        ("page_url_path", "text"),
        ("referer_url", "text"),
        ("referer_medium", "text"),
        ("utm_medium", "text"),
        ("utm_source", "text"),
        ("utm_content", "text"),
        ("utm_campaign", "text"),
    ],
    "device_events": [
        ("click_id", "uuid"),
        ("os", "text"),
        ("os_name", "text"),
        ("os_timezone", "text"),
        ("device_type", "text"),
        ("device_is_mobile", "bool"),
        ("user_custom_id", "text"),
        ("user_domain_id", "uuid"),
    ],
    "geo_events": [
        ("click_id", "uuid"),
        ("geo_latitude", "text"),
        ("geo_longitude", "text"),
        ("geo_country", "text"),
        ("geo_timezone", "text"),
        ("geo_region_name", "text"),
        ("ip_address", "text"),
    ],
}

# The key each store replaces rows by.
KEYS = {
    "browser_events": "event_id",
    "location_events": "event_id",
    "device_events": "click_id",
    "geo_events": "click_id",
}

_SPARK_TYPES = {
    "uuid": T.StringType(),
    "text": T.StringType(),
    "time": T.TimestampType(),
    "bool": T.BooleanType(),
}


def business_columns(table: str) -> list[str]:
    return [name for name, _ in COLUMNS[table]]


def store_columns(table: str) -> list[str]:
    return business_columns(table) + ["insert_time"]


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in COLUMNS[table]])


def store_schema(table: str) -> T.StructType:
    return T.StructType(raw_schema(table).fields + [T.StructField("insert_time", T.TimestampType(), True)])


FUNNEL_STEPS = ["product_page", "home_page", "cart_page", "payment_page", "confirm_page"]

# Output layouts and sort keys of the nine reporting tables.
MART_SCHEMAS: dict[str, str] = {
    "rep1_events_per_hour": "dt_hour timestamp, product_page bigint, home_page bigint, cart_page bigint, "
    "payment_page bigint, confirm_page bigint",
    "rep2_products_per_hour": "dt_hour timestamp, product string, purchase_cnt bigint",
    "rep3_top10_pages_buy": "page_url_path string, user_buy_cnt bigint",
    "rep4_buys_source": "utm_source string, utm_campaign string, user_buy_cnt bigint",
    "rep5_users_segment": "utm_source string, user_cnt bigint, user_total_cnt bigint, share double",
    "rep6_1_events_per_our_browsers": "dt_hour timestamp, browser_name string, device_type string, "
    "product_page bigint, home_page bigint, cart_page bigint, payment_page bigint, confirm_page bigint",
    "rep2_products_per_hour_browsers": "dt_hour timestamp, product string, browser_name string, "
    "device_type string, purchase_cnt bigint",
    "rep3_top10_pages_buy_browser": "page_url_path string, browser_name string, device_type string, "
    "user_buy_cnt bigint",
    "rep6_4_profile": "geo_region_name string, device_type string, os_name string, os string, "
    "page_url_path string, user_buy_cnt bigint",
}

MART_SORT_KEYS: dict[str, list[str]] = {
    "rep1_events_per_hour": ["dt_hour"],
    "rep2_products_per_hour": ["dt_hour"],
    "rep3_top10_pages_buy": ["page_url_path"],
    "rep4_buys_source": ["utm_source", "utm_campaign"],
    "rep5_users_segment": ["utm_source"],
    "rep6_1_events_per_our_browsers": ["dt_hour", "browser_name", "device_type"],
    "rep2_products_per_hour_browsers": ["dt_hour", "browser_name", "device_type"],
    "rep3_top10_pages_buy_browser": ["page_url_path", "browser_name", "device_type"],
    "rep6_4_profile": ["geo_region_name", "device_type", "os_name", "os", "page_url_path"],
}

MART_NAMES = list(MART_SCHEMAS)
