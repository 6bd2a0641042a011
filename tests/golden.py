"""A hand-checked micro clickstream: 20 events in 6 sessions over two loads.

Every value here is made up for the tests.  ``eNN`` and ``cN`` expand to
uuids; times are on 2024-01-01 UTC.  The second load replaces event e20's page
(its session stops being a purchase), turns session c2's device into a Tablet
and repeats e02 unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clickmart.schemas import store_schema
from clickmart.sources.tables import EventStores

LOAD1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
LOAD2 = dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)


def e(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def c(n: int) -> str:
    return f"00000000-0000-4000-9000-{n:012d}"


def at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc)


# event, session, time, browser, path, utm_source, utm_campaign (None: row absent)
EVENTS = [
    (1, 1, "10:05:00", "Chrome", "/home", "google", "spring"),
    (2, 1, "10:10:00", "Chrome", "/product_a", "google", "spring"),
    (3, 1, "10:59:59", "Chrome", "/product_b", "google", "spring"),
    (4, 1, "11:00:00", "Chrome", "/cart", "google", "spring"),
    (5, 1, "11:02:00", "Chrome", "/payment", "google", "spring"),
    (6, 1, "11:03:00", "Chrome", "/confirmation", "direct", "none"),
    (7, 1, "11:10:00", "Chrome", "/product_a", "google", "spring"),
    (8, 2, "10:20:00", "Firefox", "/product_a", "mail", "promo"),
    (9, 2, "10:30:00", "Firefox", "/confirmation", "mail", "promo"),
    (10, 2, "10:40:00", "Firefox", "/confirmation", "mail", "promo"),
    (11, 3, "12:00:00", "Safari", "/product_a", "mail", "promo"),
    (12, 3, "12:05:00", "Safari", "/confirmation", "mail", "promo"),
    (13, 4, "12:10:00", "Chrome", "/product_b", "google", "spring"),
    (14, 4, "12:15:00", "Chrome", "/confirmation", "google", "spring"),
    (15, 5, "12:20:00", "Chrome", "/product_c", "google", "spring"),
    (16, 5, "13:00:00", "Chrome", "/about", "google", "spring"),
    (17, 5, "12:30:00", "Chrome", None, None, None),
    (18, None, None, None, "/confirmation", "google", "spring"),
    (19, 6, "12:40:00", "Safari", "/product_c", "ads", "promo"),
    (20, 6, "12:45:00", "Safari", "/confirmation", "ads", "promo"),
]

# session, visitor, device type, os name, os, region (None: row absent)
SESSIONS = [
    (1, "u1", "Mobile", "Android", "Android 14", "North"),
    (2, "u2", "Computer", "Linux", "Linux 6", "South"),
    (3, "u1", "Mobile", "iOS", "iOS 17", None),
    (4, None, None, None, None, "North"),
    (5, "u3", "Computer", "Linux", "Linux 6", "South"),
    (6, "u4", "Mobile", "iOS", "iOS 17", "North"),
]


def browser_row(ev, load):
    n, s, t, browser = ev[0], ev[1], ev[2], ev[3]
    return (e(n), at(t), "pageview", c(s), browser, "agent", "en-US", load)


def location_row(ev, load, path=None):
    n, path0, src, camp = ev[0], ev[4], ev[5], ev[6]
    p = path or path0
    return (e(n), "https://shop.example" + p, p, "", "", "", src, "", camp, load)


def device_row(s, load, device_type=None):
    n, user, dtype, os_name, os = s[0], s[1], s[2], s[3], s[4]
    return (c(n), os, os_name, "UTC", device_type or dtype, dtype == "Mobile", user, e(900 + n), load)


def geo_row(s, load):
    return (c(s[0]), "55.0", "37.0", "Country", "UTC", s[5], "10.0.0.1", load)


def golden_stores(spark: SparkSession) -> EventStores:
    browser = [browser_row(ev, LOAD1) for ev in EVENTS if ev[1] is not None]
    location = [location_row(ev, LOAD1) for ev in EVENTS if ev[4] is not None]
    device = [device_row(s, LOAD1) for s in SESSIONS if s[1] is not None]
    geo = [geo_row(s, LOAD1) for s in SESSIONS if s[5] is not None]
    # Second load.
    location.append(location_row(EVENTS[19], LOAD2, path="/cart"))
    device.append(device_row(SESSIONS[1], LOAD2, device_type="Tablet"))
    browser.append(browser_row(EVENTS[1], LOAD2))

    def frame(rows, table):
        return spark.createDataFrame(rows, store_schema(table))

    return EventStores(
        frame(browser, "browser_events"),
        frame(location, "location_events"),
        frame(device, "device_events"),
        frame(geo, "geo_events"),
    )


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h)


# Expected rows after both loads, in the reports' column order.
EXPECTED = {
    "events_per_hour": [
        (hour(10), 3, 1, 0, 0, 2),
        (hour(11), 1, 0, 1, 1, 1),
        (hour(12), 4, 0, 1, 0, 2),
        (hour(13), 0, 0, 0, 0, 0),
    ],
    "products_per_hour": [(hour(10), "a", 3), (hour(10), "b", 1), (hour(11), "a", 1), (hour(12), "a", 1), (hour(12), "b", 1)],
    "top10_pages": [("/product_a", 5), ("/product_b", 1)],
    "buys_by_source": [("google", "spring", 3), ("mail", "promo", 3)],
    "users_segment": [("google", 2, 4, 0.5), ("mail", 2, 4, 0.5), ("direct", 1, 4, 0.25), ("ads", 1, 4, 0.25)],
    "events_per_hour_browser_device": [
        (hour(10), "Chrome", "Mobile", 2, 1, 0, 0, 0),
        (hour(10), "Firefox", "Tablet", 1, 0, 0, 0, 2),
        (hour(11), "Chrome", "Mobile", 1, 0, 1, 1, 1),
        (hour(12), "Safari", "Mobile", 2, 0, 1, 0, 1),
        (hour(12), "Chrome", "Computer", 1, 0, 0, 0, 0),
        (hour(13), "Chrome", "Computer", 0, 0, 0, 0, 0),
    ],
    "products_per_hour_browser_device": [
        (hour(10), "a", "Chrome", "Mobile", 1),
        (hour(10), "b", "Chrome", "Mobile", 1),
        (hour(10), "a", "Firefox", "Tablet", 2),
        (hour(11), "a", "Chrome", "Mobile", 1),
        (hour(12), "a", "Safari", "Mobile", 1),
    ],
    "top10_pages_browser_device": [
        ("/product_a", "Chrome", "Mobile", 2),
        ("/product_a", "Firefox", "Tablet", 2),
        ("/product_a", "Safari", "Mobile", 1),
        ("/product_b", "Chrome", "Mobile", 1),
    ],
    "buyer_profile": [
        ("North", "Mobile", "Android", "Android 14", "/product_a", 2),
        ("North", "Mobile", "Android", "Android 14", "/product_b", 1),
        ("South", "Tablet", "Linux", "Linux 6", "/product_a", 2),
    ],
}
