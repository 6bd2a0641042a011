"""Small event stores built row by row for edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clickmart.schemas import store_schema
from clickmart.sources.tables import EventStores

LOAD = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
BASE = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)


def uid(prefix: int, n: int) -> str:
    return f"00000000-0000-4000-{prefix:04d}-{n:012d}"


def stores_from(
    spark: SparkSession,
    views: list[tuple],
    sessions: list[tuple],
) -> EventStores:
    """``views``: (event, session, minute offset, path[, source]); ``sessions``: (session, visitor[, device type])."""
    browser, location, device, geo = [], [], [], []
    for v in views:
        event, session, minute, path = v[:4]
        source = v[4] if len(v) > 4 else "src"
        browser.append((uid(8000, event), BASE + dt.timedelta(minutes=minute), "pageview", uid(9000, session),
                        "Chrome", "agent", "en-US", LOAD))
        location.append((uid(8000, event), "https://shop.example" + path, path, "", "", "", source, "", "camp", LOAD))
    for s in sessions:
        session, visitor = s[:2]
        device_type = s[2] if len(s) > 2 else "Mobile"
        device.append((uid(9000, session), "os 1", "os", "UTC", device_type, True, visitor, uid(7000, session), LOAD))
        geo.append((uid(9000, session), "0", "0", "Country", "UTC", "Region", "10.0.0.1", LOAD))

    def frame(rows, table):
        return spark.createDataFrame(rows, store_schema(table))

    return EventStores(
        frame(browser, "browser_events"),
        frame(location, "location_events"),
        frame(device, "device_events"),
        frame(geo, "geo_events"),
    )
