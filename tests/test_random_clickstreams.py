"""Randomised clickstreams: every report equals its plain SQL statement.

Hypothesis draws small event stores with the awkward parts of real loads -
null values and null keys, repeated keys within and across loads, exact
repeats, odd product paths, sessions without device or geo rows - and the
DataFrame jobs are compared with DuckDB running the direct SQL on the same rows.
All rows are made up by the generator.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickmart.plans import analytics, analytics_sql, marts, marts_sql
from clickmart.schemas import EVENT_TABLES, store_columns, store_schema
from clickmart.sources.tables import EventStores
from helpers import normalise

PATHS = ["/home", "/cart", "/payment", "/confirmation", "/confirmation/", "/product_a", "/product_b",
         "/products", "/product_", "/Product_a", "/product_a/product_b", "/about"]
LOADS = [dt.datetime(2024, 2, d, tzinfo=dt.timezone.utc) for d in (1, 8, 15)]
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _uuid(kind: int, n: int | None) -> str | None:
    return None if n is None else f"00000000-0000-4000-{kind:04d}-{n:012d}"


def maybe(strategy):
    return st.one_of(st.none(), strategy)


browser_rows = st.lists(
    st.tuples(maybe(st.integers(0, 12)), maybe(st.integers(0, 600)), maybe(st.integers(0, 5)),
              maybe(st.sampled_from(["Chrome", "Safari", "chrome "])), st.sampled_from(LOADS)),
    max_size=40,
)
location_rows = st.lists(
    st.tuples(maybe(st.integers(0, 12)), maybe(st.sampled_from(PATHS)), maybe(st.sampled_from(["g", "m", ""])),
              maybe(st.sampled_from(["c1", "c2"])), st.sampled_from(LOADS)),
    max_size=40,
)
session_rows = st.lists(
    st.tuples(maybe(st.integers(0, 5)), maybe(st.sampled_from(["u1", "u2", ""])),
              maybe(st.sampled_from(["Mobile", "Computer"])), maybe(st.sampled_from(["North", "South"])),
              st.sampled_from(LOADS)),
    max_size=12,
)


def _frames(browser, location, sessions):
    b = [(_uuid(8000, e), None if m is None else BASE + dt.timedelta(minutes=m), "pageview", _uuid(9000, c), name,
          "agent", "en", load) for e, m, c, name, load in browser]
    lo = [(_uuid(8000, e), None if p is None else "https://x" + p, p, "", "", "", src, "", camp, load)
          for e, p, src, camp, load in location]
    d = [(_uuid(9000, c), "os 1", "os", "UTC", dtype, True, user, _uuid(7000, c), load)
         for c, user, dtype, region, load in sessions]
    g = [(_uuid(9000, c), "0", "0", "X", "UTC", region, "ip", load) for c, user, dtype, region, load in sessions]
    return {"browser_events": b, "location_events": lo, "device_events": d, "geo_events": g}


CASES = [
    (marts.events_per_hour, marts_sql.EVENTS_PER_HOUR_SQL),
    (marts.products_per_hour, marts_sql.PRODUCTS_PER_HOUR_SQL),
    (marts.top10_pages, marts_sql.TOP10_PAGES_SQL),
    (marts.buys_by_source, marts_sql.BUYS_BY_SOURCE_SQL),
    (marts.users_segment, marts_sql.USERS_SEGMENT_SQL),
    (marts.events_per_hour_browser_device, marts_sql.EVENTS_PER_HOUR_BROWSER_DEVICE_SQL),
    (marts.products_per_hour_browser_device, marts_sql.PRODUCTS_PER_HOUR_BROWSER_DEVICE_SQL),
    (marts.top10_pages_browser_device, marts_sql.TOP10_PAGES_BROWSER_DEVICE_SQL),
    (marts.buyer_profile, marts_sql.BUYER_PROFILE_SQL),
    (analytics.session_summary, analytics_sql.SESSION_SUMMARY_SQL),
    (analytics.unique_purchases, analytics_sql.UNIQUE_PURCHASES_SQL),
]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(browser_rows, location_rows, session_rows)
def test_reports_equal_sql_on_random_stores(spark, browser, location, sessions):
    rows = _frames(browser, location, sessions)
    stores = EventStores(*(spark.createDataFrame(rows[t], store_schema(t)) for t in EVENT_TABLES))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in EVENT_TABLES:
        frame = pd.DataFrame(rows[t], columns=store_columns(t))
        con.register(f"{t}_frame", frame)
        casts = ", ".join(
            f"CAST({c} AS TIMESTAMPTZ) AS {c}" if c in ("event_timestamp", "insert_time")
            else f"CAST({c} AS BOOLEAN) AS {c}" if c == "device_is_mobile" else f"CAST({c} AS VARCHAR) AS {c}"
            for c in store_columns(t)
        )
        con.execute(f"CREATE VIEW {t} AS SELECT {casts} FROM {t}_frame")
    inputs = marts.MartInputs(stores)
    for job, sql in CASES:
        got = sorted((tuple(normalise(v) for v in r) for r in job(inputs).collect()), key=repr)
        want = sorted((tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
        assert got == want, job.__name__
