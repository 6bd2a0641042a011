"""Row fingerprints: equal business columns give equal values, others differ, partitioning is irrelevant."""

from __future__ import annotations

import datetime as dt

from clickmart.plans import quality
from clickmart.schemas import store_schema
from clickmart.sources.tables import read_table
from conftest import table_folder

T1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
E = "00000000-0000-4000-8000-000000000001"
C = "00000000-0000-4000-9000-000000000001"


def test_fingerprint_laws_on_made_up_rows(spark):
    # Browser rows made up for the test; the first field only names the case.
    rows = [
        ("a", E, T1, "pageview", C, "Chrome", "agent", "en", T1),
        ("same values, later load", E, T1, "pageview", C, "Chrome", "agent", "en", T2),
        ("other browser", E, T1, "pageview", C, "Firefox", "agent", "en", T1),
        ("text moved between columns", E, T1, "pageview", C, "Chromeagent", "", "en", T1),
        ("null equals its default", E, T1, "pageview", C, "Chrome", "agent", None, T1),
        ("empty text", E, T1, "pageview", C, "Chrome", "agent", "", T1),
    ]
    df = spark.createDataFrame(rows, "tag string, " + store_schema("browser_events").simpleString()[7:-1].replace(":", " "))
    prints = {}
    for tag in [r[0] for r in rows]:
        one = df.where(df.tag == tag).drop("tag")
        prints[tag] = quality.row_fingerprint(one).first()["fingerprint"]
    assert prints["a"] == prints["same values, later load"]
    assert prints["null equals its default"] == prints["empty text"]
    distinct = {prints[t] for t in ("a", "other browser", "text moved between columns", "empty text")}
    assert len(distinct) == 4


def test_fingerprint_does_not_depend_on_partitioning(spark):
    browser = read_table(spark, table_folder("odd"), "browser_events")
    once = quality.row_fingerprint(browser).groupBy("event_id", "insert_time", "fingerprint").count()
    again = quality.row_fingerprint(browser.repartition(5)).groupBy("event_id", "insert_time", "fingerprint").count()
    assert sorted(map(repr, once.collect())) == sorted(map(repr, again.collect()))
    assert once.agg({"count": "sum"}).first()[0] == browser.count()
