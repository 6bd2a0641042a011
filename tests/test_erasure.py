"""Erased visitors are gone from every stored version and stay away; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import stores_from, uid
from clickmart.plans import erasure, pipeline
from clickmart.schemas import EVENT_TABLES, ZERO_UUID
from pyspark.sql import functions as F

LOAD = dt.datetime(2025, 5, 6, 7, 0, tzinfo=dt.timezone.utc)


def _lines(spark, lines):
    rows = [(f"landing/{table}.jsonl.zip", "m", i, line) for i, (table, line) in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "archive_path string, member_name string, line_no long, line string")


def _ids(wh, table, key):
    return sorted(r[key] or "" for r in wh.store(table).read().collect())


def test_erased_visitors_stay_away(spark, scratch):
    stores = stores_from(
        spark,
        [(1, 1, 0, "/home"), (2, 1, 1, "/cart"), (3, 2, 0, "/home"), (4, 3, 0, "/home")],
        [(1, "gone"), (1, "renamed"), (2, "stays"), (3, "gone"), (3, "stays"), (4, "gone ")],
    )
    wh = pipeline.Warehouse(spark, f"{scratch}/wh")
    for table in EVENT_TABLES:
        # The rows of one load without a session or event belong to nobody in particular.
        key = "event_id" if table in ("browser_events", "location_events") else "click_id"
        nobody = stores.stored(table).limit(1).withColumn(key, F.lit(ZERO_UUID))
        if table == "device_events":
            nobody = nobody.withColumn("user_custom_id", F.lit("stays"))
        if table == "browser_events":
            nobody = nobody.withColumn("click_id", F.lit(None).cast("string"))
        wh.store(table).append(stores.stored(table), "first")
        wh.store(table).append(nobody, "second")
    visitors = spark.createDataFrame([("gone",), ("gone",), (None,)], "user_custom_id string")
    report = {r["table_name"]: (r["rows_erased"], r["rows_left"]) for r in erasure.erase_visitors(wh, visitors).collect()}
    assert report == {"browser_events": (3, 2), "location_events": (3, 2), "device_events": (4, 3), "geo_events": (4, 3)}
    assert _ids(wh, "location_events", "event_id") == sorted([ZERO_UUID, uid(8000, 3)])
    assert _ids(wh, "device_events", "click_id") == sorted([ZERO_UUID, uid(9000, 2), uid(9000, 4)])
    assert wh.store("geo_events").labels() == ["first", "second"] and len(erasure.segments_to_remove(wh)) == 8
    assert {r["rows_erased"] for r in erasure.erase_visitors(wh, visitors).collect()} == {0}

    late = [
        ("browser_events", f'{{"event_id":"{uid(8000, 9)}","click_id":"{uid(9000, 1)}"}}'),
        ("browser_events", f'{{"event_id":"{uid(8000, 5)}","click_id":"{uid(9000, 2)}"}}'),
        ("device_events", f'{{"click_id":"{uid(9000, 3)}","user_custom_id":"gone"}}'),
    ]
    pages = [("location_events", f'{{"event_id":"{uid(8000, n)}","page_url_path":"/cart"}}') for n in (1, 5, 9)]
    for day, lines in enumerate((late, pages)):  # the page of a late event comes a load after it
        pipeline.load_snapshot(wh, _lines(spark, lines))
        for table in EVENT_TABLES:
            pipeline.promote(wh, table, LOAD + dt.timedelta(days=day))
    assert _ids(wh, "browser_events", "event_id") == sorted([ZERO_UUID, uid(8000, 3), uid(8000, 5)])
    assert _ids(wh, "location_events", "event_id") == sorted([ZERO_UUID, uid(8000, 3), uid(8000, 5)])
    assert _ids(wh, "device_events", "click_id") == sorted([ZERO_UUID, uid(9000, 2), uid(9000, 4)])


def _shuffled(plan) -> int:
    """Rows that a finished query sent through shuffles."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled(plan.executedPlan())
    if "QueryStage" in name:
        return _shuffled(plan.plan())
    children = plan.children()
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(_shuffled(children.apply(i)) for i in range(children.size()))


def test_rows_that_stay_are_not_shuffled(spark):
    rows = spark.range(20000).selectExpr("'e' || id as event_id", "if(id % 100 = 1, null, 'c' || id % 5000) as click_id")
    rows = rows.unionByName(rows.limit(10))
    sessions = spark.createDataFrame([("c7",), ("c7",), (None,)], "click_id string")
    events = spark.createDataFrame([("e3",), ("e19999",)], "event_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = erasure._kept(rows.where("true"), "browser_events", sessions, events)
        found = kept.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    expected = [r for r in rows.collect() if r["click_id"] != "c7" and r["event_id"] not in ("e3", "e19999")]
    assert sorted(r["event_id"] for r in found) == sorted(r["event_id"] for r in expected)
    assert _shuffled(kept._jdf.queryExecution().executedPlan()) < 1000
