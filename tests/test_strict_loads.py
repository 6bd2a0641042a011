"""Line typing without leniency, repeated loads of one day, and estimates of small groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.plans import approximate, pipeline
from clickmart.sources import landing

U1 = "3a0b63a0-5b13-404c-9c57-ddd2675de47e"
U2 = "1a68641e-4d34-4f46-8104-021668818abf"
LOAD = dt.datetime(2025, 5, 6, 7, 0, tzinfo=dt.timezone.utc)

# Every line below is made up for the tests, the malformed ones on purpose.
DEVICE_LINES = {
    f'{{"click_id":"{U1}"}}{{"click_id":"{U1}"}}': "not_json",
    f'{{"click_id":"{U1}"}},{{"click_id":"{U1}"}}': "not_json",
    f"{{'click_id':'{U1}'}}": "not_json",
    f'{{"click_id":"{U1}","os":NaN}}': "not_json",
    f'{{"click_id":"{U1}\\n"}}': "bad_uuid",
    f'{{"click_id":"{U1}","x":{{"device_is_mobile":true}},"device_is_mobile":"true"}}': "bad_type",
    f'{{"click_id":"{U1}","extra":{{"os":5}},"os":"Linux","device_is_mobile":true}}': None,
}


def _lines(spark, lines, path="landing/2025-05-06/device_events.jsonl.zip"):
    rows = [(path, "m", i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "archive_path string, member_name string, line_no long, line string")


def test_lines_are_read_strictly(spark):
    typed = landing.typed_lines(_lines(spark, [*DEVICE_LINES, " "]), "device_events").orderBy("line_no").collect()
    assert [r["reason"] for r in typed] == list(DEVICE_LINES.values())
    assert typed[-1]["os"] == "Linux" and typed[-1]["device_is_mobile"] is True


def test_text_values_are_kept_as_written(spark):
    written = {
        '{"extra":{"os":5},"os":5.0}': "5.0",
        '{"x":{"os":5},"os":"5.0"}': "5.0",
        '{"os":2e400}': "2e400",
        '{"os_name":": 7,","os" : -0.50 }': "-0.50",
        '{"os":"a \\" 5, b","n":[1,"2",-3]}': 'a " 5, b',
        '{"os":{"a":[1,2.50]}}': '{"a":[1,2.5]}',
        '{"x":[' + '"s",' * 20_000 + '1],"os":1}': "1",
        '{"os":01}': None,
        '{"os":5.}': None,
        '{"os":5 6}': None,
        '{"os":-}': None,
    }
    typed = landing.typed_lines(_lines(spark, written), "device_events").orderBy("line_no").collect()
    assert [None if r["reason"] else r["os"] for r in typed] == list(written.values())


def test_two_snapshots_of_one_day_both_stay(spark, scratch):
    wh = pipeline.Warehouse(spark, f"{scratch}/wh")
    pipeline.bootstrap(wh, _lines(spark, [f'{{"click_id":"{U1}"}}']), LOAD)
    pipeline.load_snapshot(wh, _lines(spark, [f'{{"click_id":"{U2}"}}']))
    for _ in range(2):
        pipeline.promote(wh, "device_events", LOAD)
    assert sorted(r["click_id"] for r in wh.store("device_events").read().collect()) == sorted([U1, U2])


def test_first_failure_cancels_waiting_writes():
    ran = []

    def fail():
        raise ValueError("made to fail")

    tasks = {"bad": fail} | {str(i): (lambda i=i: (__import__("time").sleep(0.2), ran.append(i))) for i in range(20)}
    with pytest.raises(ValueError):
        pipeline.run_all(tasks)
    assert len(ran) < 10


def test_small_groups_are_estimated_within_five_percent(spark):
    ids = spark.range(40_000).select((F.col("id") / 20).cast("long").alias("g"), F.uuid(F.lit(7)).alias("v"))
    estimates = ids.groupBy("g").agg(approximate._distinct("v").alias("n"))
    assert estimates.where("abs(n - 20) > 1").count() == 0
