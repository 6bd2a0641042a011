"""Typing, routing and rejection rules of the landing load, and zip expansion."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from clickmart.sources import landing
from clickmart.sources.archives import expand_archives

U1 = "3a0b63a0-5b13-404c-9c57-ddd2675de47e"
U2 = "1a68641e-4d34-4f46-8104-021668818abf"
UP = "6D5DF53F-1B6E-4CDF-8DB2-C4EBEC308CF3"

# Every line below is made up for the tests.
LINES = [
    # routed browser member: good lines with odd but valid values, plus a blank line
    ("in/b/browser_events.jsonl.zip", "m1", 1, f'{{"event_id":"{U1}","event_timestamp":"2024-01-01 10:00:00.789","browser_name":"Chrome","extra":1}}'),
    ("in/b/browser_events.jsonl.zip", "m1", 2, f'{{"event_id":"{UP}","event_timestamp":"2024-01-01T11:30:00","event_type":null}}'),
    ("in/b/browser_events.jsonl.zip", "m1", 3, "   "),
    ("in/b/browser_events.jsonl.zip", "m1", 4, "{}"),
    # second member of the same archive with a malformed uuid: rejected whole
    ("in/b/browser_events.jsonl.zip", "m2", 1, f'{{"event_id":"{U2}"}}'),
    ("in/b/browser_events.jsonl.zip", "m2", 2, '{"event_id":"not-a-uuid"}'),
    # nested prefix, number in a text column, string in a boolean column
    ("in/y=2024/d=01/geo_events.jsonl.zip", "g", 1, f'{{"click_id":"{U1}","geo_latitude":55.750,"geo_region_name":"North"}}'),
    ("in/dev/device_events.jsonl.zip", "d", 1, f'{{"click_id":"{U1}","device_is_mobile":true}}'),
    ("in/dev/device_events.jsonl.zip", "d2", 1, f'{{"click_id":"{U2}","device_is_mobile":"yes"}}'),
    # truncated line and bad time
    ("in/loc/location_events.jsonl.zip", "l", 1, '{"event_id":"' + U1 + '","page_url_path":"/home",'),
    ("in/loc2/location_events.jsonl.zip", "l", 1, f'{{"event_id":"{U1}","page_url_path":"/x"}}'),
    ("in/b2/browser_events.jsonl.zip", "t", 1, f'{{"event_id":"{U1}","event_timestamp":"01/01/2024 10:00"}}'),
    # text after the object, and a line with a carriage return before its end
    ("in/b3/browser_events.jsonl.zip", "x", 1, f'{{"event_id":"{U1}"}} trailing'),
    ("in/b4/browser_events.jsonl.zip", "crlf", 1, f'{{"event_id":"{U2}"}}\r'),
    # unknown tables and a file that is no zip
    ("in/other.jsonl.zip", "o", 1, "{}"),
    ("in/geo_events.zip", "o", 1, "{}"),
    ("in/notes.txt", "o", 1, "{}"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "archive_path string, member_name string, line_no bigint, line string")


def test_routes(spark, lines):
    got = {r["archive_path"]: (r["target_table"], r["status"]) for r in landing.archive_routes(lines).collect()}
    assert got["in/y=2024/d=01/geo_events.jsonl.zip"] == ("geo_events", "routed")
    assert got["in/other.jsonl.zip"] == (None, "unknown_table")
    assert got["in/geo_events.zip"] == (None, "unknown_table")
    assert got["in/notes.txt"] == (None, "ignored")


def test_typed_browser_rows(spark, lines):
    rows = sorted(landing.accepted_rows(lines, "browser_events").collect(), key=lambda r: r["event_id"])
    assert [r["event_id"] for r in rows] == ["00000000-0000-0000-0000-000000000000", U2, U1, UP.lower()]
    by_id = {r["event_id"]: r for r in rows}
    utc = dt.timezone.utc
    assert by_id[U1]["event_timestamp"].astimezone(utc) == dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=utc)
    assert by_id[UP.lower()]["event_timestamp"].astimezone(utc) == dt.datetime(2024, 1, 1, 11, 30, tzinfo=utc)
    assert by_id[UP.lower()]["event_type"] == ""
    assert by_id[U1]["browser_name"] == "Chrome" and by_id[U1]["click_id"] == "00000000-0000-0000-0000-000000000000"


def test_number_kept_as_written(spark, lines):
    (row,) = landing.accepted_rows(lines, "geo_events").collect()
    assert row["geo_latitude"] == "55.750"


def test_parse_errors_and_report(spark, lines):
    errors = {(r["archive_path"], r["member_name"], r["line_no"]): r["reason"] for r in landing.parse_errors(lines).collect()}
    assert errors == {
        ("in/b/browser_events.jsonl.zip", "m2", 2): "bad_uuid",
        ("in/dev/device_events.jsonl.zip", "d2", 1): "bad_type",
        ("in/loc/location_events.jsonl.zip", "l", 1): "not_json",
        ("in/b2/browser_events.jsonl.zip", "t", 1): "bad_time",
        ("in/b3/browser_events.jsonl.zip", "x", 1): "not_json",
    }
    report = {(r["archive_path"], r["member_name"]): r for r in landing.load_report(lines).collect()}
    assert report[("in/b/browser_events.jsonl.zip", "m1")]["lines"] == 3
    assert report[("in/b/browser_events.jsonl.zip", "m1")]["status"] == "loaded"
    assert report[("in/b/browser_events.jsonl.zip", "m2")]["status"] == "rejected_bad_line"
    assert report[("in/other.jsonl.zip", "o")]["status"] == "rejected_unknown_table"
    assert report[("in/other.jsonl.zip", "o")]["bad_lines"] == 0
    assert ("in/notes.txt", "o") not in report
    devices = landing.accepted_rows(lines, "device_events").collect()
    assert [(r["click_id"], r["device_is_mobile"]) for r in devices] == [(U1, True)]
    assert landing.accepted_rows(lines, "location_events").count() == 1


def _write_zip(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members:
            zf.writestr(name, text.encode("utf-8"))


def test_expand_archives_round_trip(spark, scratch):
    root = os.path.join(scratch, "landing")
    _write_zip(os.path.join(root, "a", "browser_events.jsonl.zip"), [("x.jsonl", '{"a":1}\n\n{"b":"é"}'), ("y", "z")])
    _write_zip(os.path.join(root, "a", "b", "c", "geo_events.jsonl.zip"), [("g", "")])
    with open(os.path.join(root, "a", "notes.txt"), "w") as fh:
        fh.write("not an archive")
    got = sorted(tuple(r) for r in expand_archives(spark, root).collect())
    assert got == [
        ("a/b/c/geo_events.jsonl.zip", "g", 1, ""),
        ("a/browser_events.jsonl.zip", "x.jsonl", 1, '{"a":1}'),
        ("a/browser_events.jsonl.zip", "x.jsonl", 2, ""),
        ("a/browser_events.jsonl.zip", "x.jsonl", 3, '{"b":"é"}'),
        ("a/browser_events.jsonl.zip", "y", 1, "z"),
    ]


def test_broken_archive_fails_the_job(spark, scratch):
    root = os.path.join(scratch, "broken")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("m", "line\n" * 100)
    os.makedirs(root)
    with open(os.path.join(root, "geo_events.jsonl.zip"), "wb") as fh:
        fh.write(buf.getvalue()[: len(buf.getvalue()) // 2])
    with pytest.raises(Exception):
        expand_archives(spark, root).collect()


def test_non_utf8_member_fails_the_job(spark, scratch):
    root = os.path.join(scratch, "latin1")
    os.makedirs(root)
    with zipfile.ZipFile(os.path.join(root, "geo_events.jsonl.zip"), "w") as zf:
        zf.writestr("m", "caf\xe9".encode("latin-1"))
    with pytest.raises(Exception):
        expand_archives(spark, root).collect()
