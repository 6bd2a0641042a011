"""Every archive is read, whatever its name or folder, and loaded into the RAW tables whole or not at all."""

from __future__ import annotations

import os
import zipfile

import pytest

from clickmart.plans.pipeline import Warehouse, archives_to_raw
from clickmart.schemas import EVENT_TABLES
from clickmart.sources.archives import expand_archives
from helpers import rows_of


def _archive(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as made:
        made.writestr("part.jsonl", text)


def test_hidden_names_and_line_numbers(spark, scratch):
    root = f"{scratch}/landing"
    texts = {"a/geo.zip": "x\n\ny\r\n", "_retry/geo.zip": "last", ".b/_c/geo.zip": "", "a/_d=1/geo.zip": "\n",
             "a/_geo.zip": "1\n2", "_retry/.geo é%20.zip": "3"}
    for path, text in texts.items():
        _archive(f"{root}/{path}", text)
    found = sorted((r["archive_path"], r["line_no"], r["line"]) for r in expand_archives(spark, root).collect())
    expected = [(p, n, line) for p, text in texts.items() for n, line in enumerate(text.split("\n"), start=1)]
    assert found == sorted(expected)


def test_archives_to_raw(spark, scratch):
    root, wh = f"{scratch}/landing", Warehouse(spark, f"{scratch}/wh")
    session = "3a0b63a0-5b13-404c-9c57-ddd2675de47e"
    _archive(f"{root}/a/_device_events.jsonl.zip", "{}")  # feeds no table: its name is not that of one
    _archive(f"{root}/_late/device_events.jsonl.zip", f'{{"click_id":"{session}"}}\n{{"click_id":"{session}"}}\n')
    _archive(f"{root}/b/device_events.jsonl.zip", '{"click_id":"damaged"}')
    _archive(f"{root}/b/orders.jsonl.zip", "no order of ours")
    expected = [("browser_events", 0, 0, 0, 0, 0), ("device_events", 2, 1, 1, 2, 1), ("geo_events", 0, 0, 0, 0, 0), ("location_events", 0, 0, 0, 0, 0)]
    for _ in range(2):
        assert rows_of(archives_to_raw(wh, root)) == expected
        assert [r["click_id"] for r in wh.raw("device_events").collect()] == [session] * 2
    _archive(f"{root}/c/geo_events.jsonl.zip", f'{{"click_id":"{session}"}}')
    with open(f"{root}/c/cut_short.zip", "wb") as made:
        made.write(open(f"{root}/c/geo_events.jsonl.zip", "rb").read()[:60])
    with pytest.raises(Exception):
        archives_to_raw(wh, root)
    assert [wh.raw(t).count() for t in EVENT_TABLES] == [0, 0, 2, 0]
