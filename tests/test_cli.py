"""The command line runs a report, a refresh and a load from zip archives."""

from __future__ import annotations

import os
import zipfile

import pytest

from clickmart.__main__ import main
from clickmart.plans import pipeline
from clickmart.schemas import EVENT_TABLES
from clickmart.sources.tables import read_table
from conftest import table_folder
from helpers import rows_of


def test_report_and_refresh_from_the_command_line(spark, scratch):
    folder = table_folder("sf0.001")
    main(["report", "rep1_events_per_hour", "--tables", folder, "--out", f"{scratch}/hourly"])
    written = spark.read.parquet(f"{scratch}/hourly")
    assert written.count() > 0 and "confirm_page" in written.columns
    main(["refresh", "--tables", folder, "--warehouse", f"{scratch}/wh"])
    assert pipeline.Warehouse(spark, f"{scratch}/wh").mart("rep3_top10_pages_buy").count() == 10
    with pytest.raises(SystemExit):
        main(["refresh", "--tables", folder, "--warehouse", f"{scratch}/wh"])


def test_from_archives_to_marts_and_a_broken_archive(spark, scratch):
    lines = read_table(spark, table_folder("sf0.001"), "landing_lines")
    members: dict[tuple[str, str], list[str]] = {}
    for row in lines.orderBy("archive_path", "member_name", "line_no").collect():
        members.setdefault((row["archive_path"], row["member_name"]), []).append(row["line"])
    for (archive, member), texts in members.items():
        os.makedirs(os.path.dirname(f"{scratch}/zips/{archive}"), exist_ok=True)
        with zipfile.ZipFile(f"{scratch}/zips/{archive}", "a") as made:
            made.writestr(member, "\n".join(texts))
    main(["load", "--archives", f"{scratch}/zips", "--warehouse", f"{scratch}/wh"])
    wh, direct = (pipeline.Warehouse(spark, f"{scratch}/{name}") for name in ("wh", "direct"))
    pipeline.run_snapshot(direct, lines)
    for table in EVENT_TABLES:
        assert rows_of(wh.store(table).read()) == rows_of(direct.store(table).read())

    before = wh.raw_manifest.latest(), wh.cdm_manifest.latest(), [wh.store(t).state() for t in EVENT_TABLES]
    with open(f"{scratch}/zips/cut.zip", "wb") as broken:
        broken.write(b"PK\x03\x04 an archive cut short for this test")
    with pytest.raises(Exception, match="zip"):
        main(["load", "--archives", f"{scratch}/zips", "--warehouse", f"{scratch}/wh"])
    assert before == (wh.raw_manifest.latest(), wh.cdm_manifest.latest(), [wh.store(t).state() for t in EVENT_TABLES])
