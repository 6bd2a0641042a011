"""Continuous jobs give the batch results whatever the arrival order and restarts.

The test tables are split into one file per load (insert_time) and fed one
file per micro-batch; a second run over the same checkpoint picks up files
added after the first run.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickmart.operators.latest import current_rows
from clickmart.plans import marts
from clickmart.schemas import EVENT_TABLES, store_schema
from clickmart.sources import landing
from clickmart.sources.tables import EventStores, read_table
from clickmart.sources.warehouse import TableStore
from clickmart.streaming import incremental, landing_stream
from helpers import rows_of


def _split_by_load(spark, folder, table, target):
    df = read_table(spark, folder, table)
    loads = sorted(r[0] for r in df.select("insert_time").distinct().collect())
    for i, load in enumerate(loads):
        df.where(F.col("insert_time") == load).coalesce(1).write.parquet(f"{target}/staging-{i:03d}")
    return loads


def _move_in(staging_root, table_dir, indexes):
    os.makedirs(table_dir, exist_ok=True)
    for i in indexes:
        src = f"{staging_root}/staging-{i:03d}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(table_dir, f"load-{i:03d}-{name}"))


def _two_table_stream(spark, root):
    return incremental.tagged_union(
        incremental.table_stream(spark, f"{root}/in/browser_events", "browser_events", max_files_per_trigger=1),
        incremental.table_stream(spark, f"{root}/in/location_events", "location_events", max_files_per_trigger=1),
    )


def _stage(spark, folder, scratch):
    n = 0
    for table in ("browser_events", "location_events"):
        n = len(_split_by_load(spark, folder, table, f"{scratch}/stage/{table}"))
    return n


def test_hourly_funnel_and_products_survive_restart(spark, odd_folder, scratch, monkeypatch):
    # Fold the stream state often, so compaction happens between batches too.
    monkeypatch.setattr(incremental, "COMPACT_AFTER_SEGMENTS", 3)
    loads = _stage(spark, odd_folder, scratch)
    first, rest = range(0, loads // 2), range(loads // 2, loads)
    for table in ("browser_events", "location_events"):
        _move_in(f"{scratch}/stage/{table}", f"{scratch}/in/{table}", first)
    funnel_root, products_root = f"{scratch}/funnel", f"{scratch}/products"
    incremental.run_to_end(
        incremental.maintain_hourly_funnel(spark, _two_table_stream(spark, scratch), funnel_root, f"{funnel_root}/_cp")
    )
    incremental.run_to_end(
        incremental.maintain_products_per_hour(
            spark, _two_table_stream(spark, scratch), products_root, f"{products_root}/_cp"
        )
    )
    for table in ("browser_events", "location_events"):
        _move_in(f"{scratch}/stage/{table}", f"{scratch}/in/{table}", rest)
    incremental.run_to_end(
        incremental.maintain_hourly_funnel(spark, _two_table_stream(spark, scratch), funnel_root, f"{funnel_root}/_cp")
    )
    incremental.run_to_end(
        incremental.maintain_products_per_hour(
            spark, _two_table_stream(spark, scratch), products_root, f"{products_root}/_cp"
        )
    )
    inputs = marts.MartInputs(EventStores.from_folder(spark, odd_folder))
    assert rows_of(incremental.hourly_funnel_report(spark, funnel_root)) == rows_of(marts.events_per_hour(inputs))
    assert rows_of(incremental.products_per_hour_report(spark, products_root)) == rows_of(marts.products_per_hour(inputs))


def test_latest_location_upsert(spark, odd_folder, scratch):
    loads = len(_split_by_load(spark, odd_folder, "location_events", f"{scratch}/stage"))
    # Arrival out of load order still gives the current rows.
    _move_in(f"{scratch}/stage", f"{scratch}/in", reversed(range(loads)))
    state = TableStore(spark, f"{scratch}/state", store_schema("location_events"))
    stream = incremental.table_stream(spark, f"{scratch}/in", "location_events", max_files_per_trigger=2)
    incremental.run_to_end(incremental.latest_location_stream(stream, state, f"{scratch}/_cp"))
    expected = EventStores.from_folder(spark, odd_folder).current("location_events")
    assert rows_of(current_rows(state.read(), "location_events")) == rows_of(expected)


def test_landing_ingest_equals_batch_load(spark, small_folder, scratch):
    lines = read_table(spark, small_folder, "landing_lines")
    members = [tuple(r) for r in lines.select("archive_path", "member_name").distinct().collect()]
    for i, (path, member) in enumerate(sorted(members)):
        lines.where((F.col("archive_path") == path) & (F.col("member_name") == member)).coalesce(1).write.parquet(
            f"{scratch}/stage/{i:03d}"
        )
    _move_in_members = [f"{scratch}/stage/{i:03d}" for i in range(len(members))]
    os.makedirs(f"{scratch}/in")
    for i, src in enumerate(_move_in_members):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), f"{scratch}/in/{i:03d}-{name}")
    raw = landing_stream.StreamedRaw(spark, f"{scratch}/raw")
    stream = landing_stream.lines_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    incremental.run_to_end(landing_stream.ingest_landing(stream, raw, f"{scratch}/_cp"))
    got = {r["target_table"]: (r["rows"], r["rejected_members"]) for r in raw.summary().collect()}
    report = landing.load_report(lines).collect()
    for table in ("browser_events", "location_events", "device_events", "geo_events"):
        rejected = sum(1 for r in report if r["target_table"] == table and r["status"] == "rejected_bad_line")
        assert got[table] == (landing.accepted_rows(lines, table).count(), rejected)
        assert rows_of(raw.tables[table].read()) == rows_of(landing.accepted_rows(lines, table))


def test_promote_stream_survives_restart(spark, small_folder, scratch):
    from clickmart.plans import pipeline
    from clickmart.schemas import EVENT_TABLES, KEYS

    lines = read_table(spark, small_folder, "landing_lines")
    members = sorted(tuple(r) for r in lines.select("archive_path", "member_name").distinct().collect())
    for i, (path, member) in enumerate(members):
        lines.where((F.col("archive_path") == path) & (F.col("member_name") == member)).coalesce(1).write.parquet(
            f"{scratch}/stage/{i:03d}"
        )
    wh = pipeline.Warehouse(spark, f"{scratch}/wh")
    wh.attach_stores(small_folder)
    stores = {t: wh.store(t) for t in EVENT_TABLES}
    half = len(members) // 2
    for phase in (range(0, half), range(half, len(members))):
        os.makedirs(f"{scratch}/in", exist_ok=True)
        for i in phase:
            src = f"{scratch}/stage/{i:03d}"
            for name in os.listdir(src):
                if name.endswith(".parquet"):
                    os.link(os.path.join(src, name), f"{scratch}/in/{i:03d}-{name}")
        stream = landing_stream.lines_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        incremental.run_to_end(landing_stream.promote_landing(stream, stores, f"{scratch}/_cp"))
    got = {r["table_name"]: (r["appended_rows"], r["current_rows"]) for r in landing_stream.promotion_summary(stores).collect()}
    for t in EVENT_TABLES:
        accepted = landing.accepted_rows(lines, t)
        both = read_table(spark, small_folder, t).unionByName(
            accepted.withColumn("insert_time", F.current_timestamp().cast("timestamp"))
        )
        keys = current_rows(both, t, [KEYS[t]]).count()
        assert got[t] == (accepted.count(), keys)
        stamps = [r[0] for r in stores[t].read().agg(F.max("insert_time")).collect()]
        assert stamps[0] is not None


def test_folded_segments_keep_every_row(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", "n long")
    store.create({"initial": []})
    for batch in range(9):
        store.append(spark.range(batch, batch + 2).withColumnRenamed("id", "n"), incremental.batch_label(batch))
        landing_stream.fold_batches(store, many=2)
    assert len(store.labels()) <= 6 and incremental.batch_label(8) in store.labels()
    assert sorted(r["n"] for r in store.read().collect()) == sorted(n for batch in range(9) for n in (batch, batch + 1))


def test_promotion_scans_a_store_only_once(spark, scratch, monkeypatch):
    from clickmart.plans import pipeline

    click = "3a0b63a0-5b13-404c-9c57-ddd2675de47e"
    for i in range(3):  # made-up lines, one file for each micro-batch
        row = [("landing/device_events.jsonl.zip", f"m{i}", 1, f'{{"click_id":"{click}","os":"v{i}"}}')]
        spark.createDataFrame(row, landing_stream.LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    wh, scans = pipeline.Warehouse(spark, f"{scratch}/wh"), []
    stores = {t: wh.store(t) for t in EVENT_TABLES}
    read = landing_stream.read_segments
    monkeypatch.setattr(landing_stream, "read_segments", lambda *args: scans.append(args[1]) or read(*args))
    stream = landing_stream.lines_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)
    incremental.run_to_end(landing_stream.promote_landing(stream, stores, f"{scratch}/_cp"))
    assert len(scans) == len(EVENT_TABLES)
    rows = stores["device_events"].read().orderBy("insert_time").collect()
    assert [r["os"] for r in rows] == ["v0", "v1", "v2"] and len({r["insert_time"] for r in rows}) == 3
