"""Publishing rules of the warehouse jobs: bootstrap, promote, compact, refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.operators.latest import current_rows
from clickmart.plans import marts, pipeline
from clickmart.schemas import EVENT_TABLES, MART_NAMES, MART_SORT_KEYS
from clickmart.sources import landing
from clickmart.sources.tables import EventStores, read_table
from clickmart.sources.warehouse import Manifest
from helpers import rows_of

LOAD = dt.datetime(2025, 5, 6, 7, 0, tzinfo=dt.timezone.utc)


def _warehouse(spark, scratch, name="wh"):
    return pipeline.Warehouse(spark, f"{scratch}/{name}")


def test_only_one_of_two_writers_gets_a_version(spark, scratch):
    manifest = Manifest(spark, f"{scratch}/raced")
    manifest.commit({"first": ["x"]}, None)
    with pytest.raises(FileExistsError):
        manifest.commit({"second": ["y"]}, None)
    assert manifest.latest() == (1, {"first": ["x"]})


def test_snapshot_load_time(spark, small_folder):
    assert pipeline.snapshot_load_time(read_table(spark, small_folder, "landing_lines")) == LOAD


def test_bootstrap_then_refuses_existing(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    lines = read_table(spark, small_folder, "landing_lines")
    counts = {r["table_name"]: r["rows"] for r in pipeline.bootstrap(wh, lines, LOAD).collect()}
    for table in EVENT_TABLES:
        assert counts[table] == landing.accepted_rows(lines, table).count()
    versions = {t: wh.store(t).state()[0] for t in EVENT_TABLES}
    with pytest.raises(FileExistsError):
        pipeline.bootstrap(wh, lines, LOAD)
    assert {t: wh.store(t).state()[0] for t in EVENT_TABLES} == versions


def test_interrupted_bootstrap_is_finished_by_the_next_call(spark, small_folder, scratch, monkeypatch):
    wh = _warehouse(spark, scratch)
    lines = read_table(spark, small_folder, "landing_lines")
    create = pipeline.TableStore.create

    def stops_at_geo(store, entries):
        if store.folder.endswith("geo_events"):
            raise RuntimeError("stopped")
        create(store, entries)

    with monkeypatch.context() as patched:
        patched.setattr(pipeline.TableStore, "create", stops_at_geo)
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.bootstrap(wh, lines, LOAD)
    assert not wh.store("geo_events").exists()
    with pytest.raises(FileExistsError, match="unfinished"):
        pipeline.bootstrap(wh, lines, LOAD + dt.timedelta(days=7))
    counts = {r["table_name"]: r["rows"] for r in pipeline.bootstrap(wh, lines, LOAD).collect()}
    assert counts == {t: landing.accepted_rows(lines, t).count() for t in EVENT_TABLES}
    with pytest.raises(FileExistsError, match="already exist"):
        pipeline.bootstrap(wh, lines, LOAD)


def test_promote_is_idempotent_and_keeps_history(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    table = "browser_events"
    wh.store(table).create({"initial": [f"{small_folder}/{table}.parquet"]})
    pipeline.load_snapshot(wh, read_table(spark, small_folder, "landing_lines"))
    pipeline.promote(wh, table, LOAD)
    once = rows_of(current_rows(wh.store(table).read(), table))
    stored_once = wh.store(table).read().count()
    pipeline.promote(wh, table, LOAD)
    assert rows_of(current_rows(wh.store(table).read(), table)) == once
    assert wh.store(table).read().count() == stored_once
    original = read_table(spark, small_folder, table).count()
    assert stored_once == original + wh.raw(table).count()


def test_failed_load_keeps_previous_snapshot(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    lines = read_table(spark, small_folder, "landing_lines")
    pipeline.load_snapshot(wh, lines)
    before = wh.raw_manifest.latest()
    broken = lines.withColumn("line", F.when(F.col("line_no") > 0, F.raise_error(F.lit("broken archive"))).cast("string"))
    with pytest.raises(Exception):
        pipeline.load_snapshot(wh, broken)
    assert wh.raw_manifest.latest() == before


def test_compaction_changes_no_report(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    wh.attach_stores(small_folder)
    before = {n: rows_of(marts.MART_BUILDERS[n](marts.MartInputs(wh.stores()))) for n in MART_NAMES}
    first = rows_of(pipeline.compact(wh))
    after = {n: rows_of(marts.MART_BUILDERS[n](marts.MartInputs(wh.stores()))) for n in MART_NAMES}
    assert after == before
    assert rows_of(pipeline.compact(wh)) == first
    stores = EventStores.from_folder(spark, small_folder)
    for table in EVENT_TABLES:
        assert rows_of(wh.store(table).read()) == rows_of(stores.current(table))


def test_refresh_publishes_sorted_marts_that_obey_the_laws(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    wh.attach_stores(small_folder)
    counts = {r["mart_name"]: r["rows"] for r in pipeline.refresh_marts(wh, wh.stores()).collect()}
    inputs = marts.MartInputs(EventStores.from_folder(spark, small_folder))
    for name in MART_NAMES:
        published = wh.mart(name)
        assert counts[name] == published.count()
        assert rows_of(published) == rows_of(marts.MART_BUILDERS[name](inputs).select(*published.columns))
        keys = [tuple(r) for r in published.select(*MART_SORT_KEYS[name]).collect()]
        assert keys == sorted(keys, key=lambda k: tuple((v is None, v) for v in k))

    def total(name, col):
        return wh.mart(name).agg(F.sum(col)).first()[0] or 0

    assert total("rep2_products_per_hour", "purchase_cnt") >= total("rep2_products_per_hour_browsers", "purchase_cnt")
    assert total("rep2_products_per_hour_browsers", "purchase_cnt") == total("rep4_buys_source", "user_buy_cnt")
    assert total("rep4_buys_source", "user_buy_cnt") >= total("rep6_4_profile", "user_buy_cnt")
    per_page = {
        r["page_url_path"]: r["s"]
        for r in wh.mart("rep3_top10_pages_buy_browser").groupBy("page_url_path").agg(F.sum("user_buy_cnt").alias("s")).collect()
    }
    assert per_page == {r["page_url_path"]: r["user_buy_cnt"] for r in wh.mart("rep3_top10_pages_buy").collect()}
    seg = wh.mart("rep5_users_segment").collect()
    total_users = seg[0]["user_total_cnt"]
    assert max(r["user_cnt"] for r in seg) <= total_users <= sum(r["user_cnt"] for r in seg)


def test_end_to_end_refresh_equals_reports_on_promoted_stores(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    wh.attach_stores(small_folder)
    lines = read_table(spark, small_folder, "landing_lines")
    counts = {r["mart_name"]: r["rows"] for r in pipeline.run_snapshot(wh, lines, LOAD).collect()}
    stamped = {
        t: read_table(spark, small_folder, t).unionByName(
            landing.accepted_rows(lines, t).withColumn("insert_time", F.lit(LOAD).cast("timestamp"))
        )
        for t in EVENT_TABLES
    }
    inputs = marts.MartInputs(EventStores(*(stamped[t] for t in EVENT_TABLES)))
    for name in MART_NAMES:
        expected = marts.MART_BUILDERS[name](inputs)
        assert counts[name] == expected.count()
        assert rows_of(wh.mart(name)) == rows_of(expected.select(*wh.mart(name).columns))


def test_failed_load_changes_nothing_downstream(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    wh.attach_stores(small_folder)
    lines = read_table(spark, small_folder, "landing_lines")
    pipeline.run_snapshot(wh, lines, LOAD)
    stores_before = {t: wh.store(t).state() for t in EVENT_TABLES}
    marts_before = wh.cdm_manifest.latest()
    broken = lines.withColumn("line", F.when(F.col("line_no") > 0, F.raise_error(F.lit("broken archive"))).cast("string"))
    with pytest.raises(Exception):
        pipeline.run_snapshot(wh, broken, LOAD + dt.timedelta(days=7))
    assert {t: wh.store(t).state() for t in EVENT_TABLES} == stores_before
    assert wh.cdm_manifest.latest() == marts_before


def test_published_tables_are_queryable_by_name(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    wh.attach_stores(small_folder)
    pipeline.run_snapshot(wh, read_table(spark, small_folder, "landing_lines"), LOAD)
    names = wh.register_views()
    assert "cdm_rep1_events_per_hour" in names and "ods_browser_events" in names and "raw_geo_events" in names
    hourly = spark.sql("SELECT sum(product_page) FROM cdm_rep1_events_per_hour").first()[0]
    assert hourly == wh.mart("rep1_events_per_hour").agg(F.sum("product_page")).first()[0]
    assert spark.sql("SELECT count(*) FROM raw_geo_events").first()[0] == wh.raw("geo_events").count()


def test_rejected_members_are_kept_whole(spark, small_folder, scratch):
    wh = _warehouse(spark, scratch)
    lines = read_table(spark, small_folder, "landing_lines")
    pipeline.load_snapshot(wh, lines)
    rejected = wh.raw("load_report").where(F.col("status") == "rejected_bad_line").select("archive_path", "member_name")
    expected = lines.join(rejected, ["archive_path", "member_name"], "left_semi")
    assert rows_of(wh.raw("rejected_lines")) == rows_of(expected)
