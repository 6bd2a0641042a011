"""Erasing visitors from the event stores, and keeping later loads from bringing them back.

A visitor's sessions are those of any stored device row with their id, replaced
versions included, and their events those of any stored browser row of such a
session.  The erased session and event ids are kept next to the stores.  Every
later load passes :func:`without_erased`, which drops rows of erased sessions
and events, and adds late events of an erased session to the list, so that their
page rows are dropped too, whenever they arrive.

Old segments of the stores are no longer read after an erasure, but they stay on
disk like those of any other rewrite.  :func:`segments_to_remove` lists them for
the retention job that deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.operators.membership import rows_with_ids, rows_without_any
from clickmart.plans.pipeline import Warehouse, run_all
from clickmart.schemas import EVENT_TABLES, ZERO_UUID


def _known(key: str) -> Column:
    """Null and the all-zero uuid stand for many people."""
    return F.col(key).isNotNull() & (F.col(key) != ZERO_UUID)


def _events_of(browser: DataFrame, sessions: DataFrame) -> DataFrame:
    return rows_with_ids(browser.select("event_id", "click_id"), sessions, "click_id").where(_known("event_id")).select("event_id").distinct()


def _remember(wh: Warehouse, ids: DataFrame, key: str) -> None:
    wh.erased.append(ids.select(F.lit(key).alias("key"), F.col(key).alias("id")), f"{key}-{uuid.uuid4().hex}")


def _remembered(wh: Warehouse, key: str) -> DataFrame:
    return wh.erased.read().where(F.col("key") == key).select(F.col("id").alias(key))


def _kept(rows: DataFrame, table: str, sessions: DataFrame, events: DataFrame, visitors: DataFrame | None = None) -> DataFrame:
    """``rows`` of a store without those of erased sessions, events and visitors.

    Nearly all rows stay, so only those that may have to go are shuffled.
    """
    erased = {} if table == "location_events" else {"click_id": sessions}
    if table in ("browser_events", "location_events"):
        erased["event_id"] = events
    if table == "device_events" and visitors is not None:
        erased["user_custom_id"] = visitors
    return rows_without_any(rows, erased)


def without_erased(wh: Warehouse, arriving: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows of one load by table, without those of erased sessions and events."""
    if not wh.erased.exists():
        return arriving
    sessions = _remembered(wh, "click_id")
    if "browser_events" in arriving:
        late = _events_of(arriving["browser_events"], sessions).join(_remembered(wh, "event_id"), "event_id", "left_anti")
        if not late.isEmpty():
            _remember(wh, late, "event_id")
    events = _remembered(wh, "event_id")
    return {table: _kept(rows, table, sessions, events) for table, rows in arriving.items()}


def erase_visitors(wh: Warehouse, visitors: DataFrame) -> DataFrame:
    """Erase everything the four stores hold about ``visitors`` (``user_custom_id``, compared exactly).

    Returns ``table_name, rows_erased, rows_left``.  The erased ids are recorded
    first and each store is replaced only when its new version is complete, so
    an interrupted run can simply be repeated.  Loads keep their own segments.
    """
    visitors = visitors.select("user_custom_id").distinct()
    device, browser = wh.store("device_events").read(), wh.store("browser_events").read()
    sessions = rows_with_ids(device.select("user_custom_id", "click_id"), visitors, "user_custom_id").where(_known("click_id")).select("click_id").distinct()
    _remember(wh, sessions, "click_id")
    _remember(wh, _events_of(browser, _remembered(wh, "click_id")), "event_id")
    sessions, events = _remembered(wh, "click_id"), _remembered(wh, "event_id")

    report = None
    for table in EVENT_TABLES:
        store = wh.store(table)
        version, entries = store.state()

        def rewrite(label: str, store=store, entries=entries, table=table) -> str:
            rows = store.read_labels(entries, [label])
            return store.write_segment(_kept(rows, table, sessions, events, visitors), "kept")

        before = store.read().agg(F.count(F.lit(1)).alias("before"))
        written = run_all({label: (lambda label=label: rewrite(label)) for label in entries})
        store.publish({label: [path] for label, path in written.items()}, version)
        left = store.read().agg(F.count(F.lit(1)).alias("rows_left"))
        # Both sides are one-row aggregates.
        counts = before.crossJoin(left).select(F.lit(table).alias("table_name"), (F.col("before") - F.col("rows_left")).alias("rows_erased"), "rows_left")
        report = counts if report is None else report.unionByName(counts)
    return report


def segments_to_remove(wh: Warehouse) -> list[str]:
    """Segments inside the stores' folders that earlier versions named and the current ones do not."""
    found = []
    for table in EVENT_TABLES:
        store = wh.store(table)
        current = set(store.segments())
        found += [s for s in store.manifest.every_segment() if s not in current and s.startswith(store.folder)]
    return sorted(found)
