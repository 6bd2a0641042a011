"""Data-quality and history reports over the accumulated stores.

These read every stored row (all versions), not only the current ones: they
describe how loads delivered the data - repeats, late first arrivals,
corrections and missing values - and keep a type-2 history of sessions.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import utc_day, with_defaults
from clickmart.schemas import COLUMNS, EVENT_TABLES, KEYS, business_columns, store_columns
from clickmart.sources.tables import EventStores

OPEN_END = _dt.date(2077, 1, 1)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_fingerprint(browser: DataFrame) -> DataFrame:
    """A 64-bit xxHash of each stored row's business columns (after defaults).

    Each column is hashed in turn with the previous hash as seed, so moving text
    between columns changes the value; it depends only on the row's values.
    """
    filled = with_defaults(browser, "browser_events")
    return filled.select(
        "event_id",
        "insert_time",
        F.xxhash64(*[F.col(c) for c in business_columns("browser_events")]).alias("fingerprint"),
    )


def _per_load_winners(stored: DataFrame, table: str) -> DataFrame:
    """One row per key and load: the greatest by the business columns."""
    key = KEYS[table]
    rest = [c for c in business_columns(table) if c != key]
    filled = with_defaults(stored.select(*store_columns(table)), table)
    return filled.groupBy(key, "insert_time").agg(F.max(F.struct(*rest)).alias("row"))


def validity_history(device: DataFrame) -> DataFrame:
    """Type-2 history of each session's device record: one row per version.

    Consecutive loads with equal business columns extend a version; a change
    starts a new one.  ``dt_from`` is the UTC date of a version's first load,
    ``dt_to`` the next version's ``dt_from`` (2077-01-01 for the last one).
    The windows are partitioned by session and run over one row per load.
    """
    table = "device_events"
    rest = [c for c in business_columns(table) if c != "click_id"]
    loads = _per_load_winners(device, table)
    by_time = Window.partitionBy("click_id").orderBy("insert_time")
    versions = (
        loads.withColumn(
            "_new", F.coalesce((F.lag("row").over(by_time) != F.col("row")).cast("int"), F.lit(1))
        )
        .withColumn("_version", F.sum("_new").over(by_time))
        .groupBy("click_id", "_version")
        .agg(F.min("insert_time").alias("_first"), F.min_by("row", "insert_time").alias("row"))
    )
    by_version = Window.partitionBy("click_id").orderBy("_version")
    nxt = F.lead(utc_day("_first")).over(by_version)
    return versions.select(
        "click_id",
        *[F.col("row." + c).alias(c) for c in rest],
        utc_day("_first").alias("dt_from"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("dt_to"),
        F.when(nxt.isNull(), 1).otherwise(0).cast("int").alias("is_active"),
    )


def key_change_audit(location: DataFrame) -> DataFrame:
    """Per location column: events whose value differs between first load and current row."""
    table = "location_events"
    rest = [c for c in business_columns(table) if c != "event_id"]
    loads = _per_load_winners(location, table)
    per_key = loads.groupBy("event_id").agg(
        F.min(F.struct("insert_time", "row")).alias("first"),
        F.max(F.struct("insert_time", "row")).alias("last"),
    )
    counts = per_key.agg(
        *[F.count_if(F.col(f"first.row.{c}") != F.col(f"last.row.{c}")).alias(c) for c in rest]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in rest)
    return counts.selectExpr(f"stack({len(rest)}, {pairs}) AS (column_name, changed_keys)")


def late_arrivals_report(browser: DataFrame) -> DataFrame:
    """Per load: its rows, first arrivals of an event, and first arrivals that came late.

    A first arrival is late when its event time lies before the previous load.
    The loads (distinct ``insert_time``) are few; their predecessor is found with
    a window over that small relation only, and it is broadcast: 16 bytes for
    each load, whatever the number of rows.
    """
    loads = browser.select("insert_time").distinct()
    prev = loads.withColumn("prev_load", F.lag("insert_time").over(Window.orderBy("insert_time")))
    rows = browser.select("event_id", "event_timestamp", "insert_time").join(F.broadcast(prev), "insert_time")
    late_candidate = F.col("event_timestamp").isNotNull() & (F.col("event_timestamp") < F.col("prev_load"))
    per_key_load = rows.groupBy("event_id", "insert_time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late_candidate).alias("n_late")
    )
    first = F.min("insert_time").over(Window.partitionBy("event_id"))
    flagged = per_key_load.withColumn(
        "_first", F.col("event_id").isNotNull() & (F.col("insert_time") == first)
    )
    return flagged.groupBy("insert_time").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("_first"), F.col("n")).otherwise(0)).cast("bigint").alias("first_arrivals"),
        F.sum(F.when(F.col("_first"), F.col("n_late")).otherwise(0)).cast("bigint").alias("late_rows"),
    )


def duplicate_rows_report(stores: EventStores) -> DataFrame:
    """Per store: rows, distinct rows, distinct keys, repeated keys and rows with a null key."""
    frames = []
    for table in EVENT_TABLES:
        df = stores.stored(table)
        key = KEYS[table]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        key_stats = per_key.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        )
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        # Both sides hold exactly one row.
        frames.append(
            key_stats.crossJoin(distinct_rows).select(
                F.lit(table).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "distinct_rows",
                "keys",
                "repeated_keys",
                "null_keys",
            )
        )
    return _union_all(frames)


def column_quality_summary(stores: EventStores) -> DataFrame:
    """Null and empty-text counts for every column of the four stores, in one scan each."""
    frames = []
    for table in EVENT_TABLES:
        df = stores.stored(table)
        kinds = dict(COLUMNS[table])
        kinds["insert_time"] = "time"
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in store_columns(table):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            text = kinds[c] in ("text", "uuid")
            aggs.append((F.count_if(F.col(c) == "") if text else F.lit(0).cast("bigint")).alias(f"e_{c}"))
        counts = df.agg(*aggs)
        cols = store_columns(table)
        pairs = ", ".join(f"'{c}', `n_{c}`, `e_{c}`" for c in cols)
        frames.append(
            counts.selectExpr(
                f"'{table}' AS table_name", "_rows AS rows", f"stack({len(cols)}, {pairs}) AS (column_name, nulls, empty)"
            ).select("table_name", "column_name", "rows", "nulls", "empty")
        )
    return _union_all(frames)
