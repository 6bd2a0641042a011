"""Continuously maintained stores and reports (Structured Streaming).

Each job is a ``foreachBatch`` sink over a file stream.  Progress lives in the
stream's checkpoint; every micro-batch's output is written as warehouse
segments labelled by the batch id and published through a manifest, so a batch
that is replayed after a restart replaces its own earlier output instead of
adding it twice (see :mod:`clickmart.sources.warehouse`).

* **Current state** (:func:`upsert_latest`): a store's current rows are the
  per-key maximum of all rows ever delivered, and that maximum is associative.
  A batch therefore only appends its own per-key winners; reading takes the
  maximum over the few segments, and :func:`compact_log` folds them into one
  when there are many.  The cost of a batch is proportional to the batch.
* **Hourly funnel** (:func:`maintain_hourly_funnel`): a view's funnel step and
  hour depend on its own event only.  The job keeps the current browser and
  location rows (:class:`EventState`); for the events a batch touches, it
  subtracts their old views' counts and adds their new views' counts, so
  corrections move a count to its new hour or step and repeats never count
  twice.
* **Hourly purchases** (:func:`maintain_products_per_hour`): a purchase depends
  on its whole session (the number of confirmations), so the job keeps product
  views per session, hour and page and confirmations per session as additive
  states, and turns a batch's changes of both into the change of the report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.columns import CONFIRMATION_PATH, funnel_counts, is_product, product_label
from clickmart.operators.attribution import page_views
from clickmart.operators.latest import current_rows
from clickmart.schemas import FUNNEL_STEPS, ZERO_UUID, store_columns, store_schema
from clickmart.sources.tables import EventStores
from clickmart.sources.warehouse import TableStore, read_segments

COMPACT_AFTER_SEGMENTS = 32


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` arriving as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(store_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_label(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def compact_log(store: TableStore, table: str) -> None:
    """Fold a store's segments into one holding its current rows."""
    version, _ = store.state()
    path = store.write_segment(current_rows(store.read(), table).select(*store_columns(table)), "compacted")
    store.publish({"compacted": [path]}, version)


def upsert_latest(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into a current-state store keyed by the table's key."""
    winners = current_rows(batch, table).select(*store_columns(table))
    store.append(winners, batch_label(batch_id))
    if len(store.labels()) > COMPACT_AFTER_SEGMENTS:
        compact_log(store, table)


def latest_location_stream(stream: DataFrame, state: TableStore, checkpoint: str, available_now: bool = True):
    """Keep ``state`` equal to the current rows of every location row seen so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(state, "location_events", batch, batch_id)

    return start(stream, handle, checkpoint, available_now)


# Two-table streams ----------------------------------------------------------------------

_TAG = "_source_table"


def tagged_union(browser: DataFrame, location: DataFrame) -> DataFrame:
    """One stream carrying browser and location rows, tagged with their table."""
    b_cols = store_columns("browser_events")
    l_cols = store_columns("location_events")
    every = list(dict.fromkeys(b_cols + l_cols))

    def widen(df: DataFrame, cols: list[str], name: str) -> DataFrame:
        types = dict(df.dtypes)
        other = {**dict(browser.dtypes), **dict(location.dtypes)}
        return df.select(
            F.lit(name).alias(_TAG),
            *[F.col(c) if c in cols else F.lit(None).cast(other[c]).alias(c) for c in every if c in types or c in other],
        )

    return widen(browser, b_cols, "browser_events").unionByName(widen(location, l_cols, "location_events"))


def _split(batch: DataFrame, table: str) -> DataFrame:
    return batch.where(F.col(_TAG) == table).select(*store_columns(table))


class EventState:
    """Current browser and location rows of everything a stream has seen.

    Each micro-batch appends its own per-key winners as a segment labelled by
    the batch; since the current row is a per-key maximum, the current state is
    the maximum over the segments, whatever their number.  :meth:`compact`
    folds the segments into one every so often, so a batch reads about one
    row per key instead of every version ever delivered.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.browser = TableStore(spark, f"{root}/browser_events", store_schema("browser_events"))
        self.location = TableStore(spark, f"{root}/location_events", store_schema("location_events"))

    def stores(self, exclude: str | None = None) -> EventStores:
        def read(store: TableStore) -> DataFrame:
            _, entries = store.state()
            segs = [s for label in sorted(entries) if label != exclude for s in entries[label]]
            return store.spark.read.schema(store.schema).parquet(*segs) if segs else store.spark.createDataFrame(
                [], store.schema
            )

        empty = store_schema("device_events")
        spark = self.browser.spark
        return EventStores(
            read(self.browser),
            read(self.location),
            spark.createDataFrame([], empty),
            spark.createDataFrame([], store_schema("geo_events")),
        )

    def append(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        for store, table in ((self.browser, "browser_events"), (self.location, "location_events")):
            store.append(current_rows(_split(batch, table), table).select(*store_columns(table)), label)

    def compact(self) -> None:
        """Fold the segments once there are many; call only after the batch's report is published."""
        for store, table in ((self.browser, "browser_events"), (self.location, "location_events")):
            if len(store.labels()) > COMPACT_AFTER_SEGMENTS:
                compact_log(store, table)


def _touched_events(batch: DataFrame) -> DataFrame:
    ids = batch.select(F.coalesce(F.col("event_id"), F.lit(ZERO_UUID)).alias("event_id"))
    return ids.distinct()


def _already_applied(table: TableStore, batch_id: int) -> bool:
    return batch_label(batch_id) in table.state()[1]


def _merge_counts(
    table: TableStore, delta: DataFrame, keys: list[str], measures: list[str], keep: str, batch_id: int
) -> None:
    """Add ``delta`` to a small published report keyed by ``keys``; drop rows whose ``keep`` is 0.

    The report is published under the batch's label, so a replayed batch can
    see that its change is already in.
    """
    version, _ = table.state()
    old = table.read()
    merged = (
        old.unionByName(delta)
        .groupBy(*keys)
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        .where(F.col(keep) != 0)
    )
    label = batch_label(batch_id)
    path = table.write_segment(merged, label)
    table.publish({label: [path]}, version)


def _signed(df: DataFrame, sign: int, measures: list[str]) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in measures], *[(F.col(m) * sign).alias(m) for m in measures])


HOURLY_FUNNEL_SCHEMA = "dt_hour timestamp, views bigint, " + ", ".join(f"{s} bigint" for s in FUNNEL_STEPS)


def maintain_hourly_funnel(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``<root>/report`` equal to the hourly funnel over every row seen so far."""
    log = EventState(spark, f"{root}/state")
    report = TableStore(spark, f"{root}/report", HOURLY_FUNNEL_SCHEMA)
    measures = ["views"] + FUNNEL_STEPS

    def counts(stores: EventStores, touched: DataFrame) -> DataFrame:
        views = page_views(stores).join(touched, "event_id", "left_semi")
        return views.groupBy("dt_hour").agg(F.count(F.lit(1)).alias("views"), *funnel_counts("page_url_path"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(report, batch_id):
            return
        touched = _touched_events(batch)
        label = batch_label(batch_id)
        before = counts(log.stores(exclude=label), touched)
        log.append(batch, batch_id)
        after = counts(log.stores(), touched)
        delta = _signed(before, -1, measures).unionByName(after)
        _merge_counts(report, delta, ["dt_hour"], measures, "views", batch_id)
        log.compact()

    return start(stream, handle, checkpoint, available_now)


PRODUCTS_SCHEMA = "dt_hour timestamp, page_url_path string, purchase_cnt bigint"


class SumState:
    """Additive counts kept as per-batch delta segments.

    The value of a key is the sum of its deltas; reading can first restrict the
    deltas to some keys, so a batch only aggregates the keys it needs.
    :meth:`compact` folds the segments into one every so often.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], measures: list[str]):
        self.store = TableStore(spark, folder, schema)
        self.keys, self.measures = keys, measures

    def read(self, exclude: str | None = None, only: DataFrame | None = None) -> DataFrame:
        _, entries = self.store.state()
        segments = [s for label in sorted(entries) if label != exclude for s in entries[label]]
        deltas = read_segments(self.store.spark, segments, self.store.schema)
        if only is not None:
            deltas = deltas.join(only, only.columns, "left_semi")
        summed = deltas.groupBy(*self.keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])
        nonzero = F.lit(False)
        for m in self.measures:
            nonzero = nonzero | (F.col(m) != 0)
        return summed.where(nonzero)

    def append(self, delta: DataFrame, batch_id: int) -> DataFrame:
        path = self.store.append(delta, batch_label(batch_id))
        return self.store.spark.read.schema(self.store.schema).parquet(path)

    def compact(self) -> None:
        if len(self.store.labels()) > COMPACT_AFTER_SEGMENTS:
            version, _ = self.store.state()
            path = self.store.write_segment(self.read(), "compacted")
            self.store.publish({"compacted": [path]}, version)


FACT_KEYS = ["click_id", "dt_hour", "page_url_path"]


def _view_deltas(views: DataFrame, sign: int) -> tuple[DataFrame, DataFrame]:
    """Signed product-view counts per (session, hour, page) and confirmation counts per session."""
    products = (
        views.where(is_product("page_url_path"))
        .groupBy(*FACT_KEYS)
        .agg((F.count(F.lit(1)) * sign).alias("product_views"))
    )
    confirmations = (
        views.where(F.col("page_url_path") == CONFIRMATION_PATH)
        .groupBy("click_id")
        .agg((F.count(F.lit(1)) * sign).alias("confirmations"))
    )
    return products, confirmations


def maintain_products_per_hour(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``<root>/report`` equal to purchases per hour and page over every row seen so far.

    Besides the current browser and location rows, the job keeps two additive
    states: product views per (session, hour, page) and confirmations per
    session.  A purchase count is ``product views x confirmations`` of its
    session, so for a batch that changes them by ``dn`` and ``dC`` the report
    changes by ``dn x (C + dC)`` on the changed keys plus ``n x dC`` on every key
    of a session whose confirmations changed.  Only those sessions' per-hour
    facts are read - never their raw events - so a long-running session costs
    a number of rows bounded by its hours and pages.
    """
    log = EventState(spark, f"{root}/state")
    facts = SumState(
        spark,
        f"{root}/facts",
        "click_id string, dt_hour timestamp, page_url_path string, product_views bigint",
        FACT_KEYS,
        ["product_views"],
    )
    confirmations = SumState(
        spark, f"{root}/confirmations", "click_id string, confirmations bigint", ["click_id"], ["confirmations"]
    )
    report = TableStore(spark, f"{root}/report", PRODUCTS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(report, batch_id):
            return
        label = batch_label(batch_id)
        touched = _touched_events(batch)
        old_stores = log.stores(exclude=label)
        log.append(batch, batch_id)
        old_views = page_views(old_stores).join(touched, "event_id", "left_semi")
        new_views = page_views(log.stores()).join(touched, "event_id", "left_semi")
        old_products, old_confirmations = _view_deltas(old_views, -1)
        new_products, new_confirmations = _view_deltas(new_views, 1)
        d_products = facts.append(
            old_products.unionByName(new_products)
            .groupBy(*FACT_KEYS)
            .agg(F.sum("product_views").cast("bigint").alias("product_views"))
            .where(F.col("product_views") != 0),
            batch_id,
        )
        d_confirmations = confirmations.append(
            old_confirmations.unionByName(new_confirmations)
            .groupBy("click_id")
            .agg(F.sum("confirmations").cast("bigint").alias("confirmations"))
            .where(F.col("confirmations") != 0),
            batch_id,
        )
        sessions = d_products.select("click_id").unionByName(d_confirmations.select("click_id")).distinct()
        before = confirmations.read(exclude=label, only=sessions).withColumnRenamed("confirmations", "c_old")
        dc = d_confirmations.withColumnRenamed("confirmations", "dc")
        changed_keys = (
            d_products.join(before, "click_id", "left")
            .join(dc, "click_id", "left")
            .select(
                "dt_hour",
                "page_url_path",
                (
                    F.col("product_views") * (F.coalesce("c_old", F.lit(0)) + F.coalesce("dc", F.lit(0)))
                ).alias("purchase_cnt"),
            )
        )
        old_keys = (
            facts.read(exclude=label, only=dc.select("click_id"))
            .join(dc, "click_id")
            .select("dt_hour", "page_url_path", (F.col("product_views") * F.col("dc")).alias("purchase_cnt"))
        )
        delta = changed_keys.unionByName(old_keys)
        _merge_counts(report, delta, ["dt_hour", "page_url_path"], ["purchase_cnt"], "purchase_cnt", batch_id)
        log.compact()
        facts.compact()
        confirmations.compact()

    return start(stream, handle, checkpoint, available_now)


def hourly_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    report = TableStore(spark, f"{root}/report", HOURLY_FUNNEL_SCHEMA)
    return report.read().select("dt_hour", *FUNNEL_STEPS)


def products_per_hour_report(spark: SparkSession, root: str) -> DataFrame:
    report = TableStore(spark, f"{root}/report", PRODUCTS_SCHEMA)
    return report.read().select("dt_hour", product_label("page_url_path").alias("product"), "purchase_cnt")

