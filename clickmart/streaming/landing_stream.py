"""Landing lines ingested continuously, with the batch load's typing and rejection rules.

Lines arrive as Parquet files of ``archive_path, member_name, line_no, line``;
each member arrives complete within one file.  Every micro-batch is typed with
:mod:`clickmart.sources.landing`: accepted rows are appended to the RAW tables,
bad lines to the quarantine, all lines of rejected members to
``rejected_lines`` and the per-member verdicts to the load report.
All of them are segments labelled by the batch id, so a batch replayed after a
restart replaces its own output; the checkpoint keeps which files were read.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.operators.latest import current_rows
from clickmart.schemas import EVENT_TABLES, KEYS, raw_schema
from clickmart.sources import landing
from clickmart.sources.warehouse import TableStore, read_segments
from clickmart.streaming.incremental import batch_label, start

LINE_SCHEMA = "archive_path string, member_name string, line_no bigint, line string"
REPORT_SCHEMA = (
    "archive_path string, member_name string, target_table string, lines bigint, bad_lines bigint, status string"
)
QUARANTINE_SCHEMA = "archive_path string, member_name string, line_no bigint, target_table string, reason string"


def lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class StreamedRaw:
    """RAW tables, quarantine and load report accumulated by the stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {t: TableStore(spark, f"{root}/{t}", raw_schema(t)) for t in EVENT_TABLES}
        self.quarantine = TableStore(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.report = TableStore(spark, f"{root}/load_report", REPORT_SCHEMA)
        # Every line of every rejected member, kept so the member can be loaded again once fixed.
        self.rejected_lines = TableStore(spark, f"{root}/rejected_lines", LINE_SCHEMA)

    def summary(self) -> DataFrame:
        """Per RAW table: accepted rows and members rejected for a bad line."""
        frames = []
        report = self.report.read()
        for t in EVENT_TABLES:
            rows = self.tables[t].read().agg(F.count(F.lit(1)).alias("rows"))
            rejected = report.where(
                (F.col("target_table") == t) & (F.col("status") == "rejected_bad_line")
            ).agg(F.count(F.lit(1)).alias("rejected_members"))
            # Both sides are one-row aggregates.
            frames.append(rows.crossJoin(rejected).select(F.lit(t).alias("target_table"), "rows", "rejected_members"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def _typed_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Each table's typed lines of a micro-batch, parsed once and kept for the batch's writes.

    Cached blocks lost with an executor are recomputed from the batch's files.
    """
    return {t: landing.table_lines(batch, t).persist() for t in EVENT_TABLES}


def _release(typed: dict[str, DataFrame]) -> None:
    for df in typed.values():
        df.unpersist()


def _errors(typed: dict[str, DataFrame]) -> DataFrame:
    out = None
    for t in EVENT_TABLES:
        part = landing.errors_of(typed[t], t)
        out = part if out is None else out.unionByName(part)
    return out


def ingest_landing(stream: DataFrame, raw: StreamedRaw, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        typed = _typed_batch(batch)
        try:
            errors_path = raw.quarantine.append(_errors(typed), label)
            errors = raw.spark.read.schema(QUARANTINE_SCHEMA).parquet(errors_path)
            raw.report.append(landing.load_report(batch, errors=errors), label)
            rejected = errors.select("archive_path", "member_name").distinct()
            raw.rejected_lines.append(batch.join(rejected, ["archive_path", "member_name"], "left_semi"), label)
            for t in EVENT_TABLES:
                raw.tables[t].append(landing.accepted_of(typed[t], t, rejected), label)
        finally:
            _release(typed)

    return start(stream, handle, checkpoint, available_now)


#: Segments of one size that are folded into one of the next size.
FOLD_SEGMENTS = 16


def fold_batches(store: TableStore, many: int = FOLD_SEGMENTS) -> None:
    """Fold the oldest batch segments of each size into a larger one once there are many; every row stays.

    A row is rewritten once for each size, so the number of segments and the
    writing per row both grow with the logarithm of the number of batches.
    Folded segments have a ``+`` in their label for each size.  The newest batch
    keeps its own label, since a restart may deliver it again.
    """
    size = 0
    while True:
        version, entries = store.state()
        batches = sorted(label for label in entries if label.startswith("batch=") and label.count("+") == size)
        ready = batches[:many]
        if len(batches) <= many:
            return
        rows = read_segments(store.spark, [s for label in ready for s in entries[label]], store.schema)
        folded = f"{ready[-1]}+"
        path = store.write_segment(rows, "folded")
        store.publish({label: segments for label, segments in entries.items() if label not in ready} | {folded: [path]}, version)
        size += 1


def promote_landing(
    stream: DataFrame,
    stores: dict[str, TableStore],
    checkpoint: str,
    available_now: bool = True,
    admit: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = dict,
) -> StreamingQuery:
    """Append every accepted row of arriving lines to the four stores.

    ``admit`` may drop rows from a batch's tables first, as
    :func:`clickmart.plans.erasure.without_erased` does.

    Each batch's rows get an ``insert_time`` one second after the latest one
    already stored, so they replace older versions of their keys.  The batch's
    segment label makes a replayed batch replace its own rows.

    A store is searched for its latest time only when the stream starts or
    another writer has changed it since the last batch; otherwise the stream
    remembers it.  Small segments are folded into larger ones.
    """
    last_written: dict[str, tuple[int | None, _dt.datetime]] = {}

    def latest_time(table: str, label: str) -> _dt.datetime | None:
        version, entries = stores[table].state()
        if table in last_written and last_written[table][0] == version:
            return last_written[table][1]
        earlier = [s for lab in entries if lab != label for s in entries[lab]]
        return read_segments(stores[table].spark, earlier, stores[table].schema).agg(F.max("insert_time")).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        typed = _typed_batch(batch)
        try:
            rejected = _errors(typed).select("archive_path", "member_name").distinct()
            admitted = admit({t: landing.accepted_of(typed[t], t, rejected) for t in EVENT_TABLES})
            for t in EVENT_TABLES:
                latest = latest_time(t, label)
                stamp = (latest + _dt.timedelta(seconds=1)) if latest else _dt.datetime.now(_dt.timezone.utc)
                rows = admitted[t].withColumn("insert_time", F.lit(stamp).cast("timestamp"))
                stores[t].append(rows, label)
                fold_batches(stores[t])
                last_written[t] = (stores[t].state()[0], stamp)
        finally:
            _release(typed)

    return start(stream, handle, checkpoint, available_now)


def promotion_summary(stores: dict[str, TableStore]) -> DataFrame:
    """Per store: rows appended by the stream and distinct keys of its current rows."""
    frames = []
    for t in EVENT_TABLES:
        store = stores[t]
        _, entries = store.state()
        streamed = [s for lab in entries if lab.startswith("batch=") for s in entries[lab]]
        appended = (
            store.spark.read.schema(store.schema).parquet(*streamed).agg(F.count(F.lit(1)).alias("appended_rows"))
            if streamed
            else store.spark.createDataFrame([(0,)], "appended_rows bigint")
        )
        current = current_rows(store.read(), t, [KEYS[t]]).agg(F.count(F.lit(1)).alias("current_rows"))
        # Both sides are one-row aggregates.
        frames.append(
            appended.crossJoin(current).select(F.lit(t).alias("table_name"), "appended_rows", "current_rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
