"""The warehouse jobs: load a landing snapshot, promote it, compact, refresh marts.

Flow::

    landing lines --load_snapshot--> RAW (4 tables + load report + quarantine)
    RAW --promote--> ODS stores (append, stamped with the load time)
    ODS --refresh_marts--> CDM (nine reporting tables)

Every step writes new segments first and publishes them through a manifest
afterwards (see :mod:`clickmart.sources.warehouse`), so a failing step leaves
the previously published data readable and stops the steps after it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.plans import marts
from clickmart.plans.wide import flat_events
from clickmart.schemas import EVENT_TABLES, KEYS, MART_NAMES, MART_SCHEMAS, MART_SORT_KEYS, raw_schema, store_schema
from clickmart.operators.latest import current_rows
from clickmart.sources import landing
from clickmart.sources.archives import expand_archives, list_archives
from clickmart.sources.tables import EventStores
from clickmart.sources.warehouse import Manifest, TableStore, conform, new_segment, read_segments

# Snapshots are loaded at 07:00 UTC on the day named in their landing folder.
LOAD_HOUR_UTC = 7

REPORT_SCHEMA = (
    "archive_path string, member_name string, target_table string, lines bigint, bad_lines bigint, status string"
)
QUARANTINE_SCHEMA = "archive_path string, member_name string, line_no bigint, target_table string, reason string"
LINE_SCHEMA = "archive_path string, member_name string, line_no bigint, line string"
#: Entry of the bootstrap manifest that names the load of its segments.
BOOTSTRAP_LABEL = "label"


def snapshot_load_time(lines: DataFrame) -> _dt.datetime:
    """Load time of a landing snapshot: 07:00 UTC of the latest date in its archive paths."""
    day = lines.select(F.max(F.regexp_extract("archive_path", r"(\d{4}-\d{2}-\d{2})", 1)).alias("d")).first()["d"]
    if not day:
        return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    date = _dt.date.fromisoformat(day)
    return _dt.datetime(date.year, date.month, date.day, LOAD_HOUR_UTC, tzinfo=_dt.timezone.utc)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @property
    def raw_manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.root}/raw")

    def store(self, table: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/ods/{table}", store_schema(table))

    @property
    def erased(self) -> TableStore:
        """Session and event ids that were erased from the stores (see :mod:`clickmart.plans.erasure`)."""
        return TableStore(self.spark, f"{self.root}/erased", "key string, id string")

    @property
    def bootstrap_manifest(self) -> Manifest:
        """The segments with which the four stores were first created."""
        return Manifest(self.spark, f"{self.root}/ods")

    @property
    def cdm_manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.root}/cdm")

    def mart(self, name: str) -> DataFrame:
        """A published reporting table (empty before the first refresh)."""
        found = self.cdm_manifest.latest()
        segments = [] if found is None else found[1].get(name, [])
        return read_segments(self.spark, segments, MART_SCHEMAS[name])

    def stores(self) -> EventStores:
        return EventStores(*(self.store(t).read() for t in EVENT_TABLES))

    def raw(self, entry: str) -> DataFrame:
        """A table of the published RAW snapshot: an event table, ``load_report``, ``quarantine`` or ``rejected_lines``."""
        found = self.raw_manifest.latest()
        segments = [] if found is None else found[1].get(entry, [])
        schemas = {"load_report": REPORT_SCHEMA, "quarantine": QUARANTINE_SCHEMA, "rejected_lines": LINE_SCHEMA}
        schema = schemas.get(entry) or raw_schema(entry)
        return read_segments(self.spark, segments, schema)

    def register_views(self) -> list[str]:
        """Temp views over the published tables, named ``raw_<t>``, ``ods_<t>`` and ``cdm_<mart>``, for SQL users."""
        names = []
        for table in EVENT_TABLES:
            self.raw(table).createOrReplaceTempView(f"raw_{table}")
            self.store(table).read().createOrReplaceTempView(f"ods_{table}")
            names += [f"raw_{table}", f"ods_{table}"]
        for name in MART_NAMES:
            self.mart(name).createOrReplaceTempView(f"cdm_{name}")
            names.append(f"cdm_{name}")
        return names

    def attach_stores(self, folder: str) -> None:
        """Start the four stores from the tables of an existing table folder (not copied)."""
        for table in EVENT_TABLES:
            self.store(table).create({"initial": [f"{folder.rstrip('/')}/{table}.parquet"]})


# Independent writes submitted at once, so small jobs share the cluster's cores.
CONCURRENT_WRITES = 4


def run_all(tasks: dict[str, Callable[[], str]]) -> dict[str, str]:
    """Run independent write tasks concurrently; the first failure cancels those still waiting and is re-raised."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        done, _ = wait(futures.values(), return_when=FIRST_EXCEPTION)
        failed = next((future.exception() for future in done if future.exception() is not None), None)
        if failed is not None:
            pool.shutdown(cancel_futures=True)
            raise failed
    return {name: future.result() for name, future in futures.items()}


def stage_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Read the landing lines once and keep them by target table, so later steps read only what they need."""
    path = f"{wh.root}/_staging/{uuid.uuid4().hex}/lines"
    landing.prepared(lines).write.mode("errorifexists").partitionBy("target_table").parquet(path)
    return wh.spark.read.schema(f"{LINE_SCHEMA}, blank boolean, target_table string").parquet(path)


def load_snapshot(wh: Warehouse, lines: DataFrame) -> dict[str, list[str]]:
    """Type a landing snapshot and publish it as the new RAW snapshot (see :func:`load_staged`)."""
    return load_staged(wh, stage_lines(wh, lines))


def load_staged(wh: Warehouse, lines: DataFrame) -> dict[str, list[str]]:
    """Publish lines from :func:`stage_lines` as the new RAW snapshot.

    Each table's lines are parsed once and staged with their verdicts (the four
    tables concurrently); the quarantine of bad lines, the per-member load
    report and the four RAW tables are derived from the staged lines and
    written as new segments,
    then published with one manifest commit: the previous snapshot stays
    current until everything is written.  Members with a bad line are
    rejected whole; the load goes on without them.
    """
    found = wh.raw_manifest.latest()
    version = None if found is None else found[0]
    folder = f"{wh.root}/raw"
    run = uuid.uuid4().hex
    typed_paths = run_all(
        {t: (lambda t=t: _stage_path(wh, landing.table_lines(lines, t), f"typed_{t}", run)) for t in EVENT_TABLES}
    )
    typed = {t: wh.spark.read.parquet(typed_paths[t]) for t in EVENT_TABLES}
    entries: dict[str, list[str]] = {}

    quarantine_path = new_segment(f"{folder}/quarantine", "snapshot")
    errors = None
    for table in EVENT_TABLES:
        part = landing.errors_of(typed[table], table)
        errors = part if errors is None else errors.unionByName(part)
    conform(errors, QUARANTINE_SCHEMA).write.mode("errorifexists").parquet(quarantine_path)
    entries["quarantine"] = [quarantine_path]
    quarantine = wh.spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    rejected = quarantine.select("archive_path", "member_name").distinct()

    # Every line of a rejected member, kept with the snapshot so it can be loaded once fixed.
    rejected_path = new_segment(f"{folder}/rejected_lines", "snapshot")
    rejected_lines = lines.select("archive_path", "member_name", "line_no", "line").join(rejected, ["archive_path", "member_name"], "left_semi")
    conform(rejected_lines, LINE_SCHEMA).write.mode("errorifexists").parquet(rejected_path)
    entries["rejected_lines"] = [rejected_path]

    report_path = new_segment(f"{folder}/load_report", "snapshot")
    report = landing.load_report(lines, errors=quarantine)
    conform(report, REPORT_SCHEMA).write.mode("errorifexists").parquet(report_path)
    entries["load_report"] = [report_path]

    def write_raw(table: str) -> str:
        path = new_segment(f"{folder}/{table}", "snapshot")
        rows = landing.accepted_of(typed[table], table, rejected)
        conform(rows, raw_schema(table)).write.mode("errorifexists").parquet(path)
        return path

    written = run_all({t: (lambda t=t: write_raw(t)) for t in EVENT_TABLES})
    entries.update({t: [written[t]] for t in EVENT_TABLES})

    wh.raw_manifest.commit(entries, version)
    return entries


def _stamp(rows: DataFrame, load_time: _dt.datetime) -> DataFrame:
    return rows.withColumn("insert_time", F.lit(load_time).cast("timestamp"))


def _load_prefix(load_time: _dt.datetime) -> str:
    return f"load={load_time.astimezone(_dt.timezone.utc):%Y%m%dT%H%M%S}-raw"


def _load_label(wh: Warehouse, load_time: _dt.datetime) -> str:
    version, _ = wh.raw_manifest.latest()
    return f"{_load_prefix(load_time)}{version}"


def _promotable(wh: Warehouse, table: str) -> DataFrame:
    """The published RAW rows of ``table`` that may enter its store: none of erased sessions and events."""
    from clickmart.plans.erasure import without_erased

    # Late events of an erased session are known from its browser rows.
    tables = dict.fromkeys(["browser_events", table]) if table == "location_events" else [table]
    return without_erased(wh, {t: wh.raw(t) for t in tables})[table]


def promote(wh: Warehouse, table: str, load_time: _dt.datetime) -> None:
    """Append the published RAW rows of ``table``, stamped with ``load_time``, to its store.

    Earlier versions are never deleted.  The segment is labelled by the load
    time and the version of the RAW snapshot, so promoting one snapshot again
    replaces its own rows only, and another snapshot of the same day adds to it.
    """
    wh.store(table).append(_stamp(_promotable(wh, table), load_time), _load_label(wh, load_time))


def bootstrap(wh: Warehouse, lines: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Create the four stores from a landing snapshot; fails before writing if any exists.

    All four segments are written and recorded in one commit before the first
    store is published.  If a run stops between two stores, calling again with
    the same load time publishes the missing ones from that record, without
    reading ``lines``; another load time is refused until that is done.
    """
    existing = [t for t in EVENT_TABLES if wh.store(t).exists()]
    begun = wh.bootstrap_manifest.latest()
    if len(existing) == len(EVENT_TABLES) or (existing and begun is None):
        raise FileExistsError(f"stores already exist: {', '.join(existing)}")
    if begun is None:
        load_snapshot(wh, lines)
        label = _load_label(wh, load_time)
        segments = {t: [wh.store(t).write_segment(_stamp(wh.raw(t), load_time), label)] for t in EVENT_TABLES}
        wh.bootstrap_manifest.commit(segments | {BOOTSTRAP_LABEL: [label]}, None)
    else:
        segments = begun[1]
        label = segments[BOOTSTRAP_LABEL][0]
        if not label.startswith(_load_prefix(load_time)):
            raise FileExistsError(f"an unfinished bootstrap has to be completed first: {label}")
    for table in EVENT_TABLES:
        if table not in existing:
            wh.store(table).create({label: segments[table]})
    return store_row_counts(wh)


def store_row_counts(wh: Warehouse) -> DataFrame:
    frames = [
        wh.store(t).read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in EVENT_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(wh: Warehouse) -> DataFrame:
    """Rewrite each store to its current rows; each store is swapped only when complete."""
    for table in EVENT_TABLES:
        store = wh.store(table)
        version, _ = store.state()
        current = current_rows(store.read(), table)
        path = store.write_segment(current, "compacted")
        store.publish({"compacted": [path]}, version)
    return store_row_counts(wh)


def _stage_path(wh: Warehouse, df: DataFrame, name: str, run: str) -> str:
    path = f"{wh.root}/_staging/{run}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _staged(wh: Warehouse, df: DataFrame, name: str, run: str) -> DataFrame:
    """Write a shared intermediate once and read it back, cutting its lineage."""
    return wh.spark.read.parquet(_stage_path(wh, df, name, run))


def refresh_marts(wh: Warehouse, stores: EventStores) -> DataFrame:
    """Recompute and publish the nine reporting tables.

    The shared relations (views, purchase facts, current device and geo rows)
    are computed once and staged.  The nine tables are then written
    concurrently, each sorted by its sort key into a new segment.  Only when all
    nine are complete does one manifest commit replace them together, so readers
    never mix tables of two refreshes; if any table fails, nothing is published.
    """
    run = uuid.uuid4().hex
    found = wh.cdm_manifest.latest()
    version = None if found is None else found[0]
    base = marts.MartInputs(stores)
    paths = run_all(
        {
            "views": lambda: _stage_path(wh, base.views, "views", run),
            "device": lambda: _stage_path(wh, base.device, "device", run),
            "geo": lambda: _stage_path(wh, base.geo, "geo", run),
        }
    )
    views = wh.spark.read.parquet(paths["views"])
    sessions = _staged(wh, marts.session_activity(views), "sessions", run)
    staged = marts.MartInputs(
        stores,
        views=views,
        facts=_staged(wh, marts.purchase_facts(views, sessions), "facts", run),
        device=wh.spark.read.parquet(paths["device"]),
        geo=wh.spark.read.parquet(paths["geo"]),
        sessions=sessions,
    )

    def write(name: str) -> str:
        result = marts.MART_BUILDERS[name](staged)
        path = new_segment(f"{wh.root}/cdm/{name}", "refresh")
        conform(result, MART_SCHEMAS[name]).orderBy(*MART_SORT_KEYS[name]).write.mode("errorifexists").parquet(path)
        return path

    written = run_all({name: (lambda n=name: write(n)) for name in MART_NAMES})
    wh.cdm_manifest.commit({name: [written[name]] for name in MART_NAMES}, version)
    return mart_row_counts(wh)


def refresh_flat_events(wh: Warehouse) -> DataFrame:
    """Recompute the wide table of all page views and publish it once it is complete."""
    manifest = Manifest(wh.spark, f"{wh.root}/wide")
    found = manifest.latest()
    path = new_segment(f"{wh.root}/wide/flat_events", "refresh")
    flat_events(wh.stores()).write.mode("errorifexists").parquet(path)
    manifest.commit({"flat_events": [path]}, None if found is None else found[0])
    return wh.spark.read.parquet(path)


def mart_row_counts(wh: Warehouse) -> DataFrame:
    frames = [
        wh.mart(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("mart_name"), "rows")
        for n in MART_NAMES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_snapshot(wh: Warehouse, lines: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """End to end: load the snapshot, promote it into the four stores, refresh the marts.

    A failing load raises before any store or mart changes; a failing promotion
    stops the refresh.
    """
    lines = stage_lines(wh, lines)
    load_time = load_time or snapshot_load_time(lines)
    load_staged(wh, lines)
    for table in EVENT_TABLES:
        promote(wh, table, load_time)
    return refresh_marts(wh, wh.stores())


def run_archives(wh: Warehouse, archives: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """:func:`run_snapshot` for the zip archives under the folder ``archives``.

    Every archive is opened once and its lines are staged before anything is
    loaded, so a broken archive raises with RAW, stores and marts unchanged.
    """
    return run_snapshot(wh, expand_archives(wh.spark, archives), load_time)


def archives_to_raw(wh: Warehouse, archives: str) -> DataFrame:
    """Load the zip archives under the folder ``archives`` as the new RAW snapshot and report each table.

    Per RAW table: ``archives`` that feed it, ``loaded_members`` and
    ``rejected_members``, ``rows`` it holds now, and different ``keys`` among
    them.  A table without archives ends empty.  An archive that is cut short or
    not UTF-8 raises, and the earlier snapshot stays.
    """
    load_snapshot(wh, expand_archives(wh.spark, archives))
    # Only the paths of the files are read here.
    files = list_archives(wh.spark, archives).select(landing.routed_table(F.col("archive_path")).alias("target_table"))
    archived = files.groupBy("target_table").agg(F.count(F.lit(1)).alias("archives"))
    members = wh.raw("load_report").groupBy("target_table").agg(
        F.count_if(F.col("status") == "loaded").alias("loaded_members"),
        F.count_if(F.col("status") == "rejected_bad_line").alias("rejected_members"),
    )
    stored = None
    for table in EVENT_TABLES:
        counts = wh.raw(table).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEYS[table]).alias("keys"))
        counts = counts.select(F.lit(table).alias("target_table"), "rows", "keys")
        stored = counts if stored is None else stored.unionByName(counts)
    none = F.lit(0).cast("bigint")
    return stored.join(archived, "target_table", "left").join(members, "target_table", "left").select(
        "target_table", *[F.coalesce(c, none).alias(c) for c in ["archives", "loaded_members", "rejected_members"]], "rows", "keys"
    )
