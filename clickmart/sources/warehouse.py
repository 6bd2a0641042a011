"""A folder-based warehouse with atomic publishing.

Layout under a root folder (any Hadoop file system path)::

    <root>/raw/_manifest/v=<n>/          RAW snapshot manifest (all tables at once)
    <root>/raw/<table>/<segment>/         Parquet segments of RAW tables
    <root>/ods/_manifest/v=1/             segments with which the stores were first created
    <root>/ods/<table>/_manifest/v=<n>/   one manifest per accumulated store
    <root>/ods/<table>/<segment>/
    <root>/cdm/<mart>/_manifest/v=<n>/    one manifest per reporting table
    <root>/cdm/<mart>/<segment>/

Data is only ever written into new segment folders.  A *manifest* names the
segments that make up a table; publishing is writing the next manifest version,
a small JSON dataset that is written aside and renamed into place.
Readers take the highest committed version.  So a job that fails half-way
leaves the previous version readable, two writers racing for one version make
one of them fail, and a reader never sees a half-written table.  This rests on
an atomic rename; on an object store that copies instead, only one job may write
at a time.  Old segments stay on disk; removing them is left to a retention
policy outside this library.

Segments may also name Parquet data outside the warehouse (such as an existing
table folder), which lets a store start from data already on disk without
copying it.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MANIFEST_DIR = "_manifest"


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the session's shared checkpoint folder.

    The folder is named by ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without either gets a local temporary
    folder, since then driver and executors share one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="clickmart-")
    return f"{base.rstrip('/')}/clickmart-{purpose}-{uuid.uuid4().hex}"


def rename_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder through the Hadoop file system; raises ``FileExistsError`` if ``target`` exists."""
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(context._jsc.hadoopConfiguration())
    no_options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(hadoop.Path(source), hadoop.Path(target), no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise FileExistsError(f"another writer made {target} first") from error
        raise


@dataclass
class Manifest:
    """Versioned list of named segment groups at ``<folder>/_manifest``."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/{MANIFEST_DIR}"

    def latest(self) -> tuple[int, dict[str, list[str]]] | None:
        """The highest committed version and its entries, or None before the first commit.

        Versions are found by listing the manifest folder; only the newest one
        is read, so the cost does not grow with the number of versions kept.
        """
        try:
            files = self.spark.read.format("text").load(self.path).inputFiles()
        except AnalysisException:
            return None
        versions = [int(m.group(1)) for f in files if (m := re.search(r"/v=(\d+)/[^/]+$", f))]
        if not versions:
            return None
        version = max(versions)
        # A manifest is a few rows of metadata.
        rows = self.spark.read.schema("entry string, segments array<string>").json(f"{self.path}/v={version}").collect()
        return version, {r["entry"]: list(r["segments"] or []) for r in rows}

    def every_segment(self) -> set[str]:
        """All segments named by any committed version."""
        if self.latest() is None:
            return set()
        rows = self.spark.read.schema("entry string, segments array<string>").json(f"{self.path}/v=*")
        return {r["s"] for r in rows.select(F.explode("segments").alias("s")).distinct().collect()}

    def commit(self, entries: dict[str, list[str]], expected_version: int | None) -> int:
        """Publish ``entries`` as the next version; fails if another writer got there first.

        The version is written aside and then renamed into place, so it appears
        whole, and only one of several writers can give it its name.
        """
        version = (expected_version or 0) + 1
        staged = f"{self.path}/_staged-{uuid.uuid4().hex}"
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("entry"),
                    F.array(*[F.lit(s) for s in segs]).cast("array<string>").alias("segments"),
                )
                for name, segs in entries.items()
            ]
        )
        (
            self.spark.range(1)
            .select(F.explode(rows).alias("e"))
            .select("e.entry", "e.segments")
            .coalesce(1)
            .write.mode("errorifexists")
            .json(staged)
        )
        rename_to_new(self.spark, staged, f"{self.path}/v={version}")
        return version


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the columns, order and types of a declared schema.

    Columns are matched by name; a column that cannot be cast safely, or is
    missing, fails the write instead of storing a different layout.
    """
    struct = schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)
    return df.to(struct)


def new_segment(folder: str, label: str) -> str:
    return f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def read_segments(spark: SparkSession, segments: list[str], schema) -> DataFrame:
    if not segments:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*segments)


@dataclass
class TableStore:
    """One table made of segments, published through its own manifest.

    Entry names in the manifest are segment *labels*; appending under a label
    that is already present replaces that label's segments, which makes a
    repeated append of the same load idempotent.
    """

    spark: SparkSession
    folder: str
    schema: object

    @property
    def manifest(self) -> Manifest:
        return Manifest(self.spark, self.folder)

    def exists(self) -> bool:
        return self.manifest.latest() is not None

    def state(self) -> tuple[int | None, dict[str, list[str]]]:
        found = self.manifest.latest()
        return (None, {}) if found is None else found

    def segments(self) -> list[str]:
        _, entries = self.state()
        return [s for label in sorted(entries) for s in entries[label]]

    def labels(self) -> list[str]:
        return sorted(self.state()[1])

    def read(self) -> DataFrame:
        return read_segments(self.spark, self.segments(), self.schema)

    def read_labels(self, entries: dict[str, list[str]], labels: list[str]) -> DataFrame:
        """Rows of some of the segments of a state."""
        return read_segments(self.spark, [s for label in labels for s in entries[label]], self.schema)

    def write_segment(self, df: DataFrame, label: str) -> str:
        """Write ``df`` as a new segment, conformed to the table's declared schema."""
        path = new_segment(self.folder, label)
        conform(df, self.schema).write.mode("errorifexists").parquet(path)
        return path

    def publish(self, entries: dict[str, list[str]], version: int | None) -> None:
        self.manifest.commit(entries, version)

    def create(self, entries: dict[str, list[str]]) -> None:
        """Publish the first version; fails if the store already exists."""
        if self.exists():
            raise FileExistsError(f"store already exists: {self.folder}")
        self.publish(entries, None)

    def append(self, df: DataFrame, label: str) -> str:
        version, entries = self.state()
        path = self.write_segment(df, label)
        entries = dict(entries)
        entries[label] = [path]
        self.publish(entries, version)
        return path

    def replace(self, df: DataFrame, label: str = "v") -> str:
        version, _ = self.state()
        path = self.write_segment(df, label)
        self.publish({label: [path]}, version)
        return path


def cut_lineage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and continue from the written copy.

    Used between rounds of iterative jobs: the next round's plan starts at the
    written data instead of replaying every earlier round, and the copy lives in
    a shared folder, so it survives the loss of the executors that wrote it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
