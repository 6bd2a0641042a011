"""Expanding zipped JSON Lines archives into one row per line.

The scan lists every ``*.zip`` file under a root folder, at any depth, with
Spark's ``binaryFile`` source, so it works on any Hadoop file system and the
listing itself is distributed.  A zip archive cannot be split, so each archive
is expanded by one task: members are read in order, decoded as strict UTF-8
and split on ``\\n``, and lines leave the task in bounded Arrow batches.  A
truncated archive or a member that is not UTF-8 raises, which fails the job -
a snapshot is never loaded half.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "archive_path string, member_name string, line_no bigint, line string"
BATCH_LINES = 50_000


#: Names that Spark's file sources pass over when they list a folder.
HIDDEN_NAME = re.compile(r"\.|_(?!metadata|common_metadata)[^=]*$")


def hidden_archives(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """What a listing of ``root`` by Spark leaves out: folders that hold archives, and archives with a hidden name."""
    context = spark.sparkContext
    base = context._jvm.org.apache.hadoop.fs.Path(root)
    files = base.getFileSystem(context._jsc.hadoopConfiguration())
    base = files.makeQualified(base).toString().rstrip("/")
    found, folders, archives = files.listFiles(context._jvm.org.apache.hadoop.fs.Path(root), True), set(), []
    while found.hasNext():
        path = found.next().getPath().toString()
        parts = path[len(base) + 1 :].split("/")
        if not parts[-1].endswith(".zip"):
            continue
        if HIDDEN_NAME.match(parts[-1]):
            archives.append(path)
            continue
        hidden = [depth for depth, name in enumerate(parts[:-1], start=1) if HIDDEN_NAME.match(name)]
        if hidden:
            folders.add("/".join([base, *parts[: hidden[-1]]]))
    return sorted(folders), archives


def _read_under_other_names(spark: SparkSession, archives: list[str]) -> DataFrame:
    """``path, content`` of files whose own names Spark passes over.

    No file is copied or renamed: a view file system, known to this read only,
    shows each under its path in hexadecimal.
    """
    view = f"archives-{uuid.uuid4().hex}"
    reader, shown = spark.read.format("binaryFile"), []
    for path in archives:
        name = path.encode().hex()
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()
        reader = reader.option(f"fs.viewfs.mounttable.{view}.link./{name}", target)
        shown.append(f"viewfs://{view}/{name}")
    path = F.decode(F.unhex(F.substring_index("path", "/", -1)), "UTF-8")
    return reader.load(shown).select(path.alias("path"), "content")


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.zip`` file under ``root`` at any depth, whatever its name or folder: ``archive_path, content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip")
    archives = reader.load(root).select("path", "content")
    folders, files = hidden_archives(spark, root)
    if folders:
        archives = archives.unionByName(reader.load(folders).select("path", "content"))
    if files:
        archives = archives.unionByName(_read_under_other_names(spark, files))
    return archives.select(relative_path(F.col("path"), root).alias("archive_path"), "content")


def _member_lines(archive: str, content: bytes) -> Iterator[tuple[str, str, int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            number, ended = 0, True
            with io.TextIOWrapper(zf.open(info), encoding="utf-8", newline="\n") as lines:
                for number, line in enumerate(lines, start=1):
                    ended = line.endswith("\n")
                    yield archive, info.filename, number, line.removesuffix("\n")
            if ended:  # what follows the last line break is an empty line
                yield archive, info.filename, number + 1, ""


def _expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer: list[tuple[str, str, int, str]] = []
    for batch in batches:
        for archive, content in zip(batch["archive_path"], batch["content"]):
            for row in _member_lines(archive, content):
                buffer.append(row)
                if len(buffer) >= BATCH_LINES:
                    yield pd.DataFrame(buffer, columns=["archive_path", "member_name", "line_no", "line"])
                    buffer = []
    if buffer:
        yield pd.DataFrame(buffer, columns=["archive_path", "member_name", "line_no", "line"])


def relative_path(path: F.Column, root: str) -> F.Column:
    """``path`` relative to ``root``, tolerant of a ``file:`` scheme on either side."""
    plain_root = root.rstrip("/")
    for scheme in ("file://", "file:"):
        if plain_root.startswith(scheme):
            plain_root = plain_root[len(scheme):]
    stripped = F.regexp_replace(path, r"^file:(//)?", "")
    return F.when(
        stripped.startswith(plain_root + "/"), F.substring(stripped, len(plain_root) + 2, 1 << 30)
    ).otherwise(path)


def expand_archives(spark: SparkSession, root: str, spread: bool = True) -> DataFrame:
    """One row per line of every member of every zip archive under ``root``.

    ``archive_path`` is relative to ``root``; ``line_no`` counts from 1 within a
    member; blank lines are kept.

    Each archive is one unsplittable input split, so the scan spreads archives
    over tasks without shuffling their bytes, but one very large archive still
    lands in one task.  With ``spread`` the expanded lines are redistributed
    evenly, so the parsing that follows runs on all executors whatever the
    archive sizes.
    """
    lines = list_archives(spark, root).mapInPandas(_expand_batches, LINE_SCHEMA)
    if not spread:
        return lines
    return lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
