"""Removal of long passages that repeat across documents, found by the smallest word k-mer of each window.

Of all k-mers inside a window of
``WINDOW`` words, the one with the smallest hash is the window's anchor, so
equal windows have equal anchors.  Consecutive windows with one anchor form a
*path*, named by the hash of all its words.

* An anchor seen in one document only has nothing to remove.
* A path seen before, in a document with a smaller id, is removed whole.  Inside
  long repeated spans this settles about twenty windows with one row.
* An anchor with several different paths is where a repeated
  span starts or ends.  Only there, and once for each different path, are single
  windows compared, at the place in the source document where the path first
  occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.membership import rows_with_ids
from clickmart.llm.word_hashes import hash_ranges, hash_windows, hash_words
from clickmart.sources.warehouse import cut_lineage, scratch_root

WINDOW = 50
KMER = 8
PATHS = "doc_id long, n_words long, whole_sha256 string, paths array<struct<anchor: long, path: long, start: int, n: int>>"
_PATH = pa.struct([("anchor", pa.int64()), ("path", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_paths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first window and number of windows of every path of a text's word hashes."""
    anchors = sliding_minimum(hash_windows(words, KMER), WINDOW - KMER + 1)
    starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    counts = np.diff(np.concatenate((starts, [len(anchors)])))
    return anchors[starts], hash_ranges(words, starts, starts + counts + WINDOW - 1), starts, counts


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, digests, found, sizes = [], [], [], [0]
        for text in batch.column("text").to_pylist():
            words = (text or b"").split()
            n_words.append(len(words))
            digests.append(_sha256(words))
            if len(words) >= WINDOW:
                found.append(find_paths(hash_words(text)))
            sizes.append(len(found[-1][0]) if len(words) >= WINDOW else 0)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.uint64)] * 2 + [np.empty(0, int)] * 2
        fields = [pa.array(x.view(np.int64)) for x in columns[:2]] + [pa.array(x.astype(np.int32)) for x in columns[2:]]
        paths = pa.StructArray.from_arrays(fields, fields=list(_PATH))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), paths)],
            ["doc_id", "n_words", "whole_sha256", "paths"],
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            windows = hash_windows(hash_words(text), WINDOW)
            starts = np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in spans])
            starts = starts[starts < len(windows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32)),
                 pa.array(windows[starts].view(np.int64))],
                ["doc_id", "start", "window"],
            )


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept_texts, digests = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = text.split()
            gone = np.zeros(len(words), dtype=bool)
            for span in spans:
                gone[span["start"] : span["start"] + span["n"] + WINDOW - 1] = True
            kept = [word for word, out in zip(words, gone.tolist()) if not out]
            removed.append(int(gone.sum()))
            kept_texts.append(b" ".join(kept))
            digests.append(_sha256(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
             pa.array(kept_texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_removed", "kept_sha256", "kept_text"],
        )


def _per_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def repeated_spans(texts: DataFrame, found: DataFrame, work: str) -> DataFrame:
    """``doc_id, start, n``: runs of ``n`` windows, from word ``start``, that a smaller id also has."""
    rows = found.where("doc_id is not null").select("doc_id", F.inline("paths"))
    shared = rows.groupBy("anchor").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y")
    rows = cut_lineage(rows_with_ids(rows, shared.select("anchor"), "anchor"), f"{work}/shared")

    first = cut_lineage(rows.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_id")), f"{work}/first")
    rows = cut_lineage(rows.join(first, ["anchor", "path"]), f"{work}/placed")
    whole = rows.where("doc_id > first_id").select("doc_id", "start", "n")

    branching = first.groupBy("anchor").agg(F.min("path").alias("x"), F.max("path").alias("y")).where("x != y")
    ends = _per_document(rows.where("doc_id = first_id").join(branching.select("anchor"), "anchor"))
    ends = cut_lineage(ends, f"{work}/ends")
    windows = rows_with_ids(texts, ends, "doc_id").join(ends, "doc_id").mapInArrow(
        _windows, "doc_id long, start int, window long"
    )
    windows = cut_lineage(windows, f"{work}/windows")
    earlier = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    single = windows.join(earlier.where("first_id < last_id"), "window").where("doc_id > first_id")
    return whole.unionByName(single.select("doc_id", "start", F.lit(1).alias("n")))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row of ``documents`` (``doc_id, text``).

    Removes every word inside a run of ``WINDOW`` words that also starts in a
    document with a smaller id.  Words are runs of characters other than space
    and 0x09-0x0D, unchanged.  ``kept_sha256`` is the digest of the kept words
    joined by single spaces; ``kept_text`` is that text where words were
    removed, else null.  A null text has no words.  An id must name one text:
    repeated rows share one result.  Rows without an id are left whole and
    remove nothing.
    """
    work = scratch_root(documents.sparkSession, "passages")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = cut_lineage(texts.mapInArrow(_paths, PATHS), f"{work}/paths")
    spans = cut_lineage(_per_document(repeated_spans(texts, found, work)), f"{work}/spans")
    cleaned = (
        rows_with_ids(texts, spans, "doc_id")
        .join(spans, "doc_id")
        .mapInArrow(_without_spans, "doc_id long, n_removed long, kept_sha256 string, kept_text string")
        .dropDuplicates(["doc_id"])
    )
    return found.select("doc_id", "n_words", "whole_sha256").join(cleaned, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        "kept_text",
    )
