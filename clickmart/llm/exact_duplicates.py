"""Exact duplicate documents through counting quotient filters.

Every partition turns its texts' 64-bit fingerprints into a counting quotient
filter: fingerprints are grouped by their leading bits (the quotient) and kept
as sorted remainders with counts.  Filters of all partitions merge slot by slot
without loss, since equal remainders of one quotient are equal fingerprints.
Only texts whose fingerprint has a merged count above one are then compared
byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.membership import rows_with_ids
from clickmart.sources.warehouse import cut_lineage, scratch_root

SLOT_REMAINDERS = 50_000
LEAST_QUOTIENT_BITS = 6


def _partition_filter(quotient_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy().view(np.uint64) for batch in batches]
        if not parts:
            return
        fingerprints, counts = np.unique(np.concatenate(parts), return_counts=True)
        quotients = (fingerprints >> np.uint64(64 - quotient_bits)).astype(np.int64)
        remainders = fingerprints & np.uint64(2 ** (64 - quotient_bits) - 1)
        slots, starts = np.unique(quotients, return_index=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(slots),
                pa.array([x.tobytes() for x in np.split(remainders, starts[1:])], pa.binary()),
                pa.array([x.astype(np.int64).tobytes() for x in np.split(counts, starts[1:])], pa.binary()),
            ],
            ["quotient", "remainders", "counts"],
        )

    return build


def _merge_slot(quotient_bits: int) -> Callable[[pa.Table], pa.Table]:
    def merge(slot: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(slot.column("remainders").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(slot.column("counts").to_pylist()), np.int64)
        merged, place = np.unique(remainders, return_inverse=True)
        totals = np.bincount(place, weights=counts)
        quotient = np.uint64(slot.column("quotient")[0].as_py()) << np.uint64(64 - quotient_bits)
        return pa.table({"fingerprint": (merged[totals > 1] | quotient).view(np.int64)})

    return merge


def repeated_fingerprints(fingerprints: DataFrame, n_rows: int) -> DataFrame:
    """Values of the one long column that occur more than once, by merged filters.

    ``n_rows`` sets the number of quotients, so that a merged slot stays near
    ``SLOT_REMAINDERS`` entries at any input size.
    """
    bits = max(LEAST_QUOTIENT_BITS, int(n_rows // SLOT_REMAINDERS).bit_length())
    filters = fingerprints.mapInArrow(_partition_filter(bits), "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInArrow(_merge_slot(bits), "fingerprint long")


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents`` (``doc_id, text``).

    Texts are equal when all their bytes are; null counts as empty.  The row
    with the largest id of each group is kept.  Rows that repeat both id and
    text are counted and share the decision.  A row without an id is kept only
    if no equal text has one (its ``keep_id`` is then null).
    """
    work = scratch_root(documents.sparkSession, "exact-duplicates")
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    printed = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = cut_lineage(
        repeated_fingerprints(printed.select("fingerprint"), documents.count()), f"{work}/repeated"
    )
    groups = (
        rows_with_ids(printed, repeated, "fingerprint")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = cut_lineage(groups, f"{work}/groups")
    grouped = F.col("group_size").isNotNull()
    return (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).eqNullSafe(F.col("doc_id"))).alias("kept"),
            "text_sha256",
        )
    )
