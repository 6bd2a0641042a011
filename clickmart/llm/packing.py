"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  Bins are filled one item at a time with the item that fits
under every capacity and scores best against what is left of them.

Pieces of one length are interchangeable, so the packing is planned on the
number of pieces of each length, which is small at any corpus size: a *pattern*
is one filled sequence, repeated until one of its lengths runs out.  Pieces then
find their places in parallel from their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.bpe import load
from clickmart.llm.shared import each_text
from clickmart.sources.warehouse import cut_lineage, scratch_root

END_OF_DOCUMENT = 2
RANK_GROUP_ROWS = 500


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much each part weighs in choosing a bin's next item."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: str = "norm"


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, dict[int, int]]]:
    """Patterns that use up ``counts`` (pieces of each length): how often each repeats, and its pieces per length.

    ``capacity.rule`` is ``"norm"`` (the item that leaves the smallest weighted
    norm of free capacities) or ``"dot"`` (the largest weighted dot product of
    item and free capacities).
    """
    lengths = np.array(sorted(counts, reverse=True), dtype=np.int64)
    left = np.array([counts[x] for x in lengths.tolist()], dtype=np.int64)
    items = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    full = np.array([capacity.tokens, capacity.documents, capacity.attention])
    if (items > full).any():
        raise ValueError("a piece does not fit into an empty sequence")
    weights, shares = np.array(capacity.weights), items / full
    patterns = []
    while left.any():
        free, used = full.copy(), np.zeros_like(left)
        while len(fits := np.flatnonzero((used < left) & (items <= free).all(axis=1))):
            rest = free / full
            if capacity.rule == "norm":
                best = fits[np.argmin(((rest - shares[fits]) ** 2) @ weights)]
            else:
                best = fits[np.argmax(shares[fits] @ (weights * rest))]
            used[best] += 1
            free -= items[best]
        own = np.flatnonzero(used)
        repeats = int((left[own] // used[own]).min())
        left -= repeats * used
        patterns.append((repeats, {int(lengths[i]): int(used[i]) for i in own}))
    return patterns


def _places(patterns: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows ``length, first rank, pieces per sequence, first sequence, offset``, sorted by length and rank."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for repeats, pieces in patterns:
        offset = 0
        for length, n in pieces.items():
            rows.append((length, ranks.get(length, 0), n, sequence, offset))
            ranks[length] = ranks.get(length, 0) + repeats * n
            offset += length * n
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def tokenized_pieces(documents: DataFrame, tokenizer: str, tokens: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and an end mark, cut to ``tokens`` at most.

    All pieces but the first are full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = load(tokenizer), END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), each_text(batch)):
                ids = memoryview(bpe.encode(text) + end)
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % tokens + 1, n + 1, tokens)]
                for piece, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity()) -> DataFrame:
    """The pieces of every row of ``documents`` (``doc_id, text``) with ``sequence_id`` and ``offset``.

    Null and empty texts are one piece that holds the end mark alone.  Repeated
    rows are packed once each, rows without an id too.  Sequences are gapless
    from offset 0.  No sequence exceeds any capacity; a capacity that a single
    piece exceeds is an error.
    """
    work = scratch_root(documents.sparkSession, "packing")
    pieces = cut_lineage(tokenized_pieces(documents, tokenizer, capacity.tokens), f"{work}/pieces")
    # One row for each length, so never more than capacity.tokens rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    groups = max(counts.values(), default=0) // RANK_GROUP_ROWS + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, n, sequence, offset = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            found = [pa.array(sequence + (rank - first) // n), pa.array(offset + (rank - first) % n * length)]
            own = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*own.columns, *found], [*own.schema.names, "sequence_id", "offset"])

    # Ranks are counted in small groups of each length and shifted by the sizes of the groups before.
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("own_rank", F.row_number().over(own)).join(sizes, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("shift") + F.col("own_rank") - 1).cast("long").alias("rank"))
    return ranked.mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
