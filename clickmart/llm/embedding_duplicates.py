"""Near-duplicate embeddings by random-hyperplane hashing, verified by exact cosine.

Identical vectors are folded into one first.  Each remaining vector gets one
bucket in every table: the signs of its products with that table's random
hyperplanes.  Vectors that share a bucket are compared exactly, in double
precision, and each link is counted in the first table where its two vectors
meet.  A task passes on only link counts and, for each vector, the smallest one
that it is connected with inside the bucket, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.components import linked_components
from clickmart.llm.shared import ordered_groups, split_hot_groups
from clickmart.sources.warehouse import cut_lineage, scratch_root

COSINE = 0.95
#: Chance that two vectors just at the threshold meet in no table.
MISSED = 0.001
BUCKET_ROWS = 16
BLOCK_ROWS = 2000


def table_shape(n_vectors: int) -> tuple[int, int]:
    """Hyperplanes of a table, so that buckets stay small at any input size, and tables needed for ``MISSED``."""
    bits = min(40, max(6, math.ceil(math.log2(max(1, n_vectors) / BUCKET_ROWS))))
    meets = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - meets))


def _unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _buckets(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(bits, dtype=np.int64)
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng(int(size)).standard_normal((int(size), tables * bits))
                signs = (_unit_rows(part.column("vector")) @ planes > 0).reshape(-1, tables, bits)
                keys = pa.array((signs @ weights).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, keys], [*part.schema.names, "buckets"])

    return run


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in ordered_groups(batches, "block"):
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        left, right = group.column("left").to_numpy(), group.column("right").to_numpy()
        table = group.column("table")[0].as_py()
        buckets = np.array(group.column("buckets").to_pylist(), dtype=np.int64)
        units = _unit_rows(group.column("vector"))
        counts, least = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        pairs = []
        for i in np.flatnonzero(left):
            others = np.flatnonzero(right & ((ids > ids[i]) | ~left | ~right[i]))
            others = others[units[others] @ units[i] >= COSINE]
            if len(others):
                pairs.append((i, others))
                new = others[(buckets[others] == buckets[i]).argmax(axis=1) == table]
                counts[i] += copies[new].sum()
                counts[new] += copies[i]
        settled = not pairs
        while not settled:
            before = least.copy()
            for i, others in pairs:
                low = min(least[i], least[others].min())
                least[i] = low
                least[others] = low
            settled = (before == least).all()
        linked = np.flatnonzero((counts > 0) | (least != np.arange(len(ids))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(counts[linked]), pa.array(ids[least[linked]])], ["id", "links", "other"]
        )


def embedding_duplicate_groups(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors are linked when their cosine is at least ``COSINE``.
    ``n_links`` counts other rows, identical ones too.  Vectors that are null,
    empty, zero or hold a null or non-finite component are linked with nothing,
    and vectors of different lengths never with each other.  A row without an
    id is compared with nothing, has a null component and is kept.
    """
    work = scratch_root(vectors.sparkSession, "embeddings")
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), finite.alias("finite"))
    usable = rows.where("finite and vec_id is not null").where(F.exists("vector", lambda x: x != 0))
    classes = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = cut_lineage(classes, f"{work}/classes")
    bits, tables = table_shape(classes.count())

    hashed = classes.mapInArrow(_buckets(bits, tables), "vector array<double>, id long, copies long, buckets array<long>")
    placed = hashed.select("*", F.posexplode("buckets").alias("table", "bucket")).withColumn(
        "bucket", F.xxhash64("table", "bucket", F.size("vector"))
    )
    blocks = split_hot_groups(placed, "bucket", "id", BLOCK_ROWS).repartition("block").sortWithinPartitions("block")
    found = cut_lineage(blocks.mapInArrow(_links, "id long, links long, other long"), f"{work}/links")
    groups = linked_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")), f"{work}/components")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_class = classes.join(links, "id", "left").join(groups, "id", "left")
    per_vector = usable.select("vec_id", "vector").distinct().join(per_class, "vector").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(per_vector, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
