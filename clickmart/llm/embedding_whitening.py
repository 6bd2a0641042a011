"""Whitening of embeddings: uncorrelated components of variance one, by falling share of the total variance.

1. Tasks add up the vectors; a second pass adds up the products of the centred
   entries.  Only the sums (one row for each dimension) reach the driver.
2. The covariance is solved in single precision.  Ogita-Aishima steps, which
   are matrix products only, then correct the eigenvectors in extended
   precision.  Where eigenvalues lie too close for such a step, the vectors of
   the cluster are turned among themselves by a small problem of their own.
3. Every vector is projected on the leading eigenvectors, and a last pass
   measures how far the covariance of the result is from the identity.

Entries are first rounded down to whole steps, so sums and deviations are exact
and do not depend on how the table is split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Entries of this many steps or more count as not finite, which keeps sums of whole tables inside a long.
LARGEST_STEP = 2.0**40
#: Each step squares the error, so half of these take single to extended precision; the others settle clusters.
CORRECTIONS = 8
#: Eigenvalues this close, as a share of the largest entry, are solved together.
CLUSTER_GAP = 1e-6


@dataclass
class Whitening:
    """What is needed to whiten a vector of whole steps, and how good the result is."""

    n: int
    sums: np.ndarray  # of the steps, for each dimension
    projection: np.ndarray  # dimension x component: eigenvectors over the root of their eigenvalues
    explained: list[float]  # share of the total variance, for each component
    identity_error: float  # largest entry of the result's covariance minus the identity


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    a = matrix.astype(np.longdouble)
    size = np.abs(a).max(initial=0)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm, one = np.sqrt((a * a).sum()), np.eye(len(a), dtype=np.longdouble)
    for _ in range(CORRECTIONS):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2  # rounding must not turn x out of square where a gap is small
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        reach = max(CLUSTER_GAP, 2 * (np.sqrt((off * off).sum()) + norm * np.sqrt((r * r).sum())))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= reach
        x = x + x @ np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        _turn_clusters(a, x, values, reach)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), x[:, order].astype(np.float64)


def _turn_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, reach: float) -> None:
    """Solve each cluster of close eigenvalues within the space of its own vectors, in place."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > reach) + 1):
        if len(cluster) < 2:
            continue
        part = x[:, cluster]
        inner = part.T @ a @ part
        inner -= np.eye(len(cluster)) * np.diag(inner).mean()
        spread = np.abs(inner).max()
        if spread > 1e-18:  # else the eigenvalues are equal, and any basis is right
            x[:, cluster] = part @ np.linalg.eigh((inner / spread).astype(np.float64))[1]


def _whole_steps(column: pa.Array, scale: float, offset: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of usable vectors in a column: their row numbers and a matrix of their steps."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = np.floor(scale * values[np.repeat(lengths == length, lengths)].reshape(-1, length))
        usable = (np.abs(found) < LARGEST_STEP).all(axis=1)  # false for NaN and infinities too
        if usable.any():
            yield rows[usable], found[usable].astype(np.int64) + offset


def _steps_of_length(batches: Iterable[pa.RecordBatch], length: int, scale: float, offset: int):
    """``(batch, row numbers, steps)`` for the usable vectors with ``length`` entries."""
    for batch in batches:
        for rows, steps in _whole_steps(batch.column("embedding"), scale, offset):
            if steps.shape[1] == length:
                yield batch, rows, steps


def _column_sums(vectors: DataFrame, scale: float, offset: int) -> tuple[int, np.ndarray] | None:
    """Number and entry sums of the usable vectors of the commonest length (the longer one of a tie)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = {}, {}
        for batch in batches:
            for rows, steps in _whole_steps(batch.column("embedding"), scale, offset):
                length = steps.shape[1]
                counts[length] = counts.get(length, 0) + len(rows)
                sums[length] = sums.get(length, 0) + steps.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts.values()), pa.int64()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))],
            ["n", "sums"],
        )

    sums = vectors.select("embedding").mapInArrow(add_up, "n long, sums array<long>")
    by_entry = sums.select(F.size("sums").alias("length"), "n", F.posexplode("sums")).groupBy("length", "pos")
    totals = by_entry.agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    # One entry for each dimension.
    found = (
        totals.groupBy("length", "n").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("sums"))
        .orderBy(F.desc("n"), F.desc("length")).first()
    )
    return None if found is None else (found["n"], np.array([s["total"] for s in found["sums"]], dtype=np.int64))


def _covariance(vectors: DataFrame, size: int, n: int, centred: Callable) -> np.ndarray:
    """Products of the columns of ``centred(batches)``, a stream of matrices, over the whole table, divided by ``n``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for matrix in centred(batches):
            total += matrix.T @ matrix
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], ["line", "products"]
        )

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, row in zip(batch.column("line").to_pylist(), batch.column("products").to_pylist()):
                lines[line] = lines.get(line, 0) + np.frombuffer(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(lines), pa.int32()), pa.array([row.tobytes() for row in lines.values()], pa.binary())],
            ["line", "products"],
        )

    schema = "line int, products binary"
    lines = vectors.select("embedding").mapInArrow(products, schema).repartition("line").mapInArrow(add_lines, schema)
    found = np.zeros((size, size))
    for row in lines.collect():  # one row for each dimension
        found[row["line"]] = np.frombuffer(bytes(row["products"])) / n
    return found


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS, scale: float = 64.0, offset: int = 0) -> Whitening | None:
    """Fit to all usable vectors; None if there is none."""
    vectors = vectors.select(F.col("embedding").cast("array<double>"))
    totals = _column_sums(vectors, scale, offset)
    if totals is None:
        return None
    n, sums = totals
    length = len(sums)

    def centred(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return ((n * steps - sums) / n for _, _, steps in _steps_of_length(batches, length, scale, offset))

    covariance = _covariance(vectors, length, n, centred)
    values, axes = refined_eigenvectors(covariance)
    kept = values[:components] > length * np.finfo(float).eps * values[0]  # others have no variance to bring to one
    values, axes = values[:components][kept], axes[:, :components][:, kept]
    projection = axes / np.sqrt(values)
    error = 0.0
    if len(values):
        whitened = _covariance(vectors, len(values), n, lambda batches: (m @ projection for m in centred(batches)))
        error = float(np.abs(whitened - np.eye(len(values))).max())
    return Whitening(n, sums, projection, (values / np.trace(covariance)).tolist(), error)


def whiten_embeddings(
    vectors: DataFrame, components: int = COMPONENTS, scale: float = 64.0, offset: int = 0
) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for every usable row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``, a list of numbers; further
    columns are ignored.  An entry ``c`` counts as ``floor(scale * c) + offset``
    whole steps.  ``n`` is the number of vectors, ``deviation`` the exact sum of
    ``(n * steps - column sum) ** 2``, ``whitened`` the centred vector on each
    component, and ``explained`` each component's share of the variance.

    Rows whose vector is null or empty, or holds a null or non-finite entry,
    are left out, and so are those of another length than the commonest.
    Repeated rows count and come back as often as they occur.  Components
    without variance are left out, so equal vectors have empty lists.
    """
    model = learn_whitening(vectors, components, scale, offset)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model is None:
            return
        for batch, rows, steps in _steps_of_length(batches, len(model.sums), scale, offset):
            apart = model.n * steps - model.sums
            if (apart.astype(np.float64) ** 2).sum(axis=1).max() < 2.0**62:
                deviation = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                exact = (apart.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([Decimal(int(x)) for x in exact], pa.decimal128(38, 0))
            whitened = (apart / model.n) @ model.projection
            width = whitened.shape[1]
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * width, whitened.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), deviation, lists], ["vec_id", "deviation", "whitened"]
            )

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    found = rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")
    shares = [] if model is None else model.explained
    return found.select(
        "vec_id",
        F.lit(0 if model is None else model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(share) for share in shares]).cast("array<double>").alias("explained"),
        F.lit(0.0 if model is None else model.identity_error).alias("identity_error"),
    )
