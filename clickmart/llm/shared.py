"""Helpers that the corpus operators share: exact column names, ordered groups, hot-group blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(column: str) -> Column:
    """The column with exactly this name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def each_text(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The texts of a batch one by one, so that a task never holds them all a second time."""
    return (text.as_py() for text in batch.column("text"))


def split_hot_groups(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Spread each group of ``rows`` over blocks so that all its pairs can be compared in bounded tasks.

    Adds ``block``, ``left`` and ``right``.  A group of at most ``size`` rows is
    one block.  A larger one is cut into parts of about ``size / 2`` rows by a
    hash of ``member``, and every two parts share a block, in which only pairs
    with one ``left`` and one ``right`` row are to be compared (rows of a part
    paired with itself are both), so each pair of rows meets exactly once.
    Groups of one row are left out: they have no pairs.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.when(F.col("_n") <= size, 1).otherwise(F.ceil(F.col("_n") * 2 / size)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    return (
        rows.join(sizes.select(key, parts.alias("_parts")), key)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.expr("sequence(0, _parts - 1)")))
        .withColumn("block", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("left", F.col("_own") <= F.col("_other"))
        .withColumn("right", F.col("_own") >= F.col("_other"))
        .drop("_parts", "_own", "_other")
    )


def ordered_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` into one table for each run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
