"""Keeping or dropping rows by large sets of ids while hardly any other row is shuffled.

The ids are hashed into a bitmap of bounded size, which is broadcast.  Rows whose
bit is not set are surely not in the set; only the others are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 18


def _with_mark(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Adds ``_marked``: false where ``key`` is surely not in ``ids``.

    The ids are hashed into a bitmap of at most ``BITMAP_WORDS`` longs, whatever
    their number, which is broadcast.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITMAP_WORDS * 64))
    word, bit = F.floor(slot / 64), (slot % 64).cast("int")
    bitmap = (
        ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
        .groupBy("_word")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    marked = F.call_function("shiftright", F.coalesce("_bits", F.lit(0).cast("long")), bit).bitwiseAND(F.lit(1)) == 1
    return rows.join(F.broadcast(bitmap), word == F.col("_word"), "left").withColumn("_marked", marked).drop("_word", "_bits")


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids`` (same column name), with hardly any other row shuffled."""
    near = _with_mark(rows, ids, key).where("_marked").drop("_marked")
    return near.join(ids.select(key).distinct(), key, "left_semi")


def rows_without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is null or not in ``ids``, with hardly any of them shuffled."""
    return rows_without_any(rows, {key: ids})


def rows_without_any(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """The rows that have none of the ``ids``, given by column (same column name), with hardly any of them shuffled."""
    marked = rows.withColumn("_near", F.lit(False))
    for key, own in ids.items():
        marked = _with_mark(marked, own, key).withColumn("_near", F.col("_near") | F.col("_marked")).drop("_marked")
    near = marked.where("_near")
    for key, own in ids.items():
        near = near.join(own.select(key).distinct(), key, "left_anti")
    return marked.where("not _near").unionByName(near).drop("_near")
