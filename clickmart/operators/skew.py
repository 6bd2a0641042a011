"""Joining rows to a per-key lookup when a few keys are very hot.

A hash join sends every row of a key to one task.  When one key holds a large
share of the rows (an automated session can hold a third of all events), that
task does most of the work.  :func:`spread_join` deals the rows of hot keys over
``PARTS`` parts and repeats the lookup row of a hot key for each part, so one
ordinary join serves all keys and no task gets a hot key alone.

A key is hot when it holds at least ``HOT_SHARE`` of all rows, so there are at
most ``1 / HOT_SHARE`` hot keys and their list can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
PARTS = 64


def hot_keys(sizes: DataFrame, key: str, rows: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys that hold at least ``hot_share`` of all rows; ``sizes`` has each key once with its number of ``rows``."""
    # A one-row aggregate.
    total = F.broadcast(sizes.agg(F.sum(rows).alias("_total")))
    return sizes.crossJoin(total).where((F.col(rows) > 0) & (F.col(rows) >= F.lit(hot_share) * F.col("_total"))).select(key)


def spread_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, spread_by: list[str], how: str = "inner"
) -> DataFrame:
    """``rows.join(lookup, key, how)`` for an inner, left or left semi join, with the rows of ``hot`` keys spread over tasks.

    ``lookup`` has at most one row for each key.  ``spread_by`` are columns of
    ``rows`` that differ within a hot key.
    """
    # At most 1 / HOT_SHARE keys.
    marks = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread_by), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(marks, key, "left").withColumn("_part", part).drop("_hot")
    repeated = lookup.join(marks, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
