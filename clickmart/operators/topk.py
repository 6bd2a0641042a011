"""Top-k selection with a deterministic tie-break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, tie_break: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smallest ``tie_break``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``k`` rows
    and only those reach the final merge, so nothing is sorted in full.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], measure: str, tie_break: list[str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The best ``k`` rows of every group, numbered 1..k in ``rank_col``.

    A ``row_number`` filter that Spark turns into a ``WindowGroupLimit``, which
    drops rows beyond ``k`` before and after the shuffle on the group keys.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
