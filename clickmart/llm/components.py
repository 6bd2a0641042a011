"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.warehouse import cut_lineage

MAX_ROUNDS = 100


def linked_components(links: DataFrame, work: str) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (``a, b``; direction and repeats do not matter).

    ``component_id`` is the smallest id reachable.  Each round points every
    larger neighbour of an id to the smallest id around it, then does the same
    with the smaller neighbours; the links become one star around each
    component's smallest id in a logarithmic number of rounds.  Every round is
    written to ``work``, so a lost executor costs one round at most.  Ids that
    are null or linked only to themselves have no row.
    """
    a, b = F.col("a"), F.col("b")
    stars = cut_lineage(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), f"{work}/round-0"
    )
    before = _digest(stars)
    for round_no in range(1, MAX_ROUNDS + 1):
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        stars = cut_lineage(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{work}/round-{round_no}")
        after = _digest(stars)
        if after == before:
            ids = stars.select(a.alias("id"), b.alias("component_id"))
            return ids.unionByName(stars.select(b.alias("id"), b.alias("component_id")).distinct())
        before = after
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum of a link table."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
