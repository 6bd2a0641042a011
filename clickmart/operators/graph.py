"""Graph algorithms on DataFrames: connected components and PageRank.

Both are iterative: each round is a join of the edge list with the current
vertex values and a group-by, and the driver only checks a scalar convergence
measure between rounds.  Vertex values are written out every round (see
:func:`clickmart.sources.warehouse.cut_lineage`), so the plan of round *k*
does not carry the lineage of all earlier rounds and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.warehouse import cut_lineage

MAX_ROUNDS = 200


def connected_components(vertices: DataFrame, edges: DataFrame, work: str) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices``: ``id``; ``edges``: ``src, dst`` (direction is ignored).
    Min-label propagation with pointer jumping: a vertex takes the smallest
    label among itself and its neighbours, then the label of its label, which
    halves label chains each round.  Returns ``id, component``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct(), f"{work}/edges")
    labels = cut_lineage(vertices.select("id", F.col("id").alias("label")).distinct(), f"{work}/labels-0")
    for round_no in range(1, MAX_ROUNDS + 1):
        from_neighbours = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        proposed = labels.unionByName(from_neighbours).groupBy("id").agg(F.min("label").alias("label"))
        jumped = (
            proposed.alias("p")
            .join(proposed.alias("q"), F.col("p.label") == F.col("q.id"), "left")
            .select(
                F.col("p.id").alias("id"),
                F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label"))).alias("label"),
            )
        )
        updated = cut_lineage(jumped, f"{work}/labels-{round_no}")
        changed = (
            updated.alias("n")
            .join(labels.alias("o"), "id")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {MAX_ROUNDS} rounds")
    return labels.select("id", F.col("label").alias("component"))


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    work: str,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """PageRank of a weighted directed graph; ranks sum to 1.

    ``vertices``: ``id``; ``edges``: ``src, dst, weight``.  A vertex's rank flows
    along its out-edges in proportion to their weights; a vertex without
    out-edges spreads its rank evenly over all vertices; teleporting is uniform.
    Iterates until the L1 change of the rank vector is below ``tolerance``.
    """
    ids = cut_lineage(vertices.select("id").distinct(), f"{work}/vertices")
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")),
        f"{work}/links",
    )
    has_out = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = cut_lineage(
        ids.join(has_out, "id", "left").select(
            "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
        ),
        f"{work}/ranks-0",
    )
    for round_no in range(1, MAX_ROUNDS + 1):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling"))
        inflow = (
            links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
            .withColumnRenamed("dst", "id")
        )
        # ``dangling`` is a one-row aggregate.
        new = (
            ranks.select("id", "has_out")
            .join(inflow, "id", "left")
            .crossJoin(F.broadcast(dangling))
            .select(
                "id",
                "has_out",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("dangling") / F.lit(n))
                ).alias("rank"),
            )
        )
        new = cut_lineage(new, f"{work}/ranks-{round_no}")
        delta = (
            new.alias("a").join(ranks.alias("b"), "id").agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
        )
        ranks = new
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError(f"page ranks did not converge in {MAX_ROUNDS} rounds")
    return ranks.select("id", "rank")
