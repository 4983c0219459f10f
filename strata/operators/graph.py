"""Co-occurrence and connectivity: item pairs bought together and their connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stage


def co_occurring_pairs(baskets: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """Pairs of different items found together in at least ``min_baskets`` baskets.

    Repeated (basket, item) rows count once.  Items in fewer than
    ``min_baskets`` baskets cannot belong to such a pair, so they are removed
    before the self-join on the basket (the a-priori cut), which keeps the
    join to items that can still qualify.  Returns ``item_a < item_b`` and
    ``baskets_together``.
    """
    distinct = baskets.select(F.col(basket).alias("b"), F.col(item).alias("i")) \
        .where(F.col("i").isNotNull()).distinct()
    frequent = distinct.groupBy("i").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets).select("i")
    kept = distinct.join(frequent, "i", "left_semi")
    left = kept.select("b", F.col("i").alias("item_a"))
    right = kept.select("b", F.col("i").alias("item_b"))
    pairs = left.join(right, "b").where(F.col("item_a") < F.col("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets_together"))
            .where(F.col("baskets_together") >= min_baskets))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node on an edge with the smallest node of its connected component.

    Contraction with random priorities: in each round every node points to its
    neighbour of lowest priority if that is lower than its own, the pointers
    are followed to their ends, and the edges are carried over to those ends.
    A node keeps standing alone with probability one half at most, so the
    graph halves from round to round and the number of rounds grows with the
    logarithm of the nodes, whatever the shape of the graph; the loop ends
    only when no edge is left.  Every round is stored in the shared checkpoint
    folder, which cuts the lineage and survives the loss of executors.
    Returns ``node``, ``component`` and ``component_size``.
    """
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    loose, _ = stage(pairs.where("u != v").distinct())
    ends, _ = stage(loose.select(F.explode(F.array("u", "v")).alias("node")).distinct()
                    .select("node", F.col("node").alias("end")))
    left, seed = loose.count(), 0
    while left:
        heads = _followed(_pointers(loose, seed))
        loose, left = stage(loose.join(heads, loose["u"] == heads["node"]).select(F.col("head").alias("u"), "v")
                            .join(heads, F.col("v") == heads["node"]).select("u", F.col("head").alias("v"))
                            .where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                            .distinct())
        ends, _ = stage(ends.join(heads.withColumnRenamed("node", "end"), "end", "left")
                        .select("node", F.coalesce("head", "end").alias("end")))
        seed += 1
    groups = ends.groupBy("end").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return ends.join(groups, "end").select("node", "component", "component_size")


def _pointers(pairs: DataFrame, seed: int) -> DataFrame:
    """Each node with its neighbour of lowest priority, or with itself where its own is lower."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    ranked = both.groupBy(F.col("u").alias("node")).agg(F.min(F.struct(F.xxhash64(F.lit(seed), "v"), "v")).alias("low"))
    own = F.struct(F.xxhash64(F.lit(seed), "node"), F.col("node").alias("v"))
    return ranked.select("node", F.when(F.col("low") < own, F.col("low.v")).otherwise(F.col("node")).alias("head"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Pointers replaced by the node at the end of their chain; each step doubles the distance covered."""
    heads, _ = stage(pointers)
    while True:
        jump = heads.select(F.col("node").alias("head"), F.col("head").alias("next"))
        further, _ = stage(heads.join(jump, "head").select("node", F.col("next").alias("head"), (F.col("next") != F.col("head")).alias("moved")))
        heads = further.select("node", "head")
        if not further.where("moved").limit(1).count():
            return heads
