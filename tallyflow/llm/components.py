"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyflow.llm.scratch import stored


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the least one around a node instead of to the node.

    ``both_ways`` moves a node's greater neighbours (the large star), otherwise its
    lesser ones and itself (the small star). The least neighbour is an aggregate and
    comes back by a join that Spark can split, so a node with very many links is no
    single task's work.
    """
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(flipped) if both_ways else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = around.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    # The greater node comes first.
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node with a link.

    ``edges`` has columns ``a`` and ``b`` of long; direction, repeats and loops don't
    matter. Each round is written to the shared folder; rounds end when the links no
    longer change, which takes about the logarithm of the longest chain.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    state = None
    while True:
        found = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = found
        now = stored(_to_least(_to_least(now, True), False), "links")
