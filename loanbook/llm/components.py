"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(pairs: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or else smaller) neighbours on the smallest one.

    The smallest neighbour is found with counts combined before the shuffle,
    so a node with very many neighbours doesn't burden one task.
    """
    around = pairs.select("a", "b")
    if larger:
        around = around.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for each node of ``pairs`` (columns a, b) but the
    smallest of its component, which names it.

    Alternates two kinds of rewiring until every component is a star, in a
    number of rounds that grows with the logarithm of the graph's size.
    Repeated pairs, both directions and pairs of a node with itself are fine.
    Needs a checkpoint folder.
    """
    down = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(F.col("a") != F.col("b")).distinct()
    down, before = down.checkpoint(), None
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
        down, before = _stars(_stars(down, larger=True), larger=False).checkpoint(), state
