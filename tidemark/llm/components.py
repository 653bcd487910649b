"""Connected components of a graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around: those above the node (large star) or below it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    joined = both.join(least, F.col("a") == F.col("u"))
    if large:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node`` and ``component``.

    ``edges`` has two columns of node ids, in any direction, with repeats
    allowed; edges with a null or from a node to itself link nothing.  Every
    step is written to the checkpoint folder, and steps go on until the edges
    no longer change.
    """
    a, b = edges.columns
    current = materialize(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(current)
    while before[0]:
        current = materialize(_star(_star(current, large=True), large=False))
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
