"""Connected components of a link table, entirely in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    return both.join(lowest, "node").where("near > node").select(F.col("low").alias("a"), F.col("near").alias("b"))


def _fold_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
    moved = edges.join(lowest, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(lowest.select("low", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    The component is its smallest node. Large-star and small-star steps take
    turns until the links no longer change; the number of turns grows with
    the logarithm of the longest path. Only two numbers a turn reach the
    driver.
    """
    pairs = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")
    edges, before = pairs.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _fold_smaller(_to_smallest(edges).distinct()).distinct().checkpoint()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())
