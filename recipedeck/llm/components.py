"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recipedeck.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the least node it reaches.

    Alternates two rewrites until the links stop changing: every larger
    neighbour of a node moves to the node's least neighbour, then every smaller
    one does.  What remains are stars around the least nodes.  A round needs the
    least neighbour of each node only, an aggregate that combines before the
    shuffle. Links of a node with very many are joined with it in parts, which
    adaptive execution makes of partitions that are far larger than others. None
    of these tables is broadcast, as there may be as many nodes as rows in the data.
    """
    current = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, state = None, _state(current)
    while state != before:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least.hint("merge"), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        current = saved(larger.join(least.hint("merge"), "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b")).distinct())
        before, state = state, _state(current)
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b")).distinct())


def _state(links: DataFrame) -> tuple[int, int | None]:
    """A count and an order-free digest that tell whether the links changed."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
