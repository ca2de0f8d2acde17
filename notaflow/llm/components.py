"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("u", "v") % 1_000_003), F.lit(0))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each turn links the larger neighbours of a node to its smallest one, then the smaller ones,
    until every node points at the smallest node of its component. The number of turns grows
    with the logarithm of the longest chain; edges stay distributed and are checkpointed each turn.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    state = _state(edges)

    def with_low(df: DataFrame) -> DataFrame:
        """Each edge with the smallest neighbour of its node: summed up first, so that a node with
        very many neighbours is never gathered."""
        return df.join(df.groupBy("u").agg(F.min("v").alias("low")), "u")

    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = with_low(both).withColumn("low", F.least("low", "u"))
        large = low.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = with_low(large)
        small = low.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(low.select("u", F.col("low").alias("v")))
        edges = small.where("u <> v").distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
