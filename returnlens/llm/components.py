"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.session import checkpoint_root


def _smallest(edges: DataFrame) -> DataFrame:
    """Of each u its smallest neighbour, or itself if that is smaller."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (u, v); the component is its smallest node.

    Edges may repeat, run either way or join a node to itself; those with a
    NULL end are ignored.  Each round links the larger neighbours of a node,
    then the node and its smaller ones, to the smallest of them, until every
    component is a star.  Smallest neighbours are aggregated before they are
    joined back, so a node with very many edges costs one row per task.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("u is not null and v is not null").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    loops, edges = edges.where("u = v").select("u"), edges.where("u > v")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u > v").distinct()
        small = large.join(_smallest(large), "u")
        edges = small.select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("least").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e")).select("e.*")
        edges = edges.where("u > v").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
    alone = loops.join(nodes, loops["u"] == nodes["node"], "left_anti")
    return nodes.unionByName(alone.select(F.col("u").alias("node"), F.col("u").alias("component")))
