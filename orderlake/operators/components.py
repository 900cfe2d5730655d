"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically, the edge count never grows, and no task collects a node's adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from orderlake.operators.joins import find_hot_keys, salted_join
from orderlake.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest id in its component.

    Nodes that have only self-loops are excluded.
    """
    high = greatest(*edge_list.columns)
    low = least(*edge_list.columns)
    edges = edge_list.filter(high != low).select(high.alias("high"), low.alias("low"))
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges), find_hot_keys(edges, ["high"])), "edges"
        )
    roots = edges.select("low").distinct().select(col("low").alias("high"), "low")
    return edges.unionByName(roots).toDF("node", "component")


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with its smallest lower neighbour, if any; keep ``high``."""
    min_neighbours = _lowest_neighbours(edges, "low")
    joined = salted_join(
        edges, min_neighbours, ["low"], "left", hot=find_hot_keys(edges, ["low"])
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, is_hot_high: Column) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's smallest neighbour."""
    joined = salted_join(
        edges, _lowest_neighbours(edges, "high"), ["high"], hot=is_hot_high
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
