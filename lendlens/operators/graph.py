"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, a chain of n nodes converges in about log n iterations, and no step collects a node's
neighbours in a single task.
"""

from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.joins import join_groups
from lendlens.sources.scratch import materialize, materialize_steps


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its component. Roots have no row.

    `links` has two columns of node ids, in either order.
    """
    max_id = F.greatest(*links.columns)
    min_id = F.least(*links.columns)
    edges = links.filter(max_id != min_id).select(
        max_id.alias("node"), min_id.alias("root")
    )
    edges = materialize(edges.distinct())
    if _is_star_forest(edges):
        return edges
    return materialize_steps(
        edges, repeat(lambda df: _small_star(_large_star(df))), _is_star_forest
    )


def with_component(nodes: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """Add `component`, the minimum node id in each node's connected component."""
    roots = connected_components(links).withColumnRenamed("node", id_col)
    component = F.coalesce("root", id_col)
    return (
        nodes.join(roots, id_col, "left")
        .withColumn("component", component)
        .drop("root")
    )


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _least_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_groups(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_groups(edges, _least_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
