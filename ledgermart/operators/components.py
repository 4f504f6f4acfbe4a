"""Connected components over integer node ids.

Each iteration is written to the shared checkpoint directory, which truncates lineage and limits executor loss
to the current iteration. Neighbours are aggregated, never collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import materialize, scratch_space


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges (``a``, ``b``) to its component's minimum id as ``root``.

    Root nodes are omitted from the result. Large-star and small-star steps alternate until every component is
    a star. In practice, the number of iterations is logarithmic in the component size (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).
    """
    with scratch_space(edges.sparkSession) as checkpoint:
        graph = edges.where("a != b").select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        )
        graph = checkpoint(graph.distinct())
        while not _has_converged(graph):
            graph = checkpoint(_small_star(_large_star(graph)))
        return materialize(graph)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_roots = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup(edges, min_roots, ["root"])
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup(edges, min_roots, ["node"])
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node has multiple roots and no root has a parent."""
    children = edges.selectExpr("node", "1 AS roots", "0 AS is_root")
    endpoints = children.unionByName(
        edges.selectExpr("root AS node", "0 AS roots", "1 AS is_root")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .where("roles > 1")
        .isEmpty()
    )
