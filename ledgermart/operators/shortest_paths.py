"""Multi-source shortest paths by hop count, over non-negative integer ids and with no depth limit.

One hop connects a node in ``entries`` (``node``, ``via``) to every node in ``exits`` (``via``, ``node``)
with the same ``via``. The two edge tables are joined in sequence, so m entries and n exits cost m + n
rows, not m * n. Every iteration is written to the shared checkpoint directory, which truncates lineage
and limits recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import union_all
from ledgermart.sources.scratch import ScratchMaterializer, materialize, scratch_space

_PASSES_PER_COMPACTION = 6


def compute_shortest_paths(
    origins: DataFrame, entries: DataFrame, exits: DataFrame, max_bfs_hops: int = 18
) -> DataFrame:
    """Return each reachable ``node`` with its distance in ``hops`` and nearest ``origin`` (smallest id on ties).

    Most nodes are near an origin, so breadth-first search resolves them one hop per iteration while visited nodes
    are pruned from the graph. Beyond ``max_bfs_hops`` the graph is mostly long chains, which are traversed using
    shortcut edges instead. The result does not depend on this threshold.
    """
    with scratch_space(origins.sparkSession) as save:
        frontier = save(
            origins.distinct().select(
                "node", lit(0).alias("hops"), col("node").alias("origin")
            )
        )
        bfs_levels: list[DataFrame] = []
        unpruned_levels: list[DataFrame] = []
        for hops in range(1, max_bfs_hops + 1):
            bfs_levels.append(frontier)
            unpruned_levels.append(frontier)
            visited = union_all(unpruned_levels)
            reached_vias = save(
                entries.join(frontier, "node")
                .groupBy("via")
                .agg(F.min("origin").alias("origin"))
            )
            neighbors = lookup(exits, reached_vias, ["via"], "inner")
            candidates = neighbors.groupBy("node").agg(
                lit(hops).alias("hops"), F.min("origin").alias("origin")
            )
            frontier = save(
                candidates.join(visited, "node", "left_anti"), replacing=[reached_vias]
            )
            if frontier.isEmpty():
                return materialize(union_all(bfs_levels))
            if hops % _PASSES_PER_COMPACTION == 0 or hops == max_bfs_hops:
                entries, exits = (
                    save(edges.join(visited, "node", "left_anti"), [edges])
                    for edges in (entries, exits)
                )
                unpruned_levels = []
        return materialize(
            union_all(
                [*bfs_levels, _relax_with_shortcuts(frontier, entries, exits, save)]
            )
        )


def _relax_with_shortcuts(
    frontier: DataFrame, entries: DataFrame, exits: DataFrame, save: ScratchMaterializer
) -> DataFrame:
    """Compress chains, then relax edges until distances converge. Each iteration writes only the improved labels.

    Each ``via`` is treated as a regular vertex, encoded with a negative id.
    """
    entry_edges = entries.selectExpr("node AS source", "~via AS target", "0 AS length")
    exit_edges = exits.join(frontier, "node", "left_anti").selectExpr(
        "~via AS source", "node AS target", "1 AS length"
    )
    edges = _compress_chains(entry_edges.union(exit_edges), save)

    improved = frontier.selectExpr("node AS target", "struct(hops, origin) AS label")
    labels = [improved]
    while not improved.isEmpty():
        candidates = lookup(
            edges, improved.withColumnRenamed("target", "source"), ["source"], "inner"
        )
        best_candidates = _min_label_per_target(
            candidates.selectExpr(
                "target", "struct(label.hops + length AS hops, label.origin) AS label"
            )
        )
        current_labels = union_all(labels).toDF("held_by", "held")
        improved = save(
            best_candidates.join(
                current_labels, expr("target = held_by AND held <= label"), "left_anti"
            )
        )
        if len(labels) > _PASSES_PER_COMPACTION:
            labels = [save(_min_label_per_target(union_all(labels)), replacing=labels)]
        labels.append(improved)
    return (
        _min_label_per_target(union_all(labels))
        .where("target >= 0")
        .selectExpr("target AS node", "label.*")
    )


def _compress_chains(edges: DataFrame, save: ScratchMaterializer) -> DataFrame:
    """Rewrite each edge whose source has a single predecessor to start at that predecessor, preserving distances.

    Every iteration doubles the span of an edge (pointer jumping). Parallel edges are merged, so paths that diverge
    and rejoin, such as two outputs of a payment that are spent together, also collapse into one chain. The loop
    stops when an iteration changes nothing except edges on a cycle with no incoming edges.
    """
    previous_checkpoints: list[DataFrame] = []
    counts = None
    while True:
        edges = (
            edges.where("source != target")
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"))
        )
        single_predecessors = (
            edges.groupBy("target")
            .agg(
                count("*").alias("ways"),
                F.min("source").alias("further"),
                F.min("length").alias("extra"),
            )
            .where("ways = 1")
            .selectExpr("target AS source", "further", "extra")
        )
        joined_edges = save(
            lookup(edges, single_predecessors, ["source"]),
            replacing=previous_checkpoints,
        )
        counts, previous_counts = (
            joined_edges.agg(count("*"), count("further")).first(),
            counts,
        )
        if counts == previous_counts or not counts[1]:
            return joined_edges.drop("further", "extra")
        edges = joined_edges.selectExpr(
            "nvl(further, source) AS source",
            "target",
            "length + nvl(extra, 0) AS length",
        )
        previous_checkpoints = [joined_edges]


def _min_label_per_target(labels: DataFrame) -> DataFrame:
    return labels.groupBy("target").agg(F.min("label").alias("label"))
