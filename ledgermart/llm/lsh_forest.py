"""Candidate pair generation using an LSH forest over MinHash signatures.

Each tree builds a label from a different offset in the signature and sorts all documents by it, so similar documents
are adjacent and share a long prefix (Bawa, Condie and Ganesan, "LSH Forest", 2005). Documents that share the first
``min_depth`` values form a *region* (an LSH bucket). Large regions are subdivided at deeper levels until the leaves
are small. The sort is range-partitioned, so even the largest region is distributed across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermart.llm.arrays import mix64
from ledgermart.llm.shingles import fold_sketch
from ledgermart.llm.workers import RecordBatches, WorkerResults, map_batches, map_groups
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.sources.scratch import Materializer

# Number of signature values in a label after the region prefix, stored as one byte each.
_EXTRA_LEVELS = 7
_LEAF_DOCUMENTS = 8
_CENTRES_PER_DOCUMENT = 2
_TILE_DOCUMENTS = 512


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and label computation.

    Two documents with similarity s share no region with probability (1 - s^min_depth)^trees. With the defaults, this
    false negative rate is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    trees: int = 32
    min_depth: int = 5

    @property
    def signature_length(self) -> int:
        return self.trees * self.min_depth

    def labels(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree-specific region hash and the label tail for each document and tree."""
        offsets = np.arange(self.trees) * self.min_depth
        regions = np.tile(offsets.astype(np.uint64) << 32, (len(signatures), 1))
        tails = np.zeros(regions.shape, np.uint64)
        for level in range(self.min_depth + _EXTRA_LEVELS):
            values = signatures[:, (offsets + level) % self.signature_length].astype(
                np.uint64
            )
            if level < self.min_depth:
                regions = mix64(regions + values)
            else:
                tails = tails << 8 | mix64(values) & 0xFF
        return regions.astype(np.int64), tails.astype(np.int64)


def find_region_members(labels: DataFrame, save: Materializer) -> DataFrame:
    """Sort the (``region``, ``tail``, ``doc_id``) rows and drop singleton regions.

    Adds ``region_size``, the ``neighbour`` with the longest common prefix, and that prefix's ``depth`` below the
    region. The last two are null for a row in a singleton leaf.
    """
    sort_keys = ["region", "tail", "doc_id"]
    sorted_labels = labels.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    members = save(
        map_batches(
            sorted_labels,
            _scan_sorted_labels,
            "region long, doc_id long, neighbour long, depth long",
        )
    )
    region_sizes = (
        members.groupBy("region")
        .agg(count("*").alias("region_size"))
        .where("region_size > 1")
    )
    return save(lookup(members, region_sizes, ["region"], "inner"))


def likeliest_pairs(members: DataFrame) -> DataFrame:
    """Return a few likely duplicate pairs (``a``, ``b``) per document.

    These connect most of a duplicate group without generating all its pairs. Each document is paired with its
    longest-prefix neighbour across all trees and with the most frequent centres of its regions. A region's centre is
    the member with the largest total region size across all trees, typically the original of many edited copies.
    """
    doc_stats = members.groupBy("doc_id").agg(
        F.sum("region_size").alias("company"),
        F.max(struct("depth", "neighbour"))["neighbour"].alias("partner"),
    )
    memberships = members.select("region", "doc_id")
    centres = (
        memberships.join(doc_stats, "doc_id")
        .groupBy("region")
        .agg(F.max(struct("company", "doc_id"))["doc_id"].alias("partner"))
    )
    centre_counts = (
        lookup(memberships, centres, ["region"])
        .groupBy("doc_id", "partner")
        .count()
        .where("doc_id != partner")
    )
    top_centres = top_n_per_group(
        centre_counts,
        ["doc_id"],
        [desc("count"), "partner"],
        _CENTRES_PER_DOCUMENT,
        "choice",
    )
    return deduplicate_pairs(
        top_centres.select("doc_id", "partner").union(
            doc_stats.select("doc_id", "partner")
        )
    )


def deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Convert (``doc_id``, ``partner``) rows to distinct pairs with ``a`` < ``b``, dropping self-pairs."""
    non_self_pairs = candidates.where("doc_id != partner")
    return non_self_pairs.selectExpr(
        "least(doc_id, partner) AS a", "greatest(doc_id, partner) AS b"
    ).distinct()


def find_split_regions(members: DataFrame) -> DataFrame:
    """Return the regions whose members belong to more than one ``component``.

    Each row has the ``region_size``, the largest component (``main``), and the number of members ``outside`` it.
    """
    return (
        members.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(
            F.sum("count").alias("region_size"),
            F.max(struct("count", "component"))["component"].alias("main"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
        .where("outside > 0")
    )


def find_skewed_regions(split_regions: DataFrame) -> DataFrame:
    """Return the split regions with more members outside the main component than fit in one tile.

    Only in these regions can the tile count grow superlinearly with region size.
    """
    return split_regions.where(col("outside") > _TILE_DOCUMENTS).select("region")


def find_candidate_pairs(
    members: DataFrame,
    split_regions: DataFrame,
    sketches: DataFrame,
    percent: int,
    most: int,
) -> DataFrame:
    """Return up to ``most`` nearest candidates for each ``doc_id`` outside the main component of a split region.

    A candidate (``partner``) is in the same region but a different component, and passes the parity sketch filter.
    ``choice`` ranks each document's candidates from 1. Regions are partitioned into tiles of bounded size and sketches
    are compared within each tile, so only pairs that pass the filter are emitted as rows.
    """

    def count_blocks(size_col: str) -> Column:
        return ceil(col(size_col) / _TILE_DOCUMENTS)

    def assign_tile(is_query: bool, row: Column, column: Column) -> Column:
        return struct(
            lit(is_query).alias("asks"),
            row.alias("tile_row"),
            column.alias("tile_column"),
        )

    doc_row, doc_column = (
        pmod(xxhash64("doc_id"), count_blocks(size_col))
        for size_col in ("outside", "region_size")
    )
    all_rows, all_columns = (
        sequence(lit(0), count_blocks(size_col) - 1)
        for size_col in ("outside", "region_size")
    )
    candidate_tiles = transform(
        all_rows, lambda row: assign_tile(False, row, doc_column)
    )
    query_tiles = transform(
        all_columns, lambda column: assign_tile(True, doc_row, column)
    )
    assignments = when(col("component") == col("main"), candidate_tiles).otherwise(
        concat(candidate_tiles, query_tiles)
    )
    tiles = (
        lookup(members, split_regions, ["region"], "inner")
        .join(sketches, "doc_id")
        .select(
            "region", "doc_id", "component", "n_shingles", "sketch", inline(assignments)
        )
    )
    compare = partial(_compare_sketches, percent=percent, most=most)
    schema = "doc_id long, partner long, distance double"
    candidates = map_groups(
        tiles,
        ["region", "tile_row", "tile_column"],
        compare,
        schema,
        split_regions.count(),
    )
    return top_n_per_group(
        candidates.distinct(), ["doc_id"], ["distance", "partner"], most, "choice"
    )


def _scan_sorted_labels(batches: RecordBatches) -> WorkerResults:
    for batch in batches:
        regions, tails, ids = (
            batch[name].to_numpy() for name in ("region", "tail", "doc_id")
        )
        prefix_bytes = sum(
            (tails[1:] ^ tails[:-1]) >> 8 * level == 0 for level in range(_EXTRA_LEVELS)
        )
        lcp = np.where(regions[1:] == regions[:-1], prefix_bytes, -1)
        prev_lcp = np.append(-1, lcp)
        next_lcp = np.append(lcp, -1)

        leaf_depths = np.zeros(len(ids), np.int64)
        for level in range(_EXTRA_LEVELS):
            nodes = np.cumsum(prev_lcp < level)
            leaf_depths += np.bincount(nodes)[nodes] > _LEAF_DOCUMENTS

        depths = np.maximum(prev_lcp, next_lcp)
        neighbours = np.where(prev_lcp >= next_lcp, np.roll(ids, 1), np.roll(ids, -1))
        keep = depths >= 0
        keep[[0, -1]] = (
            True  # Keep the boundary rows, whose regions may continue in another batch.
        )
        is_singleton = (depths < leaf_depths)[keep]
        yield regions[keep], ids[keep], pa.array(
            neighbours[keep], mask=is_singleton
        ), pa.array(depths[keep], mask=is_singleton)


def _compare_sketches(tile: pa.RecordBatch, percent: int, most: int) -> WorkerResults:
    ids, components, sizes = (
        tile[name].to_numpy() for name in ("doc_id", "component", "n_shingles")
    )
    is_query = tile["asks"].to_numpy(zero_copy_only=False)
    sketches = tile["sketch"].to_pylist()
    lengths = np.array([len(sketch) for sketch in sketches])
    pairs = []
    # Compare each pair at the length of its shorter sketch.
    for length in set(lengths.tolist()):
        rows = np.flatnonzero(
            (lengths >= length)
            & (percent * sizes <= 100 * sizes[lengths == length].max())
        )
        queries, candidates = rows[is_query[rows]], rows[~is_query[rows]]
        folded = np.array(
            [fold_sketch(sketches[row], length) for row in candidates], np.uint64
        ).reshape(-1, length // 8)
        for row in queries:
            min_diff = np.bitwise_count(
                folded ^ fold_sketch(sketches[row], length)
            ).sum(axis=1, dtype=np.int64)
            min_diff = np.maximum(min_diff, np.abs(sizes[candidates] - sizes[row]))
            total_size = sizes[candidates] + sizes[row]
            may_match = (100 + percent) * min_diff <= (100 - percent) * total_size
            may_match &= (components[candidates] != components[row]) & (
                np.minimum(lengths[candidates], lengths[row]) == length
            )
            nearest = sorted(
                set(
                    zip(
                        (min_diff / total_size)[may_match].tolist(),
                        ids[candidates][may_match].tolist(),
                    )
                )
            )[:most]
            pairs += [
                (ids[row], candidate_id, distance) for distance, candidate_id in nearest
            ]
    if pairs:
        yield tuple(zip(*pairs))
