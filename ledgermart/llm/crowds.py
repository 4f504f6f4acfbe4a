"""Prune skewed regions of similar but non-matching texts, such as filled-in templates, without pairwise comparison.

A text's overlap with another component is limited to its shingles that occur in multiple components. Their count
gives its ``reach``: the size of the largest shingle set it could still match. Two texts can match only if each one's
size is within the other's reach. This requires only counts, so the cost is linear in the size of the region.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, xxhash64

from ledgermart.llm.arrays import sizes_to_offsets, to_list_array
from ledgermart.llm.shingles import compute_shingle_sets
from ledgermart.llm.workers import (
    RecordBatches,
    WorkerResults,
    map_batches,
    slice_text_batches,
)
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import Materializer


def prune_skewed_regions(
    members_df: DataFrame,
    skewed_regions_df: DataFrame,
    texts_df: DataFrame,
    shingle_size: int,
    percent: int,
    save: Materializer,
) -> DataFrame:
    """Return the rows of ``members_df`` (``region``, ``doc_id``, ``component``) that could still link two components.

    Only regions in ``skewed_regions_df`` are pruned. A member is dropped if its similarity to every member of that
    region in another component is provably below ``percent``. A document with multiple texts is kept if any of them
    could meet the threshold.
    """
    skewed_df, unskewed_df = (
        lookup(members_df, skewed_regions_df, ["region"], how)
        for how in ("left_semi", "left_anti")
    )
    skewed_texts_df = texts_df.join(
        save(skewed_df.select("doc_id", "component").distinct()), "doc_id"
    )
    max_match_size = expr(f"shared * {100 + percent} div {percent} - size")
    bounds_df = skewed_df.join(
        save(
            _count_shingles(skewed_texts_df, shingle_size, save).withColumn(
                "reach", max_match_size
            )
        ),
        "doc_id",
    )
    candidates_df = lookup(
        bounds_df, save(_compute_reciprocal_reach(bounds_df)), ["region", "reach"]
    ).where("size <= in_return")
    return unskewed_df.unionByName(candidates_df.select(*members_df.columns).distinct())


def _compute_reciprocal_reach(bounds_df: DataFrame) -> DataFrame:
    """Compute ``in_return`` per ``region`` and ``reach``: the maximum reach among texts no larger than that reach.

    The window has one row per distinct size or reach value, regardless of how many texts the region contains.
    """
    breakpoints_sql = (
        "inline(array(struct(size AS at, reach), struct(reach AS at, NULL AS reach)))"
    )
    running_max_reach = F.max("reach").over(Window.partitionBy("region").orderBy("at"))
    return (
        bounds_df.selectExpr("region", breakpoints_sql)
        .groupBy("region", "at")
        .agg(F.max("reach").alias("reach"))
        .select(
            "region", running_max_reach.alias("in_return"), col("at").alias("reach")
        )
    )


def _count_shingles(
    texts_df: DataFrame, shingle_size: int, save: Materializer
) -> DataFrame:
    """Return each text's ``doc_id``, shingle count (``size``) and count of cross-component shingles (``shared``)."""

    def extract_shingles(batches: RecordBatches) -> WorkerResults:
        for batch in slice_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
            shingle_lists = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets([len(s) for s in shingle_sets]),
            )
            yield batch["doc_id"], batch["digest"], batch["component"], shingle_lists

    schema = "doc_id long, digest long, component long, shingles array<long>"
    shingle_sets_df = map_batches(
        texts_df.withColumn("digest", xxhash64("text")), extract_shingles, schema
    )
    shingles_df = shingle_sets_df.select(
        "doc_id", "digest", "component", explode("shingles").alias("shingle")
    )
    shared_flags_df = shingles_df.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    return (
        lookup(shingles_df, save(shared_flags_df.where("is_shared")), ["shingle"])
        .groupBy("doc_id", "digest")
        .agg(count("*").alias("size"), count("is_shared").alias("shared"))
        .drop("digest")
    )
