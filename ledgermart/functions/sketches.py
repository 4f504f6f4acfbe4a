"""Mergeable, bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# A sketch of 2^14 entries has a standard error of 0.8%.
_LOG2_ENTRIES = 14
_MERGE_GROUPS = 256


def merge_group_key() -> Column:
    """Return a salt key for merging large sketches in two stages, so no task receives one from every partition."""
    return spark_partition_id() % _MERGE_GROUPS


def build_hll_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch of at most 16 KiB, small enough to persist."""
    return hll_sketch_agg(_hash_values(column), _LOG2_ENTRIES)


def build_theta_sketch(column: str) -> Column:
    """Aggregate non-null values into a Theta sketch: larger than HLL, but its estimate is independent of partitioning."""
    return theta_sketch_agg(_hash_values(column), _LOG2_ENTRIES)


def estimate_distinct_count(sketches: Column) -> Column:
    """Merge sketches from ``build_theta_sketch`` and estimate the distinct count."""
    return theta_sketch_estimate(theta_union_agg(sketches, _LOG2_ENTRIES))


def _hash_values(column: str) -> Column:
    """Hash non-null values, because sketches support few input types and ignore empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))
