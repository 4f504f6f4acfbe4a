"""Deduplication by key and version history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import quantile_bucket


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` for each key, preserving its null values.

    Rows of a key that tie on ``order_by`` must be exact duplicates. ``aggregates`` are computed over all of a key's
    rows and added as columns, replacing any of the same name. Using an aggregation reduces a hot
    key to one row per task before the shuffle, and allows unused columns to be pruned.
    """
    return _deduplicate_by_key(max_by, df, keys, order_by, aggregates)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Like ``get_latest_per_key``, but return the row with the smallest ``order_by``."""
    return _deduplicate_by_key(min_by, df, keys, order_by, aggregates)


def _deduplicate_by_key(
    agg_fn: Callable[[str, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_exprs = {
        name: agg_fn(name, order_by) for name in df.columns if name not in keys
    } | aggregates
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tracked_cols: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a key's consecutive records with equal ``tracked_cols``.

    Returns the keys, ``version_no``, the tracked columns, ``valid_from`` (the ``timestamp_col`` of the run's
    first record, never null) and ``valid_to`` (the start of the next run). Runs are detected within buckets of
    ``sequence_col`` and then merged across bucket boundaries, so a key may have any number of records.
    """
    bucket_keys = [*keys, "_band"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(sequence_col)
    runs_df = (
        df.select(
            *keys,
            sequence_col,
            struct(*tracked_cols).alias("_values"),
            col(timestamp_col).alias("valid_from"),
        )
        .distinct()
        .withColumn("_band", quantile_bucket(df, sequence_col))
        .withColumn(
            "_changed", ~col("_values").eqNullSafe(lag("_values").over(bucket_window))
        )
        .where("_changed")
        .withColumns(
            {
                "_run": row_number().over(bucket_window),
                "_ends": lead("valid_from").over(bucket_window),
            }
        )
    )
    return (
        lookup(runs_df, _merge_bucket_boundaries(runs_df, keys), bucket_keys)
        .where("_run > _continued")
        .select(
            *keys,
            (col("_versions_before") + col("_run") - col("_continued"))
            .cast("int")
            .alias("version_no"),
            "_values.*",
            "valid_from",
            coalesce("_ends", "_next_start").alias("valid_to"),
        )
    )


def _merge_bucket_boundaries(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-bucket metadata needed to merge runs across buckets.

    Returns whether each bucket's first run continues from the previous bucket, the number of versions
    before the bucket, and the start time of the first version after it.
    """
    buckets_df = runs_df.groupBy(*keys, "_band").agg(
        count("*").alias("_runs"),
        min_by(struct("_values", "valid_from", "_ends"), "_run").alias("_first"),
        max_by("_values", "_run").alias("_last_values"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_band")
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        col("_first._values")
        .eqNullSafe(lag("_last_values").over(key_window))
        .cast("int")
    )
    version_count = col("_runs") - col("_continued")
    first_start = when(col("_continued") == 1, col("_first._ends")).otherwise(
        col("_first.valid_from")
    )
    return buckets_df.withColumn("_continued", is_continuation).select(
        *keys,
        "_band",
        "_continued",
        (F.sum(version_count).over(key_window) - version_count).alias(
            "_versions_before"
        ),
        last(first_start, ignorenulls=True).over(following_window).alias("_next_start"),
    )
