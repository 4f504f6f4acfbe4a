"""Ranks, quantiles and next-row lookups that scale to groups of any size.

A window over a whole group sorts that group in a single task. These operators split each group into *buckets*,
contiguous ranges of the sort order. Rows are sorted only within a bucket, and the group-level window
processes only a summary of each bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from sys import float_info

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log2,
    monotonically_increasing_id,
    percentile_approx,
    rank,
    split,
    struct,
    try_element_at,
    when,
)

from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 4
_SAMPLES_PER_BUCKET = 50
_BUCKETS_PER_DOUBLING = 256


def quantile_bucket(df: DataFrame, column: str) -> Column:
    """Assign roughly equal-sized buckets to high-cardinality integers, such as block heights and sequence numbers.

    Boundaries are the quantiles of a sample of the column, a few per shuffle partition, so they adapt to
    dense, sparse or clustered values. They only distribute the work and never affect results.
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = _numeric_array_literal(
        [bucket / num_buckets for bucket in range(1, num_buckets)], "double"
    )
    sample_df = df.select(column).sample(
        min(1.0, _SAMPLES_PER_BUCKET * num_buckets / max(1, df.count())), seed=0
    )
    quantiles = sample_df.agg(
        percentile_approx(column, probabilities, 4 * num_buckets)
    ).first()[0]
    boundaries = _numeric_array_literal(quantiles or [0], "bigint")

    def binary_search_step(bucket: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, bucket + step) <= col(column), bucket + step
        ).otherwise(bucket)

    step_sizes = [2**power for power in reversed(range(num_buckets.bit_length()))]
    return aggregate(lit(step_sizes), lit(0), binary_search_step)


def log_scale_bucket(column: str) -> Column:
    """Assign log-scale buckets to non-negative amounts, each about 0.3% wide (10,000 per 12 orders of magnitude)."""
    return floor(
        log2(greatest(col(column).cast("double"), lit(float_info.min)))
        * _BUCKETS_PER_DOUBLING
    )


def compute_bucket_sizes(
    df: DataFrame, group_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Return each bucket's size (``band_rows``), offset in its group (``rows_before``) and group size (``group_rows``)."""
    running_window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*group_cols, bucket_col)
        .agg(count("*").alias("band_rows"))
        .withColumn(
            "rows_before", F.sum("band_rows").over(running_window) - col("band_rows")
        )
        .withColumn("group_rows", F.sum("band_rows").over(group_window))
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    output_col: str,
) -> DataFrame:
    """Add each row's rank within its group, and the group size as ``group_rows``. Ties share a rank.

    ``bucket`` must be non-decreasing when rows are sorted by ``order_by``.
    """
    bucketed_df = df.withColumn("_band", bucket)
    ranked_df = bucketed_df.withColumn(
        output_col,
        rank().over(Window.partitionBy(*group_cols, "_band").orderBy(*order_by)),
    )
    return (
        lookup(
            ranked_df,
            compute_bucket_sizes(bucketed_df, group_cols, "_band"),
            [*group_cols, "_band"],
        )
        .withColumn(output_col, col("rows_before") + col(output_col))
        .drop("_band", "band_rows", "rows_before")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the per-group limit within each input task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at position ceil(q * n) per group for each named quantile q. Values must be non-negative.

    A histogram identifies the bucket containing each position. Only the distinct values in those buckets
    are sorted, so neither a very large group nor a heavily repeated value overloads a single task.
    """
    bucketed_df = df.select(
        *group_cols, value_col, log_scale_bucket(value_col).alias("_band")
    )
    positions = {
        name: expr(
            f"(group_rows * {q.numerator} + {q.denominator - 1}) div {q.denominator} - rows_before"
        )
        for name, q in quantiles.items()
    }
    has_quantile = " OR ".join(f"{name} BETWEEN 1 AND band_rows" for name in quantiles)
    target_buckets_df = materialize(
        compute_bucket_sizes(bucketed_df, group_cols, "_band")
        .withColumns(positions)
        .where(has_quantile)
    )
    candidates_df = (
        lookup(bucketed_df, target_buckets_df, [*group_cols, "_band"], "inner")
        .groupBy(*group_cols, "_band", *quantiles, value_col)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_reached",
            F.sum("_copies").over(
                Window.partitionBy(*group_cols, "_band").orderBy(value_col)
            ),
        )
    )
    first_position = col("_reached") - col("_copies") + 1
    return candidates_df.groupBy(*group_cols).agg(
        *(
            F.min(
                when(col(name).between(first_position, col("_reached")), col(value_col))
            ).alias(name)
            for name in quantiles
        )
    )


def with_next_row(
    df: DataFrame, group_cols: Sequence[str], sequence_col: str, output_col: str
) -> DataFrame:
    """Add the group's next row as a struct (null for the last row), ordered by the unique integer ``sequence_col``."""
    row_struct = struct(*(column for column in df.columns if column not in group_cols))
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(sequence_col)
    with_next_df = df.withColumn(
        "_band", quantile_bucket(df, sequence_col)
    ).withColumns(
        {
            output_col: lead(row_struct).over(bucket_window),
            "_first": F.row_number().over(bucket_window) == 1,
        }
    )
    is_last_in_bucket = col(output_col).isNull()
    boundary_df = (
        with_next_df.where(col("_first") | is_last_in_bucket)
        .withColumn(
            "_beyond",
            lead(row_struct).over(
                Window.partitionBy(*group_cols).orderBy(sequence_col)
            ),
        )
        .where(is_last_in_bucket)
        .select(*df.columns, col("_beyond").alias(output_col))
    )
    return (
        with_next_df.where(~is_last_in_bucket)
        .drop("_band", "_first")
        .unionByName(boundary_df)
    )


def with_increasing_ids(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add unique IDs greater than ``after`` that increase with ``order_by``, which must be a unique sort key.

    Each range partition is numbered independently, so IDs have gaps of up to 2^33 between partitions; a
    bigint has room for a billion such gaps. A retried task produces the same IDs, but re-evaluating the
    whole plan may not: write the result before reusing it.
    """
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id() + (after + 1))
    )


def _numeric_array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array from one string, since planning one expression per value takes seconds for large arrays."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
