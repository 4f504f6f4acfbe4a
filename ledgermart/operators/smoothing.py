"""Exponential moving averages computed with window sums instead of row-by-row iteration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, first, lit, when

# Weights within a segment span at most this many orders of magnitude, well within the range of a double.
_WEIGHT_RANGE = 200


def with_exponential_average(
    df: DataFrame,
    series_cols: Sequence[str],
    position_col: str,
    value_col: str,
    span: int,
    output_col: str,
) -> DataFrame:
    """Add an exponential moving average, seeded with the first value, with smoothing factor 2 / (span + 1).

    ``position_col`` must number each series from 1 without gaps. Unrolled, the recurrence is a running sum with
    geometric weights, which would overflow on a long series. The sum therefore restarts in each fixed-length
    segment, and completed segments are folded into the initial value of the next one. No history
    is truncated.
    """
    if span < 2:
        raise ValueError("the span must be at least 2")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    segment_length = int(_WEIGHT_RANGE / -math.log10(decay))
    segment_position = (col(position_col) - 1) % segment_length + 1
    segment_window = Window.partitionBy(
        *series_cols, col(position_col) - segment_position
    ).orderBy(position_col)
    series_window = Window.partitionBy(*series_cols).orderBy(position_col)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    segment_sum = (
        F.sum(col(value_col) / col("_faded")).over(segment_window)
        * col("_faded")
        * alpha
    )
    segment_seed = aggregate(
        "_finished", col("_first"), lambda acc, x: acc * decay**segment_length + x
    )
    return (
        df.withColumn("_faded", F.pow(lit(decay), segment_position))
        .withColumn("_own", segment_sum)
        .withColumn("_first", first(value_col).over(series_window))
        .withColumn(
            "_finished",
            collect_list(when(segment_position == segment_length, col("_own"))).over(
                preceding_window
            ),
        )
        .withColumn(output_col, col("_own") + segment_seed * col("_faded"))
        .drop("_faded", "_own", "_first", "_finished")
    )
