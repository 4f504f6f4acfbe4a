"""Consecutive row indexing for DataFrames of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftleft, shiftright

from ledgermart.operators.ranking import with_increasing_ids
from ledgermart.sources.scratch import Materializer

# A monotonically increasing id stores the per-partition row number in this many low bits, and the partition id above.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str, save: Materializer
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``.

    Rows are numbered within each partition of a distributed sort. Only the per-partition counts are then accumulated
    into offsets and broadcast.
    """
    indexed = save(with_increasing_ids(df, order_by, index_col, after=-1)).withColumn(
        "_task", shiftright(index_col, _ROW_BITS)
    )
    preceding_count = F.sum("count").over(Window.orderBy("_task")) - col("count")
    partition_offsets = (
        indexed.groupBy("_task")
        .count()
        .select(
            "_task", (preceding_count - shiftleft("_task", _ROW_BITS)).alias("_shift")
        )
    )
    return (
        indexed.join(broadcast(save(partition_offsets)), "_task")
        .withColumn(index_col, col(index_col) + col("_shift"))
        .drop("_task", "_shift")
    )
