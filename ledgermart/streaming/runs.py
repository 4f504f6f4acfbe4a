"""Execution of streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.session import is_local, scoped_settings

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# RocksDB keeps state on disk rather than on the heap, and each micro-batch checkpoints only its changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Retain all progress updates so that every micro-batch is checked for late rows, not just the last 100.
_PROGRESS_RETENTION_CONF = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}


class LateRowsError(RuntimeError):
    """Raised when late rows were dropped by the watermark and are missing from a stream's output."""


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> str | None:
    """Process all data that has landed since the checkpoint, then stop. Return the last watermark used, if any.

    A stateful stream keeps the ``spark.sql.shuffle.partitions`` value from its first run. Each partition
    opens its own state stores, so a local session caps the partition count at the number of cores.

    If the watermark drops late rows, the run processes all remaining rows and then raises ``LateRowsError``.
    """
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    with scoped_settings(
        spark,
        {
            **_STATE_STORE_CONF,
            **_PROGRESS_RETENTION_CONF,
            _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        },
    ):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    batches = query.recentProgress
    if num_late_rows := sum(
        state.numRowsDroppedByWatermark
        for batch in batches
        for state in batch.stateOperators
    ):
        raise LateRowsError(
            f"{num_late_rows} rows came too far out of order for the stream at {checkpoint} and were left out; they are still"
            " in the landing folder, so follow it from the start into a new warehouse to count them"
        )
    return batches[-1].eventTime.get("watermark") if batches else None
