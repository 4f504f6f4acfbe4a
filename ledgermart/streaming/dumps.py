"""Incremental ingestion of dump files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ledgermart.models.typed_dumps import TypedDumpTable
from ledgermart.sources.dumps import (
    LINE_END,
    parse_dump_text,
    require_no_hidden_dumps,
    with_file_splits,
)
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.scratch import scratch_space
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.runs import run_available_now


def ingest_dump_stream(
    folder: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> TypedDumpTable:
    """Append the typed rows of every new file exactly once, and return the table. Files must land atomically.

    The batch ID is committed together with the rows, so a micro-batch that Spark replays is skipped.
    """
    require_no_hidden_dumps(warehouse.spark, folder)
    staged_dumps = TypedDumpTable(warehouse, "streamed_dumps")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if staged_dumps.table.snapshot().marks.get("batch_id") != batch_id:
            with scratch_space(warehouse.spark) as materialize:
                staged_dumps.add(
                    parse_dump_text(batch_df, materialize), marks={"batch_id": batch_id}
                )

    lines = LandingZone(folder, "text", files_per_batch).stream(
        warehouse.spark, {"value": "string"}, lineSep=LINE_END
    )
    run_available_now(
        warehouse.spark,
        with_file_splits(lines).writeStream.foreachBatch(append_batch),
        warehouse.checkpoint("dumps"),
    )
    return staged_dumps


def aggregate_daily_dump_totals(typed_df: DataFrame) -> DataFrame:
    """Aggregate staged dump rows into transaction count, file count, USD value and fees per coin and day."""
    return typed_df.groupBy("coin_symbol", "transaction_date").agg(
        count("*").alias("tx_count"),
        count_distinct("file_name").alias("file_count"),
        F.sum("output_total_usd").alias("output_total_usd"),
        F.sum("fee_usd").alias("fee_usd"),
    )
