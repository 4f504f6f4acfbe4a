"""Streaming hourly transaction totals, with redelivered rows deduplicated.

A duplicate may arrive years after the original, so no watermark could safely evict a seen ``ingest_seq``.
Seen values are stored in a Parquet table instead of the state store, where they would slow down every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermart.functions.aggregates import USD_TOTAL
from ledgermart.functions.dates import hour_of
from ledgermart.operators.merge import filter_new_by_sequence
from ledgermart.operators.totals import TotalsAggregator
from ledgermart.schemas import RAW_TRANSACTIONS
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.table import Table
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.runs import run_available_now

_HOURLY_COLUMNS = {
    "coin_symbol": "string",
    "hour_start": "timestamp_ntz",
    "tx_count": "bigint",
    "value_usd": USD_TOTAL,
    "fee_usd": USD_TOTAL,
}
_HOURLY_TOTALS = TotalsAggregator(
    group=["coin_symbol", "hour_start"],
    count="tx_count",
    sums={"value_usd": "output_total_usd", "fee_usd": "fee_usd"},
)


def follow_hourly_volume(landing: LandingZone, warehouse: Warehouse) -> Table:
    """Add new transactions, which may arrive in any order, to the hourly totals and return the hourly table."""
    processed_table = warehouse.table("counted_deliveries")
    hourly_table = warehouse.table("hourly_volume")
    hourly_table.create(_HOURLY_COLUMNS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        processed_table.append(
            filter_new_by_sequence(processed_table, batch_df, "ingest_seq").distinct()
        )
        _HOURLY_TOTALS.catch_up(hourly_table, processed_table)

    transactions = (
        landing.stream(warehouse.spark, RAW_TRANSACTIONS)
        .where(col("coin_symbol").isNotNull() & col("tx_time").isNotNull())
        .select(
            "ingest_seq",
            "coin_symbol",
            hour_of("tx_time").alias("hour_start"),
            "output_total_usd",
            "fee_usd",
        )
    )
    run_available_now(
        warehouse.spark,
        transactions.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint("hourly_volume"),
    )
    return hourly_table
