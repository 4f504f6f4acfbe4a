"""Streaming upserts of newly landed responses into the keyed tables.

Each micro-batch goes through the batch loader, whose load log makes it idempotent for replayed batches and
redelivered responses. There is no watermark, so corrections are applied however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgermart.ingest import loader
from ledgermart.schemas import CHAIN_RESPONSES, MARKET_RESPONSES
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.runs import run_available_now


def ingest_chain_stream(landing: LandingZone, warehouse: Warehouse) -> None:
    """Load new chain responses, which must arrive in ``response_seq`` order."""
    _ingest_stream(
        "chain",
        landing.stream(warehouse.spark, CHAIN_RESPONSES),
        loader.load_chain,
        warehouse,
    )


def ingest_market_stream(landing: LandingZone, warehouse: Warehouse) -> None:
    """Load new market responses, which may arrive in any order."""
    _ingest_stream(
        "market",
        landing.stream(warehouse.spark, MARKET_RESPONSES),
        loader.load_market,
        warehouse,
    )


def _ingest_stream(
    stream_name: str,
    responses: DataFrame,
    load_fn: Callable[[DataFrame, Warehouse], None],
    warehouse: Warehouse,
) -> None:
    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Column pruning is not pushed into a micro-batch, so without caching every step would read all response bodies.
        batch_df.persist()
        try:
            load_fn(batch_df, warehouse)
        finally:
            batch_df.unpersist()

    run_available_now(
        warehouse.spark,
        responses.writeStream.foreachBatch(load_batch),
        warehouse.checkpoint(stream_name),
    )
