"""Entry points that run each streaming job on a dataset directory until all available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.schemas import STORED_QUOTES, STORED_TRANSACTIONS
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.warehouse import CHAIN_SEEDS, MARKET_SEEDS, Warehouse
from ledgermart.streaming.confirmations import ConfirmationStreamJoin
from ledgermart.streaming.feed_health import sessionize_bursts, stream_feed_activity
from ledgermart.streaming.hourly_volume import follow_hourly_volume
from ledgermart.streaming.ingest import ingest_chain_stream, ingest_market_stream


def stream_ingest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available chain responses and return the transaction table."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir, CHAIN_SEEDS)
    ingest_chain_stream(LandingZone.of_table(data_dir, "chain_responses"), warehouse)
    return warehouse.transactions.read().select(*STORED_TRANSACTIONS)


def stream_ingest_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available market responses and return the quote table, with each row's source ``response_seq``."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir, MARKET_SEEDS)
    ingest_market_stream(LandingZone.of_table(data_dir, "market_responses"), warehouse)
    return warehouse.quotes.read().select(*STORED_QUOTES, "response_seq")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly transaction counts, value and fees per coin, with redelivered rows deduplicated."""
    return follow_hourly_volume(
        LandingZone.of_table(data_dir, "raw_transactions"), Warehouse.temporary(spark)
    ).read()


def stream_confirm_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each transaction to the versions of its block that arrived within a day of it."""
    confirmations = ConfirmationStreamJoin(
        LandingZone.of_table(data_dir, "raw_transactions"),
        LandingZone.of_table(data_dir, "raw_blocks"),
        Warehouse.temporary(spark),
    )
    confirmations.follow()
    return confirmations.current()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of loader activity per feed and coin, with counts of failed and throttled calls."""
    chain, market = (
        LandingZone.of_table(data_dir, name)
        for name in ("chain_responses", "market_responses")
    )
    return sessionize_bursts(
        stream_feed_activity(chain, market, Warehouse.temporary(spark)).read()
    )
