"""End-to-end pipeline runs on a dataset directory, each using its own temporary warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from ledgermart.defaults import (
    FIRST_ACTIVE_DAY,
    LAST_BACKFILL_DAY,
    LATE_COINS,
    RUN_DATE,
    WAREHOUSE_CHECK_TIME,
)
from ledgermart.functions.coins import CHAIN_NAMES
from ledgermart.ingest import loader
from ledgermart.ingest.load_log import read_load_log, read_quarantine
from ledgermart.models.staging import register_dataset_sources, register_staging_views
from ledgermart.models.star import STAR_MODELS, StarSchema
from ledgermart.operators.joins import lookup
from ledgermart.operators.merge import insert_if_absent
from ledgermart.operators.rows import create_literal_df
from ledgermart.plans.backfill import run_backfill
from ledgermart.plans.daily import filter_due_responses, run_daily
from ledgermart.plans.feeds import Feeds, RetryPolicy, read_keyed_tables
from ledgermart.plans.nightly import run_nightly
from ledgermart.plans.refresh import run_refresh
from ledgermart.quality.warehouse_tests import check_warehouse
from ledgermart.schemas import COINS
from ledgermart.session import run_concurrently
from ledgermart.sources.dataset import read_table
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.responses import REQUEST_COLUMNS
from ledgermart.sources.scratch import scratch_space
from ledgermart.sources.warehouse import Warehouse


def filter_load_day(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    coin_names: Sequence[str] = CHAIN_NAMES,
) -> DataFrame:
    """Return the responses the daily run would load, to check whether the fetcher has delivered them."""
    due_feeds = filter_due_responses(_read_feeds(spark, data_dir), run_date, coin_names)
    return (
        due_feeds.chain.unionByName(due_feeds.market)
        .select(*REQUEST_COLUMNS, "status", "loaded_at")
        .distinct()
    )


def daily_ingest_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    coin_names: Sequence[str] = CHAIN_NAMES,
) -> DataFrame:
    """Load the day before the run date and return the changes per feed and coin."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir)
    return run_daily(
        _read_feeds(spark, data_dir),
        warehouse,
        run_date,
        coin_names,
        RetryPolicy(delay=timedelta(0)),
    )


def quarantined_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return each quarantined response with its body and rejection reason."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir)
    _read_feeds(spark, data_dir).load(warehouse)
    return read_quarantine(warehouse)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_ACTIVE_DAY,
    last_day: date = LAST_BACKFILL_DAY,
) -> DataFrame:
    """Backfill a range of request dates and return a summary of the keyed tables."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir)
    return run_backfill(_read_feeds(spark, data_dir), warehouse, first_day, last_day)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full pipeline, from landed responses to a tested star schema, and return its report."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir)
    return run_refresh(
        _read_feeds(spark, data_dir),
        read_table(spark, data_dir, "coins"),
        warehouse,
        run_date,
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, late_coins: Mapping[str, str] = LATE_COINS
) -> DataFrame:
    """Load both feeds, register ``late_coins`` and replay the quarantined responses.

    Return every row of the keyed tables with a reference to its source response.
    """
    warehouse = Warehouse.temporary(spark).initialize(data_dir)
    _read_feeds(spark, data_dir).load(warehouse)
    late_coins_df = create_literal_df(
        spark, [(symbol, name, None) for symbol, name in late_coins.items()], COINS
    )
    insert_if_absent(warehouse.coins, late_coins_df, ["coin_symbol"])
    loader.replay_quarantine(warehouse)
    replayed_df = (
        read_load_log(warehouse)
        .where("replayed")
        .select("feed", "response_seq", "replayed")
    )
    record_key = coalesce(
        "transaction_hash",
        col("block_id").cast("string"),
        col("data_date").cast("string"),
    )
    return lookup(
        read_keyed_tables(warehouse), replayed_df, ["feed", "response_seq"]
    ).select(
        "feed",
        "coin_symbol",
        record_key.alias("record_key"),
        coalesce("price_usd", "output_usd").alias("value_usd"),
        "response_seq",
        isnotnull("replayed").alias("replayed"),
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    chain_zone, market_zone = (
        LandingZone.of_table(data_dir, name)
        for name in ("chain_responses", "market_responses")
    )
    return Feeds.landed(spark, chain_zone, market_zone)
