"""Entry points for running the reports and statistical models on a dataset directory.

Reports that mirror the flat transaction fact table count every ingested row. The others use only the current
version of each transaction or block.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import (
    address_graph,
    addresses,
    attribution,
    fee_regression,
    fees,
    forecast,
    mining,
    prices,
    sampling,
    segments,
    volume,
)
from ledgermart.defaults import FIRST_ACTIVE_DAY, FIRST_TEST_DAY
from ledgermart.models.staging import get_current_blocks, get_current_transactions
from ledgermart.models.star import StarSchema
from ledgermart.sources.dataset import read_table, read_tables
from ledgermart.sources.warehouse import Warehouse


def tx_volume_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and USD value per day and coin."""
    return volume.compute_daily_volume(read_table(spark, data_dir, "raw_transactions"))


def total_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of total USD value over the coin, month and mining reward dimensions."""
    return volume.build_value_cube(read_table(spark, data_dir, "raw_transactions"))


def volume_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily value with trailing-week, month-to-date, year-to-date and prior-week values."""
    return volume.compute_period_comparisons(
        read_table(spark, data_dir, "raw_transactions")
    )


def top_transactions(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the largest transactions per coin and day."""
    return volume.find_largest_transactions(
        _read_current_transactions(spark, data_dir), count
    )


def chain_market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily on-chain activity with market quotes."""
    quotes = read_table(spark, data_dir, "stored_quotes")
    return volume.join_activity_with_quotes(
        _read_current_transactions(spark, data_dir),
        _read_current_blocks(spark, data_dir),
        quotes,
    )


def avg_fee_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean USD fee per coin."""
    return fees.compute_mean_fees(read_table(spark, data_dir, "raw_transactions"))


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fees per coin and month."""
    return fees.compute_monthly_fee_quantiles(
        read_table(spark, data_dir, "raw_transactions")
    )


def block_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee-per-byte statistics for each block."""
    return fees.compute_block_fee_spread(_read_current_transactions(spark, data_dir))


def fee_outliers(
    spark: SparkSession, data_dir: str, factor: int = fees.OUTLIER_FACTOR
) -> DataFrame:
    """Return transactions whose fee per byte exceeds ``factor`` times the median for their coin and day."""
    return fees.find_fee_outliers(_read_current_transactions(spark, data_dir), factor)


def blocks_mined_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocks per calendar day across all chains."""
    star_schema = StarSchema.of_dataset(spark, data_dir)
    return mining.count_daily_blocks(star_schema.blocks(), star_schema.dim_date)


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive blocks per coin and day."""
    return mining.compute_daily_block_intervals(_read_current_blocks(spark, data_dir))


def miner_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each miner's block count, fees, share and rank per coin and month."""
    return mining.compute_monthly_miner_shares(_read_current_blocks(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean USD price per day and coin."""
    return prices.compute_daily_mean_prices(
        StarSchema.of_dataset(spark, data_dir).fct_daily_market_summary
    )


def price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series for every coin."""
    return prices.forward_fill_prices(read_table(spark, data_dir, "stored_quotes"))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, moving average, volatility and drawdown for every coin."""
    return prices.compute_rolling_statistics(
        read_table(spark, data_dir, "stored_quotes")
    )


def price_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of every coin's price."""
    return prices.compute_price_emas(read_table(spark, data_dir, "stored_quotes"))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by market cap for each day."""
    return prices.compute_market_dominance(read_table(spark, data_dir, "stored_quotes"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each coin's daily returns against the three benchmark coins."""
    return prices.compute_benchmark_correlations(
        read_table(spark, data_dir, "stored_quotes")
    )


def transactions_at_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction's USD value and fee to coins, using the latest price as of its date."""
    return prices.convert_usd_to_coins(
        *read_tables(spark, data_dir, "raw_transactions", "stored_quotes")
    )


def address_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance, transaction count, and first and last activity of every address."""
    return addresses.compute_balances(read_table(spark, data_dir, "raw_legs"))


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's top 20 addresses by approximate leg count."""
    return addresses.find_top_addresses(read_table(spark, data_dir, "raw_legs"))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active addresses from stored daily sketches."""
    sketch_table = Warehouse.temporary(spark).table("daily_address_sketches")
    sketch_table.replace(
        addresses.build_daily_address_sketches(read_table(spark, data_dir, "raw_legs"))
    )
    return addresses.estimate_active_addresses(sketch_table.read())


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses by likely owner."""
    return address_graph.cluster_addresses_by_owner(
        read_table(spark, data_dir, "raw_legs")
    )


def trace_mined_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's minimum hop count from a mining reward."""
    return address_graph.compute_reward_distances(
        read_table(spark, data_dir, "raw_legs")
    )


def sample_for_import(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of transactions, stratified to cover every coin and day."""
    return sampling.stratified_sample(
        read_table(spark, data_dir, "raw_transactions"), one_in, seed
    )


def fee_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Fit a fee regression per chain and evaluate it on transactions from ``first_test_day`` onward."""
    return fee_regression.backtest(
        _read_current_transactions(spark, data_dir), first_test_day
    )


def transaction_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transactions into four segments by structure and value."""
    return segments.segment_transactions(_read_current_transactions(spark, data_dir))


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_ACTIVE_DAY,
    first_forecast_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Return two weeks of forecast and actual transaction counts per chain."""
    return forecast.backtest(
        _read_current_transactions(spark, data_dir), first_day, first_forecast_day
    )


def miner_attribution(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the predicted and known miner for every block."""
    return attribution.predict_block_miners(
        _read_current_blocks(spark, data_dir), first_test_day
    )


def _read_current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_transactions(read_table(spark, data_dir, "raw_transactions"))


def _read_current_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_blocks(read_table(spark, data_dir, "raw_blocks"))
