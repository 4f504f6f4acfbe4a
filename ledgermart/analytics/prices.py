"""Price series and market comparisons.

The quote table has one row per coin and day, so a per-coin window partition grows by at most 366 rows
a year regardless of total data volume. A per-day partition contains every coin, so a full day is never
sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from ledgermart.functions.aggregates import safe_divide, unrounded_mean
from ledgermart.functions.coins import CHAIN_COINS
from ledgermart.functions.dates import day_of
from ledgermart.operators.joins import as_of_day_join, lookup
from ledgermart.operators.ranking import log_scale_bucket, with_rank
from ledgermart.operators.smoothing import with_exponential_average
from ledgermart.schemas import QUOTE_KEY

EMA_SPANS = (12, 26)
MIN_COMMON_DAYS = 10

# Differences between returns below this tolerance are treated as floating-point error.
_RETURN_PRECISION = 1e-15


def compute_daily_mean_prices(market_fact: DataFrame) -> DataFrame:
    """Compute the mean USD price per day and coin from the daily market fact table."""
    return market_fact.groupBy("price_date", "crypto_symbol").agg(
        count("*").alias("quote_count"),
        unrounded_mean("price_usd").alias("avg_price_usd"),
    )


def forward_fill_prices(quotes: DataFrame) -> DataFrame:
    """Forward-fill missing daily prices between each coin's first and last observation."""
    days_to_next = datediff(
        lead("price_date").over(_price_history_window()), "price_date"
    )
    fill_ranges = _filter_valid_quotes(quotes).withColumn(
        "last_stale", coalesce(days_to_next - 1, lit(0))
    )
    return fill_ranges.withColumn(
        "days_stale", explode(sequence(lit(0), "last_stale"))
    ).select(
        "coin_symbol",
        date_add("price_date", "days_stale").alias("price_date"),
        "price_usd",
        col("price_date").alias("observed_on"),
        "days_stale",
        (col("days_stale") > 0).alias("is_filled"),
    )


def compute_rolling_statistics(quotes: DataFrame) -> DataFrame:
    """Compute daily return, 7-day mean price, 30-day volatility and drawdown. Windows use calendar days."""
    return _with_returns(quotes).select(
        *QUOTE_KEY,
        "daily_return",
        avg("price")
        .over(_price_history_window().rangeBetween(-6, 0))
        .alias("mean_price_7d"),
        stddev_samp("daily_return")
        .over(_price_history_window().rangeBetween(-29, 0))
        .alias("volatility_30d"),
        (1 - col("price") / F.max("price").over(_price_history_window())).alias(
            "drawdown"
        ),
    )


def compute_price_emas(
    quotes: DataFrame, spans: Sequence[int] = EMA_SPANS
) -> DataFrame:
    """Compute exponential moving averages over each coin's full history. Missing days do not decay the weights."""
    series = _filter_valid_quotes(quotes).withColumn(
        "observation_no", row_number().over(_price_history_window())
    )
    for span in spans:
        series = with_exponential_average(
            series, ["coin_symbol"], "observation_no", "price", span, f"ema_{span}"
        )
    return series.select(
        *QUOTE_KEY, "observation_no", *(f"ema_{span}" for span in spans)
    )


def compute_market_dominance(quotes: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap share, rank and day-over-day rank gain."""
    valid_quotes = quotes.where("market_cap_usd > 0").select(
        *QUOTE_KEY, "market_cap_usd"
    )
    market_cap = col("market_cap_usd").cast("double")
    daily_totals = valid_quotes.groupBy("price_date").agg(
        F.sum(market_cap).alias("market_total")
    )
    ranked_quotes = with_rank(
        valid_quotes,
        ["price_date"],
        [desc("market_cap_usd")],
        -log_scale_bucket("market_cap_usd"),
        "rank",
    )
    return lookup(ranked_quotes, daily_totals, ["price_date"]).select(
        "price_date",
        "coin_symbol",
        (market_cap / col("market_total")).alias("cap_share"),
        col("rank").cast("int").alias("cap_rank"),
        (_lag_one_day("rank") - col("rank")).cast("int").alias("rank_gain"),
    )


def compute_benchmark_correlations(
    quotes: DataFrame,
    benchmarks: Sequence[str] = CHAIN_COINS,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Compute the correlation and beta of each coin's daily returns against a few benchmark coins.

    Each return joins to at most one row per benchmark, so the cost scales linearly with the number of coins.
    """
    returns = _with_returns(quotes).where("daily_return IS NOT NULL")
    benchmark_returns = (
        _with_returns(quotes.where(col("coin_symbol").isin(*benchmarks)))
        .where("daily_return IS NOT NULL")
        .selectExpr(
            "coin_symbol AS benchmark_symbol",
            "price_date",
            "daily_return AS benchmark_return",
        )
    )
    # The broadcast side has one row per benchmark and calendar day.
    moments = (
        returns.join(broadcast(benchmark_returns), "price_date")
        .where("coin_symbol != benchmark_symbol")
        .groupBy("coin_symbol", "benchmark_symbol")
        .agg(
            count("*").alias("day_count"),
            covar_pop("daily_return", "benchmark_return").alias("covariance"),
            _stddev_of_returns("daily_return").alias("coin_spread"),
            _stddev_of_returns("benchmark_return").alias("benchmark_spread"),
        )
    )
    covariance = when(col("coin_spread") > 0, col("covariance")).otherwise(0.0)
    return moments.where(col("day_count") >= min_days).select(
        "coin_symbol",
        "benchmark_symbol",
        "day_count",
        try_divide(covariance, col("coin_spread") * col("benchmark_spread")).alias(
            "correlation"
        ),
        try_divide(covariance, col("benchmark_spread") ** 2).alias("beta"),
    )


def convert_usd_to_coins(raw_transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert each ingested transaction's USD value and fee to coins, using the latest price as of its date."""
    transactions = raw_transactions.select(
        "ingest_seq",
        "coin_symbol",
        "tx_hash",
        day_of("tx_time").alias("tx_date"),
        "output_total_usd",
        "fee_usd",
    ).distinct()
    prices = _filter_valid_quotes(quotes).select(*QUOTE_KEY, "price_usd")
    return as_of_day_join(
        transactions, prices, ["coin_symbol"], "tx_date", "price_date"
    ).select(
        "ingest_seq",
        "coin_symbol",
        "tx_hash",
        "tx_date",
        "price_date",
        "price_usd",
        safe_divide(col("output_total_usd"), col("price_usd")).alias("output_coins"),
        safe_divide(col("fee_usd"), col("price_usd")).alias("fee_coins"),
    )


def _price_history_window() -> WindowSpec:
    return Window.partitionBy("coin_symbol").orderBy(unix_date("price_date"))


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive ``price_usd`` and add it as a double column named ``price``."""
    return quotes.where("price_usd > 0").withColumn(
        "price", col("price_usd").cast("double")
    )


def _lag_one_day(column: str) -> Column:
    is_consecutive_day = (
        datediff("price_date", lag("price_date").over(_price_history_window())) == 1
    )
    return when(is_consecutive_day, lag(column).over(_price_history_window()))


def _with_returns(quotes: DataFrame) -> DataFrame:
    return _filter_valid_quotes(quotes).withColumn(
        "daily_return", col("price") / _lag_one_day("price") - 1
    )


def _stddev_of_returns(column: str) -> Column:
    """Compute the population standard deviation of returns, or exactly 0 if they are constant within tolerance."""
    has_variance = F.max(column) - F.min(column) > _RETURN_PRECISION * (
        1 + F.abs(F.max(column))
    )
    return when(has_variance, stddev_pop(column)).otherwise(0.0)
