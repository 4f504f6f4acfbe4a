"""Daily transaction count forecasts per chain.

Counts have weekly seasonality around a slowly moving level, with occasional spikes. The model clips
outliers and gives recent days more weight. Each day of the week has few observations, so its estimate
is shrunk toward the workday or weekend mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    sqrt,
    weekday,
)

from ledgermart.functions.coins import CHAIN_COINS
from ledgermart.functions.dates import day_of, explode_date_range
from ledgermart.operators.rows import create_literal_df

HORIZON_DAYS = 14

_HALF_LIFE_DAYS = 56
# Daily counts are clipped at this many interquartile ranges beyond the quartiles.
_OUTLIER_FENCE_FACTOR = 1.5
# Pseudo-count, in full-weight days, for shrinking each day of the week toward the workday or weekend mean.
_SHRINKAGE_DAYS = 14


def count_daily_transactions(
    transactions: DataFrame,
    coin_symbols: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return ``tx_count`` per coin and ``day`` over a date range, filling missing days with 0."""
    counts = (
        transactions.where(col("coin_symbol").isin(*coin_symbols))
        .groupBy("coin_symbol", day_of("tx_time").alias("day"))
        .agg(count("*").alias("tx_count"))
    )
    coins = create_literal_df(
        transactions.sparkSession,
        [(symbol,) for symbol in coin_symbols],
        {"coin_symbol": "string"},
    )
    date_spine = coins.withColumn(
        "day", explode_date_range(first_day, last_day)
    ).withColumn("weekday", weekday("day"))
    return date_spine.join(counts, ["coin_symbol", "day"], "left").fillna(
        0, ["tx_count"]
    )


def fit(history: DataFrame, first_forecast_day: date) -> DataFrame:
    """Estimate ``forecast_count`` per coin and day of week, with the last observed count as ``baseline_count``."""
    coin_window = Window.partitionBy("coin_symbol")
    q1, q3 = (
        percentile("tx_count", quantile).over(coin_window) for quantile in (0.25, 0.75)
    )
    # Both quartiles can be 0 on a low-volume chain, so use Poisson noise as a lower bound on the IQR.
    fence_margin = _OUTLIER_FENCE_FACTOR * greatest(q3 - q1, sqrt(q3 + 1))
    clipped_count = least(greatest("tx_count", q1 - fence_margin), q3 + fence_margin)
    weight = F.pow(lit(0.5), datediff(lit(first_forecast_day), "day") / _HALF_LIFE_DAYS)
    weekday_stats = (
        history.withColumn("clipped", clipped_count)
        .groupBy("coin_symbol", "weekday")
        .agg(
            F.sum(weight * col("clipped")).alias("total"),
            F.sum(weight).alias("weight"),
            max_by("tx_count", "day").alias("baseline_count"),
        )
    )
    day_type_window = Window.partitionBy("coin_symbol", col("weekday") >= 5)
    day_type_mean = F.sum("total").over(day_type_window) / F.sum("weight").over(
        day_type_window
    )
    forecast = (col("total") + _SHRINKAGE_DAYS * day_type_mean) / (
        col("weight") + _SHRINKAGE_DAYS
    )
    return weekday_stats.select(
        "coin_symbol", "weekday", "baseline_count", forecast.alias("forecast_count")
    )


def backtest(
    transactions: DataFrame,
    first_day: date,
    first_forecast_day: date,
    horizon_days: int = HORIZON_DAYS,
    coin_symbols: Sequence[str] = CHAIN_COINS,
) -> DataFrame:
    """Fit on current transactions before ``first_forecast_day`` and return forecast and actual counts."""
    counts = count_daily_transactions(
        transactions,
        coin_symbols,
        first_day,
        first_forecast_day + timedelta(horizon_days - 1),
    )
    model = fit(counts.where(col("day") < first_forecast_day), first_forecast_day)
    return (
        counts.where(col("day") >= first_forecast_day)
        .join(model, ["coin_symbol", "weekday"], "left")
        .withColumnsRenamed({"day": "forecast_date", "tx_count": "actual_count"})
        .select(
            "coin_symbol",
            "forecast_date",
            "actual_count",
            "baseline_count",
            "forecast_count",
        )
    )
