"""Linear regression of transaction fees on size and value.

Per coin, ln(fee) = intercept + size_coef * ln(size) + value_coef * ln(1 + value). With two features,
least squares has a closed form in the means and covariances, so one aggregation fits every coin at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    ln,
    log1p,
    sqrt,
    var_pop,
    when,
)

from ledgermart.functions.coins import CHAIN_COINS
from ledgermart.functions.dates import day_of
from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import create_literal_df
from ledgermart.sources.scratch import materialize

# Treat the features as collinear if one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
_COEFFICIENTS = ("intercept", "size_coef", "value_coef")


def extract_fee_features(transactions: DataFrame) -> DataFrame:
    """Return log-transformed ``fee``, ``size`` and ``value`` for current transactions where all three are valid."""
    valid_df = transactions.where(
        "tx_time IS NOT NULL AND fee_usd > 0 AND size_bytes > 0 AND output_total_usd >= 0"
    )
    return valid_df.select(
        "coin_symbol",
        day_of("tx_time").alias("tx_date"),
        ln("fee_usd").alias("fee"),
        ln("size_bytes").alias("size"),
        log1p("output_total_usd").alias("value"),
    )


def fit(features: DataFrame) -> DataFrame:
    """Fit the coefficients and ``mean_fee`` per coin. All are null if there is no unique solution."""
    moments = features.groupBy("coin_symbol").agg(
        count("*").alias("train_rows"),
        *(avg(name).alias(f"mean_{name}") for name in ("fee", "size", "value")),
        var_pop("size").alias("size_size"),
        var_pop("value").alias("value_value"),
        covar_pop("size", "value").alias("size_value"),
        covar_pop("size", "fee").alias("size_fee"),
        covar_pop("value", "fee").alias("value_fee"),
        expr("min(size) < max(size) AND min(value) < max(value)").alias("both_vary"),
    )
    determinant = expr("size_size * value_value - size_value * size_value")
    is_full_rank = expr("both_vary AND train_rows >= 3") & (
        determinant > _COLLINEARITY_TOLERANCE * expr("size_size * value_value")
    )
    return (
        moments.withColumn("determinant", when(is_full_rank, determinant))
        .withColumn(
            "size_coef",
            expr("(size_fee * value_value - value_fee * size_value) / determinant"),
        )
        .withColumn(
            "value_coef",
            expr("(value_fee * size_size - size_fee * size_value) / determinant"),
        )
        .withColumn(
            "intercept",
            expr("mean_fee - size_coef * mean_size - value_coef * mean_value"),
        )
        .select(
            "coin_symbol",
            "train_rows",
            *_COEFFICIENTS,
            when(is_full_rank, col("mean_fee")).alias("mean_fee"),
        )
    )


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the RMSE per coin for the model and for a baseline that predicts the training mean."""
    residual = expr("fee - (intercept + size_coef * size + value_coef * value)")
    return (
        lookup(features, model, ["coin_symbol"])
        .groupBy("coin_symbol")
        .agg(
            count("*").alias("test_rows"),
            sqrt(avg(residual**2)).alias("test_rmse"),
            sqrt(avg((col("fee") - col("mean_fee")) ** 2)).alias("baseline_rmse"),
        )
    )


def backtest(
    transactions: DataFrame,
    first_test_day: date,
    coin_symbols: Sequence[str] = CHAIN_COINS,
) -> DataFrame:
    """Fit on transactions before ``first_test_day`` and evaluate on the rest. Return one row per requested coin."""
    features = materialize(
        extract_fee_features(transactions.where(col("coin_symbol").isin(*coin_symbols)))
    )
    model = materialize(fit(features.where(col("tx_date") < first_test_day)))
    metrics = score(features.where(col("tx_date") >= first_test_day), model)
    coins = create_literal_df(
        transactions.sparkSession,
        [(symbol,) for symbol in coin_symbols],
        {"coin_symbol": "string"},
    )
    return (
        coins.join(model, "coin_symbol", "left")
        .join(metrics, "coin_symbol", "left")
        .fillna(0, ["train_rows", "test_rows"])
        .select(
            "coin_symbol",
            "train_rows",
            "test_rows",
            *_COEFFICIENTS,
            "test_rmse",
            "baseline_rmse",
        )
    )
