"""Transaction fee statistics and outlier detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, percentile_approx, when

from ledgermart.analytics.volume import COIN_DAY_KEY
from ledgermart.functions.aggregates import safe_divide, unrounded_mean
from ledgermart.functions.dates import day_of, month_of
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import exact_quantiles
from ledgermart.schemas import BLOCK_KEY, TRANSACTION_KEY
from ledgermart.sources.scratch import materialize

MEDIAN = Fraction(1, 2)
OUTLIER_FACTOR = 20

_FEE_QUANTILES = {"p50_fee_usd": 0.5, "p90_fee_usd": 0.9, "p99_fee_usd": 0.99}
_QUANTILE_ACCURACY = 2_000
_MAX_EXACT_DOUBLE_USD = 10**13


def compute_mean_fees(transactions: DataFrame) -> DataFrame:
    """Compute the mean USD fee per coin, including zero fees and coinbase transactions."""
    return transactions.groupBy("coin_symbol").agg(
        count("*").alias("tx_count"),
        count("fee_usd").alias("fee_count"),
        unrounded_mean("fee_usd").alias("avg_fee_usd"),
    )


def compute_monthly_fee_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 fees per coin and month. Each is an observed fee with at most 0.05% rank error.

    The sketch stores doubles, which lose cent precision for very large fees. Exact values for those
    estimates are recovered in a second scan, which Parquet statistics prune almost entirely.
    """
    month_key = ["coin_symbol", "month_start"]
    fee = col("fee_usd")
    fees = transactions.where(
        "coin_symbol IS NOT NULL AND tx_time IS NOT NULL AND fee_usd IS NOT NULL"
    ).select("coin_symbol", month_of("tx_time").alias("month_start"), fee)
    approx_quantiles = fees.groupBy(*month_key).agg(
        count("*").alias("fee_count"),
        percentile_approx(
            fee.cast("double"), list(_FEE_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates"),
    )

    def recover_exact_fee(estimate: Column) -> Column:
        return coalesce(
            F.min(when(fee.cast("double") == estimate, fee)),
            estimate.try_cast("decimal(20,2)"),
        )

    large_fees = fees.where(
        ~fee.between(-_MAX_EXACT_DOUBLE_USD, _MAX_EXACT_DOUBLE_USD)
    ).distinct()
    return (
        approx_quantiles.join(large_fees, month_key, "left")
        .groupBy(*approx_quantiles.columns)
        .agg(
            *(
                recover_exact_fee(col("estimates")[index]).alias(name)
                for index, name in enumerate(_FEE_QUANTILES)
            )
        )
        .drop("estimates")
    )


def compute_block_fee_spread(transactions: DataFrame) -> DataFrame:
    """Compute exact fee rate statistics (USD per byte) over each block's current, non-coinbase transactions."""
    fee_rates = materialize(
        transactions.where(
            "block_id IS NOT NULL AND NOT is_coinbase AND fee_usd >= 0 AND size_bytes > 0"
        ).select(
            *BLOCK_KEY,
            "fee_usd",
            "size_bytes",
            safe_divide(col("fee_usd"), col("size_bytes")).alias("rate"),
        )
    )
    block_stats = fee_rates.groupBy(*BLOCK_KEY).agg(
        count("*").alias("tx_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        safe_divide(F.sum("fee_usd"), F.sum("size_bytes")).alias("weighted_rate"),
    )
    quantiles = exact_quantiles(
        fee_rates,
        BLOCK_KEY,
        "rate",
        {"median_rate": MEDIAN, "p90_rate": Fraction(9, 10)},
    )
    return block_stats.join(quantiles, BLOCK_KEY).select(
        *BLOCK_KEY,
        "tx_count",
        "min_rate",
        "median_rate",
        "p90_rate",
        "max_rate",
        "weighted_rate",
    )


def find_fee_outliers(
    transactions: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return current transactions whose fee per byte exceeds ``factor`` times the median for their coin and day."""
    # Casting the fee to scale 8 gives the quotient scale 19, which is enough to round it exactly.
    fee_rate = (col("fee_usd").cast("decimal(26,8)") / col("size_bytes")).cast(
        "decimal(28,8)"
    )
    paid_transactions = materialize(
        transactions.where(
            "tx_time IS NOT NULL AND fee_usd > 0 AND size_bytes > 0"
        ).select(
            *TRANSACTION_KEY,
            day_of("tx_time").alias("tx_date"),
            "fee_usd",
            "size_bytes",
            fee_rate.alias("fee_rate"),
        )
    )
    medians = materialize(
        exact_quantiles(
            paid_transactions, COIN_DAY_KEY, "fee_rate", {"median_rate": MEDIAN}
        )
    )
    return lookup(paid_transactions, medians, COIN_DAY_KEY, "inner").where(
        col("fee_rate") > col("median_rate") * factor
    )
