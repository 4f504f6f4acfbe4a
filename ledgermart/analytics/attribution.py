"""Miner attribution: predict a block's miner from its features.

Miners differ in block fullness and in the fee per byte they accept. The model is a Gaussian classifier
on those two features, with variances pooled per coin and each miner's block share as the prior.
Features are binned on a fixed grid and the most likely miner is computed once per grid cell, so inference
is a lookup by cell and avoids comparing every block with every miner.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asinh,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    log1p,
    nullif,
    percentile_approx,
    rint,
    sequence,
    sign,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from ledgermart.analytics.mining import UNKNOWN, normalize_miner_name
from ledgermart.functions.aggregates import safe_divide
from ledgermart.functions.coins import CHAIN_COINS
from ledgermart.functions.dates import day_of
from ledgermart.operators.joins import lookup
from ledgermart.schemas import BLOCK_KEY
from ledgermart.sources.scratch import materialize

FEATURES = ("fullness", "fee_level")

# Number of bins per interquartile range near the median. Bins widen toward the tails, and the
# outermost bin on each side is unbounded.
_BINS_PER_IQR = 7
_MAX_BIN_INDEX = 21
# Pseudo-count, in blocks, for shrinking a miner's feature means toward the coin's median.
_SHRINKAGE_BLOCKS = 1


def predict_block_miners(
    blocks: DataFrame, first_test_day: date, coin_symbols: Sequence[str] = CHAIN_COINS
) -> DataFrame:
    """Predict the miner of every current block, training only on labelled blocks before ``first_test_day``.

    ``block_set`` identifies each block's split: ``train``, ``test`` (held out) or ``unlabelled``.
    """
    features = materialize(
        _extract_features(
            blocks.where(col("coin_symbol").isin(*coin_symbols)), first_test_day
        )
    )
    is_training = col("block_set") == "train"
    binned_features = _bin_features(
        features, materialize(_compute_quartiles(features.where(is_training)))
    )
    cell_predictions = materialize(
        _predict_miner_per_cell(binned_features.where(is_training))
    )
    predictions = lookup(binned_features, cell_predictions, ["coin_symbol", *FEATURES])
    return predictions.select(*BLOCK_KEY, "block_set", "known_miner", "predicted_miner")


def _extract_features(blocks: DataFrame, first_test_day: date) -> DataFrame:
    known_miner = nullif(normalize_miner_name(), lit(UNKNOWN))
    is_before_cutoff = day_of("block_time") < first_test_day
    block_set = (
        when(known_miner.isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    return blocks.where("block_time IS NOT NULL").select(
        *BLOCK_KEY,
        block_set.alias("block_set"),
        known_miner.alias("known_miner"),
        log1p("transaction_count").alias("fullness"),
        ln(safe_divide(col("fee_usd"), col("size_bytes"))).alias("fee_level"),
    )


def _compute_quartiles(train_df: DataFrame) -> DataFrame:
    return train_df.groupBy("coin_symbol").agg(
        *(
            percentile_approx(feature, [0.25, 0.5, 0.75]).alias(f"{feature}_quartiles")
            for feature in FEATURES
        )
    )


def _bin_features(features: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Convert feature values to bin indices. Outliers are clipped to the outermost bins; nulls stay null."""

    def to_bin_index(feature: str) -> Column:
        q1, median, q3 = (col(f"{feature}_quartiles")[index] for index in range(3))
        scale = when(q3 > q1, q3 - q1).otherwise(1.0)
        bin_index = rint(asinh((col(feature) - median) / scale) * _BINS_PER_IQR)
        return (sign(bin_index) * least(F.abs(bin_index), lit(_MAX_BIN_INDEX))).cast(
            "int"
        )

    return lookup(features, quartiles, ["coin_symbol"]).withColumns(
        {feature: to_bin_index(feature) for feature in FEATURES}
    )


def _predict_miner_per_cell(train_df: DataFrame) -> DataFrame:
    """Return the most likely miner for every coin and combination of bins, including null bins."""
    miner_stats = train_df.groupBy("coin_symbol", "known_miner").agg(
        count("*").alias("blocks"),
        *(
            (zeroifnull(F.sum(name)) / (count(name) + _SHRINKAGE_BLOCKS)).alias(
                f"{name}_mean"
            )
            for name in FEATURES
        ),
        *(
            zeroifnull(var_pop(name) * count(name)).alias(f"{name}_scatter")
            for name in FEATURES
        ),
    )
    # Add a pseudo-observation with a one-bin deviation to keep the variance positive.
    variances = miner_stats.groupBy("coin_symbol").agg(
        *(
            ((F.sum(f"{name}_scatter") + 1) / (F.sum(col("blocks") - 1) + 1)).alias(
                f"{name}_variance"
            )
            for name in FEATURES
        )
    )
    bin_indices = array_append(
        sequence(lit(-_MAX_BIN_INDEX), lit(_MAX_BIN_INDEX)), lit(None)
    )
    cells = lookup(miner_stats, variances, ["coin_symbol"])
    neg_log_posterior = -ln("blocks")
    for feature in FEATURES:
        cells = cells.withColumn(feature, explode(bin_indices))
        neg_log_posterior += zeroifnull(
            (col(feature) - col(f"{feature}_mean")) ** 2
            / (2 * col(f"{feature}_variance"))
        )
    best_miner = F.min(struct(neg_log_posterior, "known_miner"))["known_miner"]
    return cells.groupBy("coin_symbol", *FEATURES).agg(
        best_miner.alias("predicted_miner")
    )
