"""Block production and miner statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    nullif,
    trim,
)

from ledgermart.functions.aggregates import unrounded_mean, usd_sum_or_zero
from ledgermart.functions.dates import day_of, month_of, seconds_between
from ledgermart.models.dimensions import join_date_dimension
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import with_next_row

UNKNOWN = "unknown"


def normalize_miner_name() -> Column:
    """Trim and lowercase ``guessed_miner``, defaulting to ``unknown`` if it is null or blank."""
    return coalesce(nullif(lower(trim("guessed_miner")), lit("")), lit(UNKNOWN))


def count_daily_blocks(blocks: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count current blocks per calendar day across all chains."""
    counts = blocks.groupBy(day_of("block_time").alias("block_date")).agg(
        count("*").alias("block_count")
    )
    return join_date_dimension(counts, dim_date, col("block_date"), "inner").select(
        "full_date", "block_count"
    )


def compute_daily_block_intervals(blocks: DataFrame) -> DataFrame:
    """Summarize the seconds between current blocks at consecutive heights, by coin and the higher block's date.

    Block timestamps are set by miners, so an interval can be zero or negative.
    """
    block_times = blocks.where("block_time IS NOT NULL").select(
        "coin_symbol", "block_id", "block_time"
    )
    return (
        with_next_row(block_times, ["coin_symbol"], "block_id", "above")
        .where(col("above.block_id") - 1 == col("block_id"))
        .withColumn(
            "seconds", seconds_between(col("block_time"), col("above.block_time"))
        )
        .groupBy("coin_symbol", day_of("above.block_time").alias("block_date"))
        .agg(
            count("*").alias("interval_count"),
            count_if(col("seconds") < 0).alias("backward_count"),
            unrounded_mean("seconds").alias("mean_seconds"),
            F.min("seconds").cast("double").alias("min_seconds"),
            F.max("seconds").cast("double").alias("max_seconds"),
        )
    )


def compute_monthly_miner_shares(blocks: DataFrame) -> DataFrame:
    """Compute each miner's current block count, fees, share and rank per coin and month. Ties share a rank.

    Ranking runs over the distinct block counts, which number fewer than sqrt(2n) for n blocks.
    """
    month_key = ["coin_symbol", "month_start"]
    miner_stats = (
        blocks.where("block_time IS NOT NULL")
        .groupBy(
            "coin_symbol",
            month_of("block_time").alias("month_start"),
            normalize_miner_name().alias("miner"),
        )
        .agg(
            count("*").alias("block_count"), usd_sum_or_zero("fee_usd").alias("fee_usd")
        )
    )
    month_window = Window.partitionBy(*month_key)
    cumulative_miners = F.sum("miners").over(month_window.orderBy(desc("block_count")))
    total_blocks = F.sum(col("block_count") * col("miners")).over(month_window)
    rankings = (
        miner_stats.groupBy(*month_key, "block_count")
        .agg(count("*").alias("miners"))
        .withColumn("block_share", col("block_count") / total_blocks)
        .withColumn("miner_rank", (cumulative_miners - col("miners") + 1).cast("int"))
        .drop("miners")
    )
    return lookup(miner_stats, rankings, [*month_key, "block_count"])
