"""Transaction volume and value.

Coin and day are low-cardinality, skewed keys, so every report here uses partial aggregation
before the shuffle, and window functions run only over the resulting daily totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping_id,
    unix_date,
    when,
    year,
)

from ledgermart.functions.aggregates import (
    safe_divide,
    usd_or_zero,
    usd_sum,
    usd_sum_or_zero,
)
from ledgermart.functions.dates import day_of, month_of
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.operators.rows import union_with_label
from ledgermart.sources.scratch import materialize

COIN_DAY_KEY = ["coin_symbol", "tx_date"]


def compute_daily_volume(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and total USD value per day and coin."""
    return transactions.groupBy(day_of("tx_time").alias("tx_date"), "coin_symbol").agg(
        count("*").alias("tx_count"),
        usd_sum("output_total_usd").alias("total_value_usd"),
    )


def build_value_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of transaction count and USD value over coin, month and coinbase flag.

    ``all_mask`` is the grouping ID: it adds 4, 2 and 1 for rolled-up dimensions, distinguishing them from nulls
    in the data. The input is pre-aggregated to the finest grain to avoid expanding each transaction eight times.
    """
    base_totals = transactions.groupBy(
        "coin_symbol", month_of("tx_time").alias("month_start"), "is_coinbase"
    ).agg(count("*").alias("rows"), usd_sum("output_total_usd").alias("value"))
    dimensions = ["coin_symbol", "month_start", "is_coinbase"]
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("all_mask"),
        F.sum("rows").alias("tx_count"),
        usd_sum("value").alias("total_value_usd"),
    )
    return cube.select("all_mask", *dimensions, "tx_count", "total_value_usd")


def compute_period_comparisons(transactions: DataFrame) -> DataFrame:
    """Compute each coin's daily value, its trailing 7-day, MTD and YTD totals, and its value 7 days earlier."""
    daily_totals = (
        transactions.where("coin_symbol IS NOT NULL AND tx_time IS NOT NULL")
        .groupBy("coin_symbol", day_of("tx_time").alias("tx_date"))
        .agg(usd_sum_or_zero("output_total_usd").alias("value_usd"))
    )
    date_window = Window.partitionBy("coin_symbol").orderBy(unix_date("tx_date"))
    windows = {
        "trailing_7d_usd": date_window.rangeBetween(-6, 0),
        "month_to_date_usd": Window.partitionBy(
            "coin_symbol", month_of("tx_date")
        ).orderBy("tx_date"),
        "year_to_date_usd": Window.partitionBy("coin_symbol", year("tx_date")).orderBy(
            "tx_date"
        ),
        "week_before_usd": date_window.rangeBetween(-7, -7),
    }
    return daily_totals.withColumns(
        {
            name: usd_or_zero(F.sum("value_usd").over(window))
            for name, window in windows.items()
        }
    )


def find_largest_transactions(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` current transactions by value per coin and day, with their share of the daily total."""
    valid = transactions.where("tx_time IS NOT NULL AND output_total_usd > 0")
    candidates = materialize(
        valid.select(
            "coin_symbol",
            day_of("tx_time").alias("tx_date"),
            "tx_hash",
            "block_id",
            "output_total_usd",
        )
    )
    daily_totals = candidates.groupBy(*COIN_DAY_KEY).agg(
        F.sum("output_total_usd").alias("day_total")
    )
    largest = top_n_per_group(
        candidates,
        COIN_DAY_KEY,
        [desc("output_total_usd"), "tx_hash"],
        top_n,
        "value_rank",
    )
    return largest.join(daily_totals, COIN_DAY_KEY).select(
        *COIN_DAY_KEY,
        "value_rank",
        "tx_hash",
        "block_id",
        "output_total_usd",
        safe_divide(col("output_total_usd"), col("day_total")).alias("day_share"),
    )


def join_activity_with_quotes(
    transactions: DataFrame, blocks: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Left-join each coin's daily on-chain activity to its quote and add the ratio of market cap to transaction value."""
    events = union_with_label(
        "kind",
        {
            "tx": transactions.select(
                "coin_symbol",
                col("tx_time").alias("time"),
                "output_total_usd",
                "fee_usd",
            ),
            "block": blocks.select("coin_symbol", col("block_time").alias("time")),
        },
    )
    activity = (
        events.where("time IS NOT NULL")
        .groupBy("coin_symbol", day_of("time").alias("activity_date"))
        .agg(
            count_if(col("kind") == "tx").alias("tx_count"),
            count_if(col("kind") == "block").alias("block_count"),
            usd_sum_or_zero("output_total_usd").alias("value_usd"),
            usd_sum_or_zero("fee_usd").alias("fee_usd"),
        )
    )
    value = col("value_usd")
    return activity.join(
        quotes.withColumnRenamed("price_date", "activity_date"),
        ["coin_symbol", "activity_date"],
        "left",
    ).withColumn(
        "cap_to_value", when(value > 0, safe_divide(col("market_cap_usd"), value))
    )
