"""The transaction, market and block fact tables.

Only the date dimension is always broadcast. Coins and blocks grow with the data, so Spark broadcasts them
when they fit under the broadcast threshold, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, lower, when

from ledgermart.functions.aggregates import unrounded_mean, usd_sum
from ledgermart.functions.dates import day_of
from ledgermart.functions.keys import surrogate_key
from ledgermart.models.dimensions import join_date_dimension
from ledgermart.operators.joins import lookup
from ledgermart.schemas import BLOCK_KEY, QUOTE_MEASURES


def build_transaction_fact(
    staged_transactions: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build the denormalized fact from all staged rows. Date parts are null for dates outside ``dim_date``."""
    return join_date_dimension(
        staged_transactions, dim_date, col("tx_date"), "left"
    ).select(
        "tx_hash",
        "coin_symbol",
        "block_id",
        "tx_timestamp_utc",
        "tx_date",
        col("year").alias("tx_year"),
        col("month").alias("tx_month"),
        col("day_of_month").alias("tx_day_of_month"),
        "fee_usd",
        "output_total_usd",
        "input_count",
        "output_count",
        "tx_size_bytes",
        "is_coinbase",
    )


def with_transaction_pk(transactions: DataFrame) -> DataFrame:
    """Add each transaction's surrogate key."""
    return transactions.withColumn(
        "transaction_pk", surrogate_key("tx_hash", "coin_symbol")
    )


def find_unmatched_keys(
    transactions: DataFrame, dim_coins: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the orphaned (coin, block) keys in ``transactions``, flagged with ``no_coin`` and ``no_block``."""
    block_keys = transactions.select(*BLOCK_KEY).distinct()
    joined = block_keys.join(
        blocks.select(*BLOCK_KEY, lit(True).alias("found")), BLOCK_KEY, "left"
    )
    return (
        lookup(joined, _select_coin_keys(dim_coins), ["coin_symbol"])
        .select(
            *BLOCK_KEY,
            isnull("crypto_key").alias("no_coin"),
            isnull("found").alias("no_block"),
        )
        .where("no_coin OR no_block")
    )


def build_transaction_star_fact(
    transactions: DataFrame, dim_date: DataFrame, unmatched_keys: DataFrame
) -> DataFrame:
    """Build one row per current transaction, with foreign keys to the three dimensions (null if unmatched).

    Keys are hashes of the row's own columns, so the output of ``find_unmatched_keys`` replaces the coin and
    block joins. It is normally small enough to broadcast, which avoids shuffling the fact by block.
    """
    joined = join_date_dimension(
        lookup(transactions, unmatched_keys, BLOCK_KEY),
        dim_date,
        day_of("tx_time"),
        "left",
    )
    return with_transaction_pk(joined).select(
        "transaction_pk",
        col("date_key").alias("transaction_date_key"),
        when(expr("no_coin IS NOT TRUE"), surrogate_key("coin_symbol")).alias(
            "crypto_key"
        ),
        when(
            expr("no_block IS NOT TRUE"), surrogate_key("block_id", "coin_symbol")
        ).alias("block_pk"),
        "tx_hash",
        "fee_usd",
        "output_total_usd",
        "input_count",
        "output_count",
        col("size_bytes").alias("tx_size_bytes"),
        col("is_coinbase").cast("int").alias("is_coinbase_flag"),
    )


def build_daily_market_fact(
    quotes: DataFrame, dim_date: DataFrame, dim_coins: DataFrame
) -> DataFrame:
    """Inner join quotes to the date and coin dimensions, ignoring coin id case. Duplicates are kept."""
    with_dates = join_date_dimension(quotes, dim_date, col("price_date"), "inner")
    return with_dates.join(dim_coins, lower("coin_id") == col("market_coin_id")).select(
        surrogate_key("price_date", "crypto_key").alias("daily_market_summary_pk"),
        col("date_key").alias("price_date_key"),
        "crypto_key",
        "price_date",
        col("symbol").alias("crypto_symbol"),
        *QUOTE_MEASURES,
    )


def build_daily_block_fact(
    blocks: DataFrame, dim_date: DataFrame, dim_coins: DataFrame
) -> DataFrame:
    """Aggregate block and transaction counts, mean difficulty and fees per coin and date in the dimensions."""
    daily = blocks.groupBy("coin_symbol", day_of("block_time").alias("block_date")).agg(
        count("*").alias("total_blocks_mined_on_day"),
        F.sum("transaction_count").alias("total_transactions_in_blocks_on_day"),
        unrounded_mean("difficulty").alias("average_difficulty_on_day"),
        usd_sum("fee_usd").alias("total_fees_collected_on_day_usd"),
    )
    measures = [
        name for name in daily.columns if name not in ("coin_symbol", "block_date")
    ]
    joined = join_date_dimension(daily, dim_date, col("block_date"), "inner").join(
        _select_coin_keys(dim_coins), "coin_symbol"
    )
    return joined.select(
        col("date_key").alias("summary_date_key"), "crypto_key", *measures
    )


def _select_coin_keys(dim_coins: DataFrame) -> DataFrame:
    return dim_coins.select(col("symbol").alias("coin_symbol"), "crypto_key")
