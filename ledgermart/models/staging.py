"""Model sources and the staging layer that renames, casts and cleans them. Nothing here is materialized."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim, upper

from ledgermart.operators.joins import lookup
from ledgermart.operators.versions import get_latest_per_key
from ledgermart.schemas import (
    BLOCK_KEY,
    QUOTE_MEASURES,
    RAW_TRANSACTIONS,
    STORED_QUOTES,
    TRANSACTION_KEY,
)
from ledgermart.sources.dataset import require_columns, table_path

# Source view name -> underlying dataset table.
SOURCES = {
    "src_blocks": "raw_blocks",
    "src_transactions": "raw_transactions",
    "src_quotes": "raw_quotes",
}

# Source view column -> loader table column.
_BLOCK_COLUMN_MAPPING = {
    "block_id": "block_id",
    "coin_symbol": "coin_symbol",
    "block_hash": "hash",
    "block_time": "time_utc",
    "transaction_count": "transaction_count",
    "size_bytes": "size_bytes",
    "difficulty": "difficulty",
    "guessed_miner": "guessed_miner",
    "fee_usd": "fee_usd",
}
_TRANSACTION_COLUMN_MAPPING = {
    "tx_hash": "transaction_hash",
    "coin_symbol": "coin_symbol",
    "block_id": "block_height",
    "tx_time": "time_utc",
    "fee_usd": "transaction_fee_usd",
    "output_total_usd": "output_usd",
    "input_count": "input_count",
    "output_count": "output_count",
    "size_bytes": "size_bytes",
    "is_coinbase": "is_coinbase",
}

_STAGED_BLOCK_COLUMNS = (
    "block_id",
    "coin_symbol",
    "block_hash",
    "block_time AS block_timestamp_utc",
    "transaction_count",
    "size_bytes",
    "difficulty",
    "CAST(block_time AS DATE) AS block_date",
)
_STAGED_TRANSACTION_COLUMNS = (
    "tx_hash",
    "coin_symbol",
    "block_id",
    "tx_time AS tx_timestamp_utc",
    "fee_usd",
    "output_total_usd",
    "input_count",
    "output_count",
    "size_bytes AS tx_size_bytes",
    "is_coinbase",
    "CAST(tx_time AS DATE) AS tx_date",
)
_STAGED_QUOTE_COLUMNS = ("coin_id", "price_date", *QUOTE_MEASURES)

# Staging view name -> (source view, select expressions).
STAGING_VIEWS = {
    "stg_blocks": ("src_blocks", _STAGED_BLOCK_COLUMNS),
    "stg_transactions": ("src_transactions", _STAGED_TRANSACTION_COLUMNS),
    "stg_prices_volumes": ("src_quotes", _STAGED_QUOTE_COLUMNS),
}

INGESTED_COLUMNS = [name for name in RAW_TRANSACTIONS if name != "loaded_at"]


def conform_blocks(stored_blocks: DataFrame) -> DataFrame:
    """Map the loader's block columns to the names that the models expect."""
    return _select_and_rename(stored_blocks, _BLOCK_COLUMN_MAPPING, "the block table")


def conform_transactions(stored_transactions: DataFrame) -> DataFrame:
    """Map the loader's transaction columns to the names that the models expect."""
    return _select_and_rename(
        stored_transactions, _TRANSACTION_COLUMN_MAPPING, "the transaction table"
    )


def conform_quotes(stored_quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the loader's quotes with the provider's coin id, which the models use as the join key."""
    require_columns(stored_quotes, STORED_QUOTES, "the quote table")
    require_columns(coins, ["coin_symbol", "coin_name"], "the coin table")
    coin_ids = coins.select("coin_symbol", lower("coin_name").alias("coin_id"))
    return lookup(stored_quotes, coin_ids, ["coin_symbol"]).select(
        *_STAGED_QUOTE_COLUMNS
    )


def register_stored_sources(
    blocks: DataFrame, transactions: DataFrame, quotes: DataFrame, coins: DataFrame
) -> None:
    """Register the loader's tables as source views. No view is replaced if a required column is missing."""
    conformed = (
        conform_blocks(blocks),
        conform_transactions(transactions),
        conform_quotes(quotes, coins),
    )
    for name, source in zip(SOURCES, conformed):
        source.createOrReplaceTempView(name)


def register_dataset_sources(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(SOURCES)
) -> None:
    """Register a dataset's tables as source views. The file listing is refreshed on every query."""
    for name in names:
        path = table_path(data_dir, SOURCES[name]).replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`"
        )


def register_staging_views(
    spark: SparkSession, names: Sequence[str] = tuple(STAGING_VIEWS)
) -> None:
    """Register staging views that reference the sources by name, so they always reflect the current data."""
    for name in names:
        source, columns = STAGING_VIEWS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {', '.join(columns)} FROM {source}"
        )


def cleanse_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Trim and normalize hashes and symbols, and drop test rows and rows without a valid hash or timestamp."""
    normalized = raw_transactions.withColumns(
        {"tx_hash": lower(trim("tx_hash")), "coin_symbol": upper(trim("coin_symbol"))}
    )
    return normalized.where(
        ~col("coin_symbol").isin("", "TEST")
        & col("tx_time").isNotNull()
        & col("tx_hash").rlike(r"^(?:0x)?[0-9a-f]{64}\z")
    ).select(*INGESTED_COLUMNS)


def get_current_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Return the latest ingested version of each block. Rows with a null in any key column are dropped."""
    return get_latest_per_key(
        drop_null_keys(raw_blocks, BLOCK_KEY), BLOCK_KEY, col("ingest_seq")
    )


def get_current_transactions(
    raw_transactions: DataFrame, keep_null_keys: bool = False
) -> DataFrame:
    """Return the latest ingested version of each transaction.

    Rows with a null in any key column are dropped. Set ``keep_null_keys`` to treat null as a regular key value.
    """
    df = (
        raw_transactions
        if keep_null_keys
        else drop_null_keys(raw_transactions, TRANSACTION_KEY)
    )
    return get_latest_per_key(df, TRANSACTION_KEY, col("ingest_seq"))


def summarize_transaction_versions(raw_transactions: DataFrame) -> DataFrame:
    """Return each current transaction with its version count and whether its block ever changed."""
    return get_latest_per_key(
        drop_null_keys(raw_transactions, TRANSACTION_KEY).distinct(),
        TRANSACTION_KEY,
        col("ingest_seq"),
        version_count=count("*"),
        first_loaded_at=F.min("loaded_at"),
        changed_block=~F.min("block_id").eqNullSafe(F.max("block_id")),
    ).select(*INGESTED_COLUMNS, "version_count", "first_loaded_at", "changed_block")


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in keys))


def _select_and_rename(
    df: DataFrame, column_mapping: dict[str, str], table_name: str
) -> DataFrame:
    require_columns(df, column_mapping.values(), table_name)
    return df.select(
        *(col(stored_name).alias(name) for name, stored_name in column_mapping.items())
    )
