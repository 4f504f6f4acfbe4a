"""Schemas and keys of every table that the library reads."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

BLOCK_FEED = "blocks"
TRANSACTION_FEED = "transactions"
MARKET_FEED = "market"
FEEDS = (BLOCK_FEED, TRANSACTION_FEED, MARKET_FEED)

# Landing zone inputs: provider responses and dump files.

CHAIN_RESPONSES = {
    "response_seq": "bigint",
    "feed": "string",
    "coin": "string",
    "request_date": "string",
    "status": "int",
    "loaded_at": "timestamp_ntz",
    "body": "string",
}
MARKET_RESPONSES = {
    name: dtype for name, dtype in CHAIN_RESPONSES.items() if name != "feed"
}
CHAIN_REQUESTS = {"response_seq": "bigint", "page_no": "bigint"}
DUMP_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

# The loader's target tables and their keys.

COINS = {"coin_symbol": "string", "coin_name": "string", "project_website": "string"}

BLOCK_KEY = ["coin_symbol", "block_id"]
STORED_BLOCKS = {
    "block_id": "bigint",
    "coin_symbol": "string",
    "hash": "string",
    "time_utc": "timestamp_ntz",
    "guessed_miner": "string",
    "transaction_count": "int",
    "output_btc": "decimal(20,8)",
    "output_usd": "decimal(20,2)",
    "fee_btc": "decimal(20,8)",
    "fee_usd": "decimal(20,2)",
    "size_kb": "decimal(10,3)",
    "size_bytes": "bigint",
    "difficulty": "decimal(30,8)",
}

STORED_TRANSACTION_KEY = ["coin_symbol", "transaction_hash"]
TRANSACTION_VALUES = {
    "coin_symbol": "string",
    "transaction_hash": "string",
    "block_height": "bigint",
    "input_count": "int",
    "output_count": "int",
    "time_utc": "timestamp_ntz",
    "output_btc": "decimal(20,8)",
    "output_usd": "decimal(20,2)",
    "transaction_fee_usd": "decimal(20,2)",
    "is_coinbase": "boolean",
    "size_bytes": "int",
}
STORED_TRANSACTIONS = {"id": "bigint", **TRANSACTION_VALUES}

QUOTE_KEY = ["coin_symbol", "price_date"]
QUOTE_MEASURES = {
    "price_usd": "decimal(38,18)",
    "volume_usd": "decimal(38,18)",
    "market_cap_usd": "decimal(38,18)",
}
STORED_QUOTES = {"coin_symbol": "string", "price_date": "date", **QUOTE_MEASURES}

# The response that inserted a row and the one that last upserted it; null for rows from other sources.
LINEAGE_COLUMNS = {"first_response_seq": "bigint", "response_seq": "bigint"}

# Source tables for the models: one row per ingested record version, with no constraints enforced.

RAW_BLOCKS = {
    "ingest_seq": "bigint",
    "block_id": "bigint",
    "coin_symbol": "string",
    "block_hash": "string",
    "block_time": "timestamp_ntz",
    "transaction_count": "int",
    "size_bytes": "bigint",
    "difficulty": "decimal(30,8)",
    "guessed_miner": "string",
    "fee_usd": "decimal(20,2)",
    "loaded_at": "timestamp_ntz",
}

TRANSACTION_KEY = ["coin_symbol", "tx_hash"]
RAW_TRANSACTIONS = {
    "ingest_seq": "bigint",
    "tx_hash": "string",
    "coin_symbol": "string",
    "block_id": "bigint",
    "tx_time": "timestamp_ntz",
    "fee_usd": "decimal(20,2)",
    "output_total_usd": "decimal(20,2)",
    "input_count": "int",
    "output_count": "int",
    "size_bytes": "int",
    "is_coinbase": "boolean",
    "loaded_at": "timestamp_ntz",
}

RAW_QUOTES = {
    "ingest_seq": "bigint",
    "coin_id": "string",
    "price_date": "date",
    **QUOTE_MEASURES,
    "loaded_at": "timestamp_ntz",
}

RAW_LEGS = {
    "tx_hash": "string",
    "coin_symbol": "string",
    "is_input": "boolean",
    "leg_index": "int",
    "address": "string",
    "amount": "decimal(28,0)",
    "tx_time": "timestamp_ntz",
}

DATASET_TABLES = {
    "chain_responses": CHAIN_RESPONSES,
    "chain_requests": CHAIN_REQUESTS,
    "market_responses": MARKET_RESPONSES,
    "dump_lines": DUMP_LINES,
    "coins": COINS,
    "stored_blocks": STORED_BLOCKS,
    "stored_transactions": STORED_TRANSACTIONS,
    "stored_quotes": STORED_QUOTES,
    "raw_blocks": RAW_BLOCKS,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_quotes": RAW_QUOTES,
    "raw_legs": RAW_LEGS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
