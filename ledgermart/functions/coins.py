"""Coin names and their ticker symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    substring_index,
    try_element_at,
    upper,
)

# Ticker symbols of the ingested chains, keyed by the providers' chain names.
CHAIN_SYMBOLS = {"bitcoin": "BTC", "ethereum": "ETH", "dogecoin": "DOGE"}
CHAIN_NAMES = tuple(CHAIN_SYMBOLS)
CHAIN_COINS = tuple(CHAIN_SYMBOLS.values())


def known_chain_symbol(chain_name: Column) -> Column:
    """Map a case-insensitive chain name to its symbol, or null if the chain is unknown."""
    symbol_map = create_map(
        *(lit(text) for pair in CHAIN_SYMBOLS.items() for text in pair)
    )
    return try_element_at(symbol_map, lower(chain_name))


def chain_symbol(chain_name: Column) -> Column:
    """Map a case-insensitive chain name to its symbol, falling back to the upper-cased name."""
    return coalesce(known_chain_symbol(chain_name), upper(chain_name))


def dump_symbol(file_name: Column) -> Column:
    """Derive the symbol from a dump file name, which starts with the coin name and an underscore."""
    return chain_symbol(substring_index(file_name, "_", 1))
