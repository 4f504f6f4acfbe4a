"""Built-in data quality test suites. To add a test, add a ``DataTest`` entry to a suite."""

from ledgermart.functions.coins import CHAIN_COINS
from ledgermart.quality.data_tests import DataTest
from ledgermart.schemas import BLOCK_KEY

SOURCE_TESTS = (
    DataTest("raw_blocks", "unique", "block_id"),
    DataTest("raw_blocks", "not_null", "block_id"),
    DataTest("raw_transactions", "unique", "tx_hash"),
    DataTest("raw_transactions", "not_null", "tx_hash"),
    DataTest("raw_quotes", "not_null", "coin_id"),
    DataTest("raw_quotes", "not_null", "price_date"),
)

_TRANSACTION_FACT = "fct_transactions_star"
_MARKET_FACT = "fct_daily_market_summary"
_COIN_DIMENSION = "dim_cryptocurrency"
_KEYS = ("keys",)
_LINKS = ("links",)
_AMOUNTS = ("amounts",)

STAR_TESTS = (
    DataTest(_TRANSACTION_FACT, "unique", "transaction_pk", tags=_KEYS),
    DataTest(_TRANSACTION_FACT, "not_null", "transaction_pk", tags=_KEYS),
    DataTest(_TRANSACTION_FACT, "not_null", "tx_hash", tags=_KEYS),
    DataTest(_TRANSACTION_FACT, "not_null", "transaction_date_key", tags=_LINKS),
    DataTest(_TRANSACTION_FACT, "not_null", "crypto_key", tags=_LINKS),
    DataTest(_TRANSACTION_FACT, "not_null", "block_pk", warn_only=True, tags=_LINKS),
    DataTest(
        _TRANSACTION_FACT,
        "relationships",
        "transaction_date_key",
        parent="dim_date",
        parent_column="date_key",
        tags=_LINKS,
    ),
    DataTest(
        _TRANSACTION_FACT,
        "relationships",
        "crypto_key",
        parent=_COIN_DIMENSION,
        parent_column="crypto_key",
        tags=_LINKS,
    ),
    DataTest(_TRANSACTION_FACT, "not_negative", "fee_usd", tags=_AMOUNTS),
    DataTest("dim_block", "unique", "block_hash", tags=_KEYS),
    DataTest("dim_block", "not_null", "block_hash", tags=_KEYS),
    DataTest(
        "dim_block",
        "relationships",
        "coin_symbol",
        parent=_COIN_DIMENSION,
        parent_column="symbol",
        tags=_LINKS,
    ),
    DataTest(_MARKET_FACT, "unique", "daily_market_summary_pk", tags=_KEYS),
    DataTest(_MARKET_FACT, "not_null", "price_usd", warn_only=True, tags=_AMOUNTS),
    DataTest(_MARKET_FACT, "not_negative", "price_usd", tags=_AMOUNTS),
)

WAREHOUSE_TESTS = (
    *SOURCE_TESTS,
    *STAR_TESTS,
    DataTest("dim_date", "unique", "date_key", tags=_KEYS),
    DataTest(_COIN_DIMENSION, "unique", "crypto_key", tags=_KEYS),
    DataTest("dim_block", "unique", "block_pk", tags=_KEYS),
    DataTest(
        _TRANSACTION_FACT,
        "relationships",
        "block_pk",
        parent="dim_block",
        parent_column="block_pk",
        tags=_LINKS,
    ),
)

NO_NEGATIVE_VALUE_TEST = DataTest(
    "current_transactions",
    "singular",
    name="no_negative_value",
    sql="""
        SELECT transaction_pk, tx_hash, coin_symbol, output_total_usd
        FROM current_transactions
        WHERE output_total_usd < 0
    """,
)

NOT_NULL_TESTS = (
    DataTest("raw_blocks", "not_null", "block_id"),
    DataTest("raw_blocks", "not_null", "coin_symbol"),
    DataTest("raw_blocks", "not_null", "block_hash"),
    DataTest("raw_transactions", "not_null", "tx_hash"),
    DataTest("raw_transactions", "not_null", "coin_symbol"),
    DataTest("raw_quotes", "not_null", "coin_id"),
    DataTest("raw_quotes", "not_null", "price_date"),
)

EXPRESSION_TESTS = (
    DataTest(
        "raw_transactions", "expression", name="fee_not_negative", sql="fee_usd >= 0"
    ),
    DataTest(
        "raw_transactions", "expression", name="size_positive", sql="size_bytes > 0"
    ),
    DataTest(
        "raw_quotes", "expression", name="price_not_negative", sql="price_usd >= 0"
    ),
)

ACCEPTED_SYMBOL_TESTS = (
    DataTest("raw_blocks", "accepted_values", "coin_symbol", values=CHAIN_COINS),
    DataTest("raw_transactions", "accepted_values", "coin_symbol", values=CHAIN_COINS),
)

_PLACEHOLDER_COINS = ("TEST", "test", "")
_PLACEHOLDER_HASHES = ("", "0" * 64)

NO_PLACEHOLDER_TESTS = (
    DataTest(
        "raw_blocks", "not_accepted_values", "coin_symbol", values=_PLACEHOLDER_COINS
    ),
    DataTest(
        "raw_blocks", "not_accepted_values", "block_hash", values=_PLACEHOLDER_HASHES
    ),
    DataTest(
        "raw_transactions",
        "not_accepted_values",
        "coin_symbol",
        values=_PLACEHOLDER_COINS,
    ),
    DataTest(
        "raw_transactions", "not_accepted_values", "tx_hash", values=_PLACEHOLDER_HASHES
    ),
    DataTest("raw_quotes", "not_accepted_values", "coin_id", values=_PLACEHOLDER_COINS),
)

SOURCE_RELATIONSHIP_TESTS = tuple(
    DataTest(
        model,
        "relationships",
        column,
        name=name,
        parent=parent,
        parent_column=parent_column,
    )
    for name, model, column, parent, parent_column in (
        ("transaction_block", "raw_transactions", BLOCK_KEY, "raw_blocks", BLOCK_KEY),
        ("transaction_coin", "raw_transactions", "coin_symbol", "coins", "coin_symbol"),
        ("block_coin", "raw_blocks", "coin_symbol", "coins", "coin_symbol"),
        ("quote_coin", "raw_quotes", "lower(coin_id)", "coins", "lower(coin_name)"),
    )
)
