"""Normalize provider records to the schemas of the keyed tables.

Numeric parsing is lenient: a required number that is missing, null or malformed defaults to 0. Range checks
are strict: a value that overflows its column type becomes null, which validation then rejects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    nullif,
    transform,
    when,
)

from ledgermart import schemas
from ledgermart.functions import json_values, numbers
from ledgermart.functions.coins import chain_symbol, dump_symbol
from ledgermart.functions.dates import parse_timestamp
from ledgermart.operators.joins import lookup
from ledgermart.rules import DEFAULT_RULES, LoadRules
from ledgermart.sources.dumps import DUMP_ORDER
from ledgermart.sources.responses import (
    ARRIVAL_ORDER,
    LOGGED_FIELDS,
    as_market_feed,
    parse_chain_records,
    deduplicate_records,
    parse_response_bodies,
    parse_request_date,
)

UNKNOWN_MINER = "Unknown"


@dataclass(frozen=True)
class NumberField:
    """Mapping from a field in a provider record to a numeric column."""

    field: str
    convert: Callable[[Column, str], Column]
    whole: bool = False
    required: bool = True

    @property
    def text(self) -> Column:
        """The field's nullable numeric string column, added by ``with_number_texts``."""
        return col(f"{self.field}_text")

    def value(self, column_type: str) -> Column:
        """Convert the numeric string to ``column_type``, treating null as 0 if the field is required."""
        return self.convert(
            coalesce(self.text, lit("0")) if self.required else self.text, column_type
        )


def _to_coins(base_units: Column, decimal_type: str) -> Column:
    return numbers.to_coins(base_units, col("coin_decimals"), decimal_type)


# Numeric columns of the keyed tables, mapped to their source fields.
BLOCK_NUMBER_FIELDS = {
    "block_id": NumberField("id", numbers.to_integer, whole=True),
    "transaction_count": NumberField(
        "transaction_count", numbers.to_integer, whole=True
    ),
    "output_btc": NumberField("output_total", _to_coins),
    "output_usd": NumberField("output_total_usd", numbers.to_decimal),
    "fee_btc": NumberField("fee_total", _to_coins),
    "fee_usd": NumberField("fee_total_usd", numbers.to_decimal),
    "size_kb": NumberField("size", numbers.to_kib),
    "size_bytes": NumberField("size", numbers.to_integer, required=False),
    "difficulty": NumberField("difficulty", numbers.to_decimal, required=False),
}
TRANSACTION_NUMBER_FIELDS = {
    "block_height": NumberField("block_id", numbers.to_integer, whole=True),
    "input_count": NumberField("input_count", numbers.to_integer, whole=True),
    "output_count": NumberField("output_count", numbers.to_integer, whole=True),
    "output_btc": NumberField("output_total", _to_coins),
    "output_usd": NumberField("output_total_usd", numbers.to_decimal),
    "transaction_fee_usd": NumberField("fee_usd", numbers.to_decimal),
    "size_bytes": NumberField("size", numbers.to_integer, required=False),
}
QUOTE_PATHS = {
    "price_usd": "market_data.current_price.usd",
    "volume_usd": "market_data.total_volume.usd",
    "market_cap_usd": "market_data.market_cap.usd",
}


def extract_block_records(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Extract block feed records with their coin, leaving fields as JSON literals."""
    fields = sorted(
        {
            "hash",
            "time",
            "guessed_miner",
            *(spec.field for spec in BLOCK_NUMBER_FIELDS.values()),
        }
    )
    records = parse_chain_records(
        responses.where(col("feed") == schemas.BLOCK_FEED), fields
    )
    return _with_coin(records, chain_symbol(col("coin")), rules)


def extract_transaction_records(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Extract transaction feed records with their coin, leaving fields as JSON literals."""
    fields = sorted(
        {
            "hash",
            "time",
            "is_coinbase",
            *(spec.field for spec in TRANSACTION_NUMBER_FIELDS.values()),
        }
    )
    records = parse_chain_records(
        responses.where(col("feed") == schemas.TRANSACTION_FEED), fields
    )
    return _with_coin(records, chain_symbol(col("coin")), rules)


def extract_confirmed_records(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Extract transaction records that reference a block, plus failure rows. Unconfirmed records are not loaded."""
    has_block_id = json_values.has_value(col("block_id"))
    return extract_transaction_records(responses, rules).where(
        has_block_id | isnotnull("failure")
    )


def with_number_texts(
    df: DataFrame,
    fields: Mapping[str, NumberField],
    parse_integer: Callable[[Column], Column] = json_values.lenient_whole_text,
    parse_real: Callable[[Column], Column] = json_values.lenient_real_text,
) -> DataFrame:
    """Add the ``text`` column for each numeric field.

    Each parser is mapped over an array of fields. Repeating the expression per field would make Spark
    generate a method too large for the JVM to JIT-compile, halving throughput.
    """
    int_fields = sorted({spec.field for spec in fields.values() if spec.whole})
    real_fields = sorted({spec.field for spec in fields.values() if not spec.whole})
    texts = concat(
        transform(array(*int_fields), parse_integer),
        transform(array(*real_fields), parse_real),
    )
    text_exprs = (
        f"texts[{index}] AS {field}_text"
        for index, field in enumerate(int_fields + real_fields)
    )
    return df.withColumn("texts", texts).selectExpr("*", *text_exprs)


def normalize_blocks(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one typed row per raw block record, including the arrival order columns."""
    return deduplicate_records(parse_block_rows(responses, rules))


def normalize_transactions(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one typed row per confirmed transaction record, including the arrival order columns."""
    return deduplicate_records(parse_transaction_rows(responses, rules))


def parse_block_rows(responses: DataFrame, rules: LoadRules) -> DataFrame:
    """Parse typed block rows without a shuffle, keeping duplicates and a ``failure`` row per unreadable response."""
    miner = col("guessed_miner")
    columns = _typed_columns(
        schemas.STORED_BLOCKS,
        BLOCK_NUMBER_FIELDS,
        hash=json_values.string_value(col("hash")),
        time_utc=parse_timestamp(json_values.string_value(col("time"))),
        guessed_miner=when(miner.isNull(), UNKNOWN_MINER).otherwise(
            json_values.string_value(miner)
        ),
    )
    return with_number_texts(
        extract_block_records(responses, rules), BLOCK_NUMBER_FIELDS
    ).select(*ARRIVAL_ORDER, "failure", *columns)


def parse_transaction_rows(responses: DataFrame, rules: LoadRules) -> DataFrame:
    """Parse typed rows for confirmed transactions, keeping duplicates and failures like ``parse_block_rows``."""
    coinbase_flag = col("is_coinbase")
    columns = _typed_columns(
        schemas.TRANSACTION_VALUES,
        TRANSACTION_NUMBER_FIELDS,
        transaction_hash=json_values.string_value(col("hash")),
        time_utc=parse_timestamp(json_values.string_value(col("time"))),
        is_coinbase=when(coinbase_flag.isNull(), False).otherwise(
            json_values.boolean_value(coinbase_flag)
        ),
    )
    records = with_number_texts(
        extract_confirmed_records(responses, rules), TRANSACTION_NUMBER_FIELDS
    )
    return records.select(*ARRIVAL_ORDER, "failure", *columns)


def normalize_dump_rows(
    dump_rows: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the ``normalize_transactions`` conversions to dump rows, treating empty fields as missing."""
    coinbase_flag = nullif("is_coinbase", lit(""))
    columns = _typed_columns(
        schemas.TRANSACTION_VALUES,
        TRANSACTION_NUMBER_FIELDS,
        transaction_hash=nullif("hash", lit("")),
        time_utc=parse_timestamp(col("time")),
        is_coinbase=when(coinbase_flag.isNull(), False).otherwise(
            numbers.parse_flag(coinbase_flag)
        ),
    )
    confirmed = _with_coin(
        dump_rows.where(col("block_id") != ""), dump_symbol(col("file_name")), rules
    )
    rows = with_number_texts(
        confirmed, TRANSACTION_NUMBER_FIELDS, numbers.whole_text, numbers.real_text
    )
    return rows.select(*DUMP_ORDER, *columns)


def normalize_market(responses: DataFrame, coins: DataFrame) -> DataFrame:
    """Parse the USD quote from each market response. ``outcome`` is ``ok`` or the reason there is no quote.

    The coin and date always come from the request, not the response body.
    """
    document = col("document")
    measures = {
        name: numbers.to_decimal(
            json_values.number_text(
                json_values.literal_at(document, QUOTE_PATHS[name])
            ),
            dtype,
        )
        for name, dtype in schemas.QUOTE_MEASURES.items()
    }
    parsed = parse_response_bodies(as_market_feed(responses), ["usd"]).select(
        *LOGGED_FIELDS,
        lower("coin").alias("coin_id"),
        parse_request_date().alias("price_date"),
        "failure",
        json_values.has_object_at(document, "market_data").alias("has_market_data"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    symbols = coins.groupBy(lower("coin_name").alias("coin_id")).agg(
        F.min("coin_symbol").alias("coin_symbol")
    )
    outcome = (
        when(col("coin_symbol").isNull() | col("price_date").isNull(), "bad_request")
        .when(col("failure").isNotNull(), col("failure"))
        .when(~col("has_market_data"), "no_market_data")
        .when(expr(" OR ".join(f"{name} IS NULL" for name in measures)), "incomplete")
        .otherwise("ok")
    )
    return (
        lookup(parsed, symbols, ["coin_id"])
        .withColumn("outcome", outcome)
        .select(
            *LOGGED_FIELDS,
            *schemas.QUOTE_KEY,
            "outcome",
            *(when(col("outcome") == "ok", col(name)).alias(name) for name in measures),
        )
    )


def _with_coin(df: DataFrame, symbol: Column, rules: LoadRules) -> DataFrame:
    return df.withColumn("coin_symbol", symbol).withColumn(
        "coin_decimals", rules.decimals_of(col("coin_symbol"))
    )


def _typed_columns(
    schema: schemas.Columns, fields: Mapping[str, NumberField], **extra_columns: Column
) -> list[Column]:
    columns = {
        name: spec.value(schema[name]) for name, spec in fields.items()
    } | extra_columns
    return [
        columns[name].alias(name) if name in columns else col(name) for name in schema
    ]
