"""Reports on how the loader's defaults and column types affect raw values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    nanvl,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from ledgermart.functions.dates import parse_timestamp
from ledgermart.functions.json_values import (
    has_value,
    literal_of,
    objects_at,
    string_value,
)
from ledgermart.ingest import normalize
from ledgermart.ingest.normalize import (
    BLOCK_NUMBER_FIELDS,
    TRANSACTION_NUMBER_FIELDS,
    NumberField,
)
from ledgermart.operators.rows import union_with_label
from ledgermart.rules import DEFAULT_RULES, LoadRules
from ledgermart.schemas import (
    BLOCK_FEED,
    STORED_BLOCKS,
    TRANSACTION_FEED,
    TRANSACTION_VALUES,
    Columns,
)
from ledgermart.sources.responses import (
    ARRIVAL_ORDER,
    deduplicate_records,
    parse_response_bodies,
)

# Length-limited string columns, mapped to the provider's source fields.
_TEXT_FIELDS = {
    "hash": "hash",
    "guessed_miner": "guessed_miner",
    "transaction_hash": "hash",
}


def profile_numeric_fields(responses: DataFrame) -> DataFrame:
    """Count missing, null, malformed and valid values per feed and numeric field.

    The loader silently defaults the first three to 0, so this report is where a provider's format
    change shows up. ``value_sum`` is the sum of the valid values.
    """
    profiles = {
        BLOCK_FEED: _profile_fields(
            normalize.extract_block_records(responses), BLOCK_NUMBER_FIELDS
        ),
        TRANSACTION_FEED: _profile_fields(
            normalize.extract_transaction_records(responses), TRANSACTION_NUMBER_FIELDS
        ),
    }
    return union_with_label("feed", profiles)


def find_type_violations(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per raw value that violates its column type: ``too_long``, ``overflow`` or ``bad_time``."""
    blocks = normalize.extract_block_records(responses, rules)
    transactions = normalize.extract_confirmed_records(responses, rules)
    return _find_feed_violations(
        blocks, STORED_BLOCKS, BLOCK_NUMBER_FIELDS, rules
    ).unionByName(
        _find_feed_violations(
            transactions, TRANSACTION_VALUES, TRANSACTION_NUMBER_FIELDS, rules
        )
    )


def find_dropped_elements(responses: DataFrame) -> DataFrame:
    """Return the ``data`` array elements that the loader skips, with the reason: ``not_an_object`` or ``no_block``."""
    data = objects_at(col("document"), "data", ["block_id"])
    is_unconfirmed = (col("feed") == TRANSACTION_FEED) & ~has_value(
        literal_of(col("record"), "block_id")
    )
    reason = when(isnull("record"), "not_an_object").when(is_unconfirmed, "no_block")
    return (
        parse_response_bodies(responses, ["block_id"])
        .select("response_seq", "feed", posexplode(data).alias("record_pos", "record"))
        .select(*ARRIVAL_ORDER, "feed", reason.alias("reason"))
        .where("reason IS NOT NULL")
        .distinct()
    )


def _profile_fields(
    records: DataFrame, numeric_fields: Mapping[str, NumberField]
) -> DataFrame:
    source_fields = {number.field: number for number in numeric_fields.values()}
    field_stats = array(*map(_count_field_states, source_fields.values())).alias(
        "tallies"
    )
    records = deduplicate_records(records.select(*ARRIVAL_ORDER, *source_fields))
    return (
        normalize.with_number_texts(records, numeric_fields)
        .agg(field_stats)
        .select(inline("tallies"))
    )


def _count_field_states(number: NumberField) -> Column:
    literal = col(number.field)
    value = number.text.cast("double")
    truncated = value - nanvl(value % 1, lit(0))
    return struct(
        lit(number.field).alias("field_name"),
        count_if(literal.isNull()).alias("absent_count"),
        count_if(literal == "null").alias("null_count"),
        count_if(has_value(literal) & value.isNull()).alias("junk_count"),
        count(value).alias("valid_count"),
        zeroifnull(F.sum(truncated if number.whole else value)).alias("value_sum"),
    )


def _find_feed_violations(
    records: DataFrame,
    schema: Columns,
    numeric_fields: Mapping[str, NumberField],
    rules: LoadRules,
) -> DataFrame:
    raw_time = col("time")
    checks = {
        "time_utc": when(
            has_value(raw_time) & parse_timestamp(string_value(raw_time)).isNull(),
            "bad_time",
        )
    }
    for name, field in _TEXT_FIELDS.items():
        if name in schema:
            checks[name] = when(
                rules.too_long(name, string_value(col(field))), "too_long"
            )
    for name, number in numeric_fields.items():
        converted = number.convert(coalesce(number.text, lit("0")), schema[name])
        checks[name] = when(converted.isNull(), "overflow")
    results_by_column = map_from_arrays(lit(list(checks)), array(*checks.values()))
    violations = map_filter(
        results_by_column, lambda _, violation: violation.isNotNull()
    )
    parsed = normalize.with_number_texts(records, numeric_fields)
    return deduplicate_records(
        parsed.select(
            *ARRIVAL_ORDER, "feed", explode(violations).alias("column_name", "problem")
        )
    )
