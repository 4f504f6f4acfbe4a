"""Validate responses against the keyed tables' constraints, which Parquet cannot enforce.

Each response is loaded in full or not at all. Its verdict is ``loaded``, ``rejected`` if any row violates a
constraint, or ``empty`` if it has no rows, in which case ``failure`` indicates whether it was unreadable.
Verdicts never depend on later responses, so they are the same regardless of batch boundaries or
retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ledgermart.ingest.normalize import parse_block_rows, parse_transaction_rows
from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import union_all
from ledgermart.operators.versions import get_earliest_per_key
from ledgermart.rules import DEFAULT_RULES, TEXT_LIMITS, LoadRules
from ledgermart.schemas import (
    BLOCK_FEED,
    BLOCK_KEY,
    STORED_BLOCKS,
    TRANSACTION_VALUES,
    Columns,
)
from ledgermart.sources.responses import ARRIVAL_ORDER, LOGGED_FIELDS, TOO_LARGE
from ledgermart.sources.scratch import materialize

# Stored columns exempt from the not-null check.
NULLABLE_COLUMNS = ("guessed_miner", "size_bytes", "difficulty")


def build_column_checks(schema: Columns, rules: LoadRules) -> dict[str, Column]:
    """Build the row-level null and length checks for a schema. Each evaluates to true on a violation."""
    null_checks = (isnull(name) for name in schema if name not in NULLABLE_COLUMNS)
    length_checks = (
        rules.too_long(name, col(name)) for name in schema if name in TEXT_LIMITS
    )
    return {
        "not_null": reduce(or_, null_checks),
        "too_long": reduce(or_, length_checks),
    }


def assign_new_hash_owners(
    block_rows: DataFrame, existing_owners: DataFrame
) -> DataFrame:
    """Map each unassigned hash to the key of the earliest block row that uses it, whether or not that row loads."""
    candidates = get_earliest_per_key(
        block_rows.where("hash IS NOT NULL"), ["hash"], struct(*ARRIVAL_ORDER)
    )
    return candidates.select("hash", *BLOCK_KEY).join(
        existing_owners, "hash", "left_anti"
    )


def validate_blocks(
    responses: DataFrame,
    rows: DataFrame,
    hash_owners: DataFrame,
    coins: DataFrame,
    rules: LoadRules,
) -> DataFrame:
    """Return a verdict for each block response, given its normalized rows and the unique owner of each hash."""
    owners = hash_owners.select("hash", struct(*BLOCK_KEY).alias("owner"))
    checks = build_column_checks(STORED_BLOCKS, rules) | {
        "unknown_coin": col("listed").isNull(),
        "hash_taken": col("owner") != struct(*BLOCK_KEY),
    }
    enriched = lookup(_flag_listed_coins(rows, coins), owners, ["hash"])
    return _aggregate_row_checks(
        responses, enriched.withColumn("row_count", when(isnull("failure"), 1)), checks
    )


def validate_transactions(
    responses: DataFrame,
    rows: DataFrame,
    blocks: DataFrame,
    coins: DataFrame,
    rules: LoadRules,
) -> DataFrame:
    """Return a verdict for each transaction response, given its normalized rows.

    ``blocks`` has one row per loaded block, with the ``first_response_seq`` that loaded it, or null for
    seed rows. Rows are pre-aggregated by response and block before the joins, so even a heavily skewed
    block contributes only one row per response.
    """
    column_checks = build_column_checks(TRANSACTION_VALUES, rules)
    per_block = rows.groupBy(
        "response_seq", "failure", "coin_symbol", col("block_height").alias("block_id")
    ).agg(
        when(isnull("failure"), count("*")).alias("row_count"),
        *(bool_or(check).alias(name) for name, check in column_checks.items()),
    )
    known_blocks = blocks.select(
        *BLOCK_KEY, "first_response_seq", lit(True).alias("block_known")
    )
    checks = {name: col(name) for name in column_checks} | {
        "unknown_coin": col("listed").isNull(),
        "missing_block": expr(
            "block_known IS NULL OR first_response_seq > response_seq"
        ),
    }
    return _aggregate_row_checks(
        responses,
        lookup(_flag_listed_coins(per_block, coins), known_blocks, BLOCK_KEY),
        checks,
    )


def validate_market(quotes: DataFrame) -> DataFrame:
    """Return a verdict for each row from ``normalize_market``. A response without a quote is ``empty``."""
    has_quote = col("outcome") == "ok"
    return quotes.select(
        *LOGGED_FIELDS,
        when(col("outcome").isin("http_error", "bad_json"), col("outcome")).alias(
            "failure"
        ),
        has_quote.cast("bigint").alias("row_count"),
        when(has_quote, "loaded").otherwise("empty").alias("verdict"),
        when(~has_quote, col("outcome")).alias("reason"),
    ).distinct()


def get_rejected_responses(verdicts: DataFrame) -> DataFrame:
    """Return ``response_seq`` and ``reason`` for responses that have a rejection reason or are too large."""
    reason = coalesce("reason", when(col("failure") == TOO_LARGE, TOO_LARGE))
    return verdicts.select("response_seq", reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def filter_accepted_rows(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Filter out failure rows and rows from rejected responses."""
    records = (
        rows.where("failure IS NULL").drop("failure")
        if "failure" in rows.columns
        else rows
    )
    return records.join(rejected, "response_seq", "left_anti")


def dry_run(
    responses: DataFrame,
    stored_blocks: DataFrame,
    coins: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the verdict a load would assign to each chain response, without modifying any table."""
    is_block_feed = col("feed") == BLOCK_FEED
    block_rows = materialize(parse_block_rows(responses, rules))
    stored_owners = stored_blocks.select("hash", *BLOCK_KEY)
    owners = stored_owners.unionByName(
        assign_new_hash_owners(block_rows, stored_owners)
    )
    block_verdicts = materialize(
        validate_blocks(
            responses.where(is_block_feed), block_rows, owners, coins, rules
        )
    )

    block_versions = union_all(
        [
            stored_blocks.select(*BLOCK_KEY),
            filter_accepted_rows(block_rows, get_rejected_responses(block_verdicts)),
        ]
    )
    first_response_seq = min_by("response_seq", struct("response_seq"))
    blocks = block_versions.groupBy(*BLOCK_KEY).agg(
        first_response_seq.alias("first_response_seq")
    )
    transaction_rows = parse_transaction_rows(responses, rules)
    return block_verdicts.unionByName(
        validate_transactions(
            responses.where(~is_block_feed), transaction_rows, blocks, coins, rules
        )
    )


def _flag_listed_coins(df: DataFrame, coins: DataFrame) -> DataFrame:
    return lookup(
        df, coins.select("coin_symbol", lit(True).alias("listed")), ["coin_symbol"]
    )


def _aggregate_row_checks(
    responses: DataFrame, enriched: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Aggregate row-level checks per response. The reason is the first of ``checks`` that any row fails."""
    total_rows = F.sum("row_count")
    reason = coalesce(*(when(bool_or(check), name) for name, check in checks.items()))
    per_response = enriched.groupBy("response_seq").agg(
        F.max("failure").alias("failure"),
        total_rows.alias("rows"),
        when(total_rows > 0, reason).alias("reason"),
    )
    verdict = (
        when(isnull("rows"), "empty")
        .when(isnull("reason"), "loaded")
        .otherwise("rejected")
    )
    row_count = zeroifnull(expr("rows div copies"))
    return (
        responses.groupBy(*LOGGED_FIELDS)
        .agg(count("*").alias("copies"))
        .join(per_response, "response_seq", "left")
        .select(
            *LOGGED_FIELDS,
            "failure",
            row_count.alias("row_count"),
            verdict.alias("verdict"),
            "reason",
        )
    )
