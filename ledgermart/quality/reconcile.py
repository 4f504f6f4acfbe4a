"""Reconciliation checks for values that should match across sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    regexp_substr,
    struct,
    trim,
    when,
    zeroifnull,
)

from ledgermart.functions.aggregates import usd_or_zero
from ledgermart.functions.numbers import parse_flag
from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import union_all
from ledgermart.schemas import BLOCK_KEY, TRANSACTION_KEY


def find_unbalanced_transactions(dump_df: DataFrame) -> DataFrame:
    """Return dump rows whose inputs differ from outputs plus fee. Coinbase rows have no inputs and are skipped."""

    def parse_base_units(column: str) -> Column:
        return (
            regexp_substr(trim(column), lit(r"^[+-]?\d{1,28}\z"))
            .cast("decimal(28,0)")
            .alias(column)
        )

    return (
        dump_df.where(~parse_flag(trim("is_coinbase")))
        .select(
            "file_name",
            trim("hash").alias("hash"),
            *map(parse_base_units, ("input_total", "output_total", "fee")),
        )
        .withColumn("imbalance", col("input_total") - col("output_total") - col("fee"))
        .where("imbalance != 0")
    )


def reconcile_blocks_with_transactions(
    blocks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Reconcile each current block's declared transaction count and fees against its current transactions.

    Transactions are aggregated per block first, so a very large block does not skew the join.
    """
    declared_df = blocks.select(
        *BLOCK_KEY,
        col("transaction_count").alias("declared_count"),
        col("fee_usd").alias("declared_fee_usd"),
        lit(True).alias("has_block"),
    )
    loaded_df = (
        transactions.where("block_id IS NOT NULL")
        .groupBy(*BLOCK_KEY)
        .agg(count("*").alias("loaded_count"), F.sum("fee_usd").alias("loaded_fee_usd"))
    )
    status = (
        when(col("has_block").isNull(), "no_block")
        .when(
            col("declared_count").isNull() | col("declared_fee_usd").isNull(),
            "undeclared",
        )
        .when(col("loaded_count") < col("declared_count"), "short")
        .when(col("loaded_count") > col("declared_count"), "excess")
        .when(col("loaded_fee_usd") != col("declared_fee_usd"), "fee_differs")
        .otherwise("ok")
    )
    return (
        declared_df.join(loaded_df, BLOCK_KEY, "full")
        .withColumn("loaded_count", zeroifnull("loaded_count"))
        .withColumn("loaded_fee_usd", usd_or_zero(col("loaded_fee_usd")))
        .withColumn("status", status)
        .drop("has_block")
    )


def find_dump_store_mismatches(
    typed_dumps: DataFrame, stored_transactions: DataFrame
) -> DataFrame:
    """Return the transactions that do not match between the staged dump rows and the stored table.

    The ``finding`` column is one of:

    - ``only_dump``: present in the dumps but not stored.
    - ``differs``: present in both, but no dump row matches on block, timestamp, USD output and USD fee.
    - ``only_store``: stored but missing from the dumps, even though they cover its block.
    """
    dump_df = typed_dumps.where("tx_hash IS NOT NULL")
    dump_values = _comparison_values(
        "block_id", "transaction_timestamp_utc", "output_total_usd", "fee_usd"
    )
    variants_df = dump_df.groupBy(
        *TRANSACTION_KEY, dump_values.alias("dump_facts")
    ).agg(count("*").alias("dump_rows"))
    stored_df = stored_transactions.select(
        "coin_symbol",
        col("transaction_hash").alias("tx_hash"),
        col("id").alias("stored_id"),
        col("block_height").alias("stored_block_height"),
        _comparison_values(
            "block_height", "time_utc", "output_usd", "transaction_fee_usd"
        ).alias("stored_facts"),
    )
    stored_columns = ["stored_id", "stored_block_height"]

    dump_mismatches_df = (
        lookup(variants_df, stored_df, TRANSACTION_KEY)
        .groupBy(*TRANSACTION_KEY, *stored_columns)
        .agg(
            F.sum("dump_rows").alias("dump_rows"),
            bool_or(col("dump_facts").eqNullSafe(col("stored_facts"))).alias("agrees"),
        )
        .where("NOT agrees")
        .withColumn(
            "finding", when(col("stored_id").isNull(), "only_dump").otherwise("differs")
        )
    )
    covered_blocks_df = dump_df.select(
        "coin_symbol", col("block_id").alias("stored_block_height")
    ).distinct()
    store_only_df = (
        lookup(stored_df, covered_blocks_df, covered_blocks_df.columns, "left_semi")
        .join(dump_df.select(*TRANSACTION_KEY).distinct(), TRANSACTION_KEY, "left_anti")
        .withColumns({"finding": lit("only_store"), "dump_rows": lit(0)})
    )
    return union_all([dump_mismatches_df, store_only_df]).select(
        *TRANSACTION_KEY, "finding", "dump_rows", *stored_columns
    )


def _comparison_values(
    block_column: str, time_column: str, output_usd_column: str, fee_usd_column: str
) -> Column:
    """Build a struct of the values to compare. Stored values are never null, so a null in a dump never matches."""
    return struct(
        col(block_column).alias("block"),
        col(time_column).alias("time"),
        col(output_usd_column).cast("decimal(38,2)").alias("output"),
        col(fee_usd_column).cast("decimal(38,2)").alias("fee"),
    )
