"""Incremental load strategies for models.

All state is stored in the target tables and every write is atomic, so a failed run leaves the previous
table version intact and the next run resumes from it. For the delete+insert strategy, see
``operators.merge.delete_insert_by_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, lower

from ledgermart.functions.dates import day_of
from ledgermart.models.staging import drop_null_keys
from ledgermart.operators.joins import lookup
from ledgermart.operators.merge import merge
from ledgermart.operators.totals import TotalsAggregator
from ledgermart.operators.versions import get_latest_per_key, build_version_history
from ledgermart.schemas import QUOTE_MEASURES, TRANSACTION_KEY
from ledgermart.sources.table import Table
from ledgermart.sources.warehouse import Warehouse

DAILY_SUMMARY = "daily_transaction_summary"
SUMMARIZED_TRANSACTIONS = "summarized_transactions"

_DAILY_TOTALS = TotalsAggregator(
    group=["coin_symbol", "tx_date"],
    count="tx_count",
    sums={"output_total_usd": "output_total_usd", "fee_usd": "fee_usd"},
)


def get_high_watermark(table: Table, column: str) -> Column | None:
    """Return the column's maximum value as a literal suitable for predicate pushdown.

    Return ``None`` if the table is missing or empty.
    """
    if not table.exists():
        return None
    existing = table.read()
    max_value = existing.agg(F.max(column).cast("string")).first()[0]
    return (
        None
        if max_value is None
        else lit(max_value).cast(existing.schema[column].dataType)
    )


def append_after_watermark(table: Table, df: DataFrame, watermark_col: str) -> None:
    """Append rows strictly after the table's high watermark. Late rows at or before it are never loaded."""
    watermark = get_high_watermark(table, watermark_col)
    table.append(df if watermark is None else df.where(col(watermark_col) > watermark))


def append_after_group_watermarks(
    table: Table, df: DataFrame, watermark_col: str, group_cols: Sequence[str]
) -> None:
    """Like ``append_after_watermark``, but with a watermark per group so that a lagging coin is not skipped."""
    if table.exists():
        watermarks = (
            table.read().groupBy(*group_cols).agg(F.max(watermark_col).alias("_mark"))
        )
        df = lookup(df, watermarks, group_cols).where(
            isnull("_mark") | (col(watermark_col) > col("_mark"))
        )
    table.append(df.drop("_mark"))


def merge_from_watermark(
    table: Table,
    df: DataFrame,
    watermark_col: str,
    keys: Sequence[str],
    sequence_col: str,
) -> None:
    """Upsert the latest record per key from the rows at or after the table's high watermark."""
    watermark = get_high_watermark(table, watermark_col)
    incoming = df if watermark is None else df.where(col(watermark_col) >= watermark)
    latest = get_latest_per_key(incoming, keys, col(sequence_col)).select(*df.columns)
    if watermark is None:
        table.replace(latest)
    else:
        merge(table, incoming.select(*keys), lambda existing: latest)


def update_daily_summary(warehouse: Warehouse, batch: DataFrame) -> None:
    """Apply a batch of raw transactions to the daily summary. The result matches a full rebuild.

    A state table holds the date and amounts of each transaction's latest version. This lets a late correction
    remove a transaction from its previous date, and limits recomputation to the affected (coin, date) groups.
    """
    incoming = drop_null_keys(batch, TRANSACTION_KEY).select(
        *TRANSACTION_KEY,
        "ingest_seq",
        day_of("tx_time").alias("tx_date"),
        "output_total_usd",
        "fee_usd",
    )
    state_table = warehouse.table(SUMMARIZED_TRANSACTIONS, day_column="tx_date")
    state_table.create(dict(incoming.dtypes))
    merge(
        state_table,
        incoming.select(*TRANSACTION_KEY),
        lambda existing: get_latest_per_key(
            existing.unionByName(incoming), TRANSACTION_KEY, col("ingest_seq")
        ),
    )
    _DAILY_TOTALS.catch_up(warehouse.table(DAILY_SUMMARY), state_table)


def build_quote_history(raw_quotes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each quote, with a validity interval per version.

    Reloading unchanged values does not create a new version; reverting to earlier values does.
    """
    keys = ["coin_id", "price_date"]
    quotes = drop_null_keys(raw_quotes, keys).withColumn("coin_id", lower("coin_id"))
    versions = build_version_history(
        quotes, keys, "ingest_seq", list(QUOTE_MEASURES), "loaded_at"
    )
    return versions.withColumn("is_current", col("valid_to").isNull())
