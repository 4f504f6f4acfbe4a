"""Daily job: load the previous day's blocks, transactions and quotes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, zeroifnull

from ledgermart.functions.coins import CHAIN_NAMES, chain_symbol
from ledgermart.ingest.load_log import read_load_log
from ledgermart.operators.rows import create_literal_df, union_all
from ledgermart.plans.feeds import RETRY_ONCE, Feeds, RetryPolicy, read_keyed_tables
from ledgermart.schemas import FEEDS
from ledgermart.sources.responses import is_requested_on
from ledgermart.sources.warehouse import Warehouse

_REPORT_METRICS = (
    "responses",
    "rows_loaded",
    "keys_inserted",
    "keys_updated",
    "table_rows",
)


def filter_due_responses(
    feeds: Feeds, run_date: date, coin_names: Sequence[str] = CHAIN_NAMES
) -> Feeds:
    """Return the given coins' responses for the day before the run date.

    The date never depends on the system clock, so late runs and reruns select the correct day.
    """
    return feeds.where(is_requested_on(run_date - timedelta(days=1), coin_names))


def run_daily(
    feeds: Feeds,
    warehouse: Warehouse,
    run_date: date,
    coin_names: Sequence[str] = CHAIN_NAMES,
    retry: RetryPolicy = RETRY_ONCE,
) -> DataFrame:
    """Load the responses due on the run date, and report the changes per feed and coin."""
    selected_feeds = filter_due_responses(feeds, run_date, coin_names)
    selected_feeds.load(warehouse, retry)
    return _build_load_report(selected_feeds, warehouse, coin_names)


def _build_load_report(
    feeds: Feeds, warehouse: Warehouse, coin_names: Sequence[str]
) -> DataFrame:
    """Aggregate load log and table metrics, with a row for every feed and coin even if no responses arrived."""
    expected_df = create_literal_df(
        warehouse.spark,
        [(feed, name) for feed in FEEDS for name in coin_names],
        {"feed": "string", "coin": "string"},
    ).withColumn("expected", lit(True))
    is_recent = _written_since_first_response(feeds)
    keyed_rows_df = read_keyed_tables(warehouse)
    response_metrics_df = (
        read_load_log(warehouse)
        .where(is_recent)
        .join(feeds.identities(), ["feed", "response_seq"], "left_semi")
        .selectExpr(
            "feed",
            "coin",
            "1 AS responses",
            "if(verdict = 'loaded', row_count, 0) AS rows_loaded",
        )
    )
    upsert_metrics_df = feeds.effect_on(keyed_rows_df.where(is_recent)).selectExpr(
        "feed",
        "coin_symbol",
        "if(inserted, rows, 0) AS keys_inserted",
        "if(wrote AND NOT inserted, rows, 0) AS keys_updated",
    )
    table_metrics_df = keyed_rows_df.selectExpr(
        "feed", "coin_symbol", "1 AS table_rows"
    )
    with_symbol_df = union_all([expected_df, response_metrics_df]).withColumn(
        "coin_symbol", chain_symbol(col("coin"))
    )
    return (
        union_all([with_symbol_df, upsert_metrics_df, table_metrics_df])
        .groupBy("feed", "coin_symbol")
        .agg(
            bool_or("expected").alias("expected"),
            *(zeroifnull(F.sum(name)).alias(name) for name in _REPORT_METRICS),
        )
        .where("expected")
        .drop("expected")
    )


def _written_since_first_response(feeds: Feeds) -> Column:
    """Build a filter for rows last written at or after their feed's first selected response, skipping older files."""
    min_seqs = (
        union_all([feeds.chain, feeds.market])
        .groupBy("feed")
        .agg(F.min("response_seq"))
        .collect()
    )
    return expr(
        " OR ".join(
            f"feed = '{feed}' AND response_seq >= {min_seq}"
            for feed, min_seq in min_seqs
        )
        or "false"
    )
