"""Backfill a range of request dates for all coins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from ledgermart.functions.aggregates import usd_sum
from ledgermart.ingest import loader
from ledgermart.ingest.load_log import LoadLog, read_quarantine
from ledgermart.operators.rows import union_all
from ledgermart.plans.feeds import Feeds, read_keyed_tables
from ledgermart.schemas import BLOCK_FEED, MARKET_FEED, TRANSACTION_FEED
from ledgermart.session import run_concurrently
from ledgermart.sources.responses import parse_request_date
from ledgermart.sources.warehouse import Warehouse

RESPONSES_PER_STEP = 20_000_000
# Quarantine reasons that are external to the response, and so may be resolved later.
_TRANSIENT_REASONS = ("missing_block", "unknown_coin", "bad_request")


def run_backfill(
    feeds: Feeds,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    responses_per_step: int = RESPONSES_PER_STEP,
) -> DataFrame:
    """Load the responses for an inclusive date range, and summarize the tables by feed, coin and data date.

    The load is split into steps by arrival order, not request date, because arrival order determines version
    precedence. Completed steps are recorded in the load log, so a restart runs only the remaining ones. Responses
    that an earlier run quarantined for a transient reason, such as a missing block or an unknown coin, are
    replayed at the end.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    in_range = parse_request_date().between(start_date, end_date)
    selected_feeds = feeds.where(in_range)
    is_retryable = in_range & col("reason").isin(*_TRANSIENT_REASONS)
    needs_replay = not read_quarantine(warehouse).where(is_retryable).isEmpty()

    def load_in_steps(
        load_fn: Callable[[DataFrame, Warehouse], None],
        responses_df: DataFrame,
        feed_names: Sequence[str],
    ) -> None:
        pending_df = union_all(
            LoadLog(warehouse, name).pending(responses_df) for name in feed_names
        )
        for end_seq in _compute_step_boundaries(pending_df, responses_per_step):
            load_fn(responses_df.where(col("response_seq") <= end_seq), warehouse)
            responses_df = responses_df.where(col("response_seq") > end_seq)
        load_fn(responses_df, warehouse)

    run_concurrently(
        warehouse.spark,
        [
            partial(
                load_in_steps,
                loader.load_chain,
                selected_feeds.chain,
                [BLOCK_FEED, TRANSACTION_FEED],
            ),
            partial(
                load_in_steps, loader.load_market, selected_feeds.market, [MARKET_FEED]
            ),
        ],
    )
    if needs_replay:
        loader.replay_quarantine(
            warehouse, read_quarantine(warehouse).where(is_retryable), late_blocks=False
        )
    return (
        selected_feeds.effect_on(read_keyed_tables(warehouse))
        .groupBy("feed", "coin_symbol", "data_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(expr("if(inserted, rows, 0)")).alias("new_rows"),
            usd_sum("output_usd").alias("output_usd"),
        )
    )


def _compute_step_boundaries(
    responses_df: DataFrame, responses_per_step: int
) -> list[int]:
    """Return the inclusive upper ``response_seq`` bound of every step except the last."""
    num_steps = math.ceil(responses_df.count() / responses_per_step)
    if num_steps <= 1:
        return []
    boundaries_df = responses_df.agg(
        percentile_approx(
            "response_seq", [step / num_steps for step in range(1, num_steps)]
        )
    )
    return sorted(set(boundaries_df.first()[0]))
