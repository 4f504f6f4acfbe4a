"""End-to-end pipeline tests: retries, restarts, releases and publishing."""

from datetime import date, timedelta

import pytest

from ledgermart.ingest import loader
from ledgermart.ingest.load_log import LoadLog
from ledgermart.plans.backfill import run_backfill
from ledgermart.plans.daily import run_daily
from ledgermart.plans.feeds import Feeds, RetryPolicy
from ledgermart.schemas import COINS, QUOTE_MEASURES
from ledgermart.sources.dataset import read_table
from ledgermart.sources.landing import LandingZone
from tests.builders import (
    DEFAULT_EVENT_TIME,
    block_record,
    blocks_page,
    market_response,
    tx_page,
    tx_record,
)
from tests.support import collect_sorted_rows, write_dataset

RUN_DATE = date(2024, 1, 31)
NO_DELAY_RETRY = RetryPolicy(delay=timedelta(0))
SINGLE_DAY_PAGES = [
    blocks_page(1, block_record(1)),
    tx_page(2, tx_record("a", 1), tx_record("a", 1), tx_record("b", 1)),
]


def landed(spark, folder, chain_responses, market_responses=()):
    data_dir = write_dataset(
        folder, chain_responses=chain_responses, market_responses=market_responses
    )
    return Feeds.landed(
        spark,
        *(
            LandingZone.of_table(data_dir, f"{name}_responses")
            for name in ("chain", "market")
        ),
    )


def test_daily_run_retries_once_and_isolates_load_failures(
    spark, warehouse, tmp_path, fail_writes
):
    other_day_page = blocks_page(3, block_record(2), request_date="2024-01-29")
    feeds = landed(
        spark, tmp_path, [*SINGLE_DAY_PAGES, other_day_page], [market_response(1)]
    )
    warehouse.initialize()
    fail_writes("blocks", times=3)
    with pytest.raises(OSError, match="planted"):
        run_daily(feeds, warehouse, RUN_DATE, ["Bitcoin"], NO_DELAY_RETRY)
    assert (warehouse.blocks.read().count(), warehouse.quotes.read().count()) == (0, 1)

    assert collect_sorted_rows(
        run_daily(feeds, warehouse, RUN_DATE, ["Bitcoin"], NO_DELAY_RETRY)
    ) == [
        ("blocks", "BTC", 1, 1, 1, 0, 1),
        ("market", "BTC", 1, 1, 1, 0, 1),
        ("transactions", "BTC", 1, 3, 2, 0, 2),
    ]


def test_backfill_resumes_without_rerunning_completed_steps(
    spark, warehouse, tmp_path, monkeypatch
):
    pages = [
        *SINGLE_DAY_PAGES,
        blocks_page(3, block_record(2), request_date="2024-01-02"),
        tx_page(4, tx_record("a", 2, output_total_usd=70), request_date="2024-01-02"),
        tx_page(5, tx_record("outside", 1), request_date="2024-01-31"),
    ]
    feeds = landed(spark, tmp_path, pages)
    warehouse.initialize()
    original_load_chain = loader.load_chain
    load_calls = []

    def fail_on_second_call(responses_df, target):
        load_calls.append(responses_df)
        if len(load_calls) == 2:
            raise OSError("planted stop")
        original_load_chain(responses_df, target)

    monkeypatch.setattr(loader, "load_chain", fail_on_second_call)
    with pytest.raises(OSError, match="planted"):
        run_backfill(
            feeds, warehouse, date(2024, 1, 1), date(2024, 1, 30), responses_per_step=2
        )
    assert collect_sorted_rows(warehouse.transactions.read(), "block_height") == [
        (1,),
        (1,),
    ]

    summary_df = run_backfill(
        feeds, warehouse, date(2024, 1, 1), date(2024, 1, 30), responses_per_step=2
    )
    assert collect_sorted_rows(summary_df) == [
        ("blocks", "BTC", DEFAULT_EVENT_TIME.date(), 2, 2, 0),
        ("transactions", "BTC", DEFAULT_EVENT_TIME.date(), 2, 2, 80),
    ]
    assert collect_sorted_rows(LoadLog(warehouse, "blocks").read(), "response_seq") == [
        (1,),
        (3,),
    ]
    assert len(load_calls) == 3


def test_backfill_after_daily_run_matches_standalone_backfill(
    spark, warehouse, tmp_path
):
    pages = [
        tx_page(1, tx_record("before-its-block", 1)),
        blocks_page(2, block_record(1), request_date="2024-01-29"),
        tx_page(3, tx_record("needs-the-missed-day", 1)),
    ]
    feeds = landed(spark, tmp_path, pages)
    run_daily(feeds, warehouse.initialize(), RUN_DATE, retry=NO_DELAY_RETRY)
    assert warehouse.transactions.read().isEmpty()
    summary_df = run_backfill(feeds, warehouse, date(2024, 1, 29), date(2024, 1, 30))
    assert collect_sorted_rows(summary_df) == [
        ("blocks", "BTC", DEFAULT_EVENT_TIME.date(), 1, 1, 0),
        ("transactions", "BTC", DEFAULT_EVENT_TIME.date(), 1, 1, 10),
    ]
    assert collect_sorted_rows(
        LoadLog(warehouse, "transactions").quarantined(), "response_seq"
    ) == [(1,)]
