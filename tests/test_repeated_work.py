"""Tests that loads, star schema updates and data tests avoid redundant scans and handle edge cases (synthetic data)."""

from datetime import date

import pytest

from ledgermart.ingest.load_log import read_load_log, read_quarantine
from ledgermart.ingest.loader import load_chain, replay_quarantine
from ledgermart.quality.data_tests import DataTest
from ledgermart.quality.runner import run_tests
from ledgermart.schemas import CHAIN_RESPONSES, COINS, MARKET_RESPONSES
from ledgermart.session import scoped_settings
from tests.builders import (
    CHAINS,
    block_record,
    blocks_page,
    stored_block,
    stored_tx,
    tx_page,
    tx_record,
)
from tests.support import (
    create_df,
    get_physical_plan,
    capture_executed_plans,
    collect_sorted_rows,
    find_file_scans,
    write_dataset,
    write_parquet,
)

EVE = date(2024, 1, 30)
RUN_DATE = date(2024, 1, 31)
PAYMENT_TESTS = [
    DataTest("payments", "not_null", "coin"),
    DataTest("payments", "not_negative", "fee"),
    DataTest(
        "payments",
        "relationships",
        "upper(coin)",
        parent="blocks",
        parent_column="coin",
    ),
    DataTest(
        "payments",
        "relationships",
        ["coin", "height"],
        parent="blocks",
        parent_column=["coin", "height"],
    ),
    DataTest(
        "payments", "relationships", "height", parent="blocks", parent_column="height"
    ),
]


@pytest.fixture
def models(spark, tmp_path):
    payments = [
        ("BTC", 1, 5),
        ("btc", 1, -5),
        ("XYZ", 2, 0),
        ("XYZ", 2, 0),
        ("", None, -1),
        (None, 7, None),
    ]
    write_parquet(
        tmp_path / "payments.parquet",
        payments,
        {"coin": "string", "height": "int", "fee": "int"},
    )
    blocks = [("BTC", 1, "1"), ("BTC", 1, "01"), (None, 2, None)]
    return {
        "payments": spark.read.parquet(str(tmp_path / "payments.parquet")),
        "blocks": create_df(
            spark, blocks, {"coin": "string", "height": "int", "height_text": "string"}
        ),
    }


def failures(spark, models, tests=PAYMENT_TESTS):
    return [outcome.failures for outcome in run_tests(spark, models, tests).outcomes]


def seed_warehouse(warehouse, folder, transactions):
    tables = {
        "coins": CHAINS,
        "stored_blocks": [stored_block(1)],
        "stored_transactions": transactions,
    }
    return warehouse.initialize(write_dataset(folder / "seed", **tables))


def load(warehouse, *pages):
    load_chain(create_df(warehouse.spark, pages, CHAIN_RESPONSES), warehouse)


def test_large_upsert_scans_existing_values_once_and_never_rereads_output(
    spark, warehouse, tmp_path
):
    seed_warehouse(
        warehouse, tmp_path, [stored_tx(7, "old", 1), stored_tx(3, "untouched", 1)]
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = capture_executed_plans(
            spark,
            lambda: load(
                warehouse, tx_page(1, tx_record("new", 1), tx_record("old", 1))
            ),
        )
    assert (
        sum(
            "output_usd" in scan
            for scan in find_file_scans(plans, "stored_transactions.parquet")
        )
        == 1
    )
    assert not find_file_scans(plans, warehouse.transactions.path)


def test_ids_follow_arrival_order_across_loads_with_existing_duplicates_and_nulls(
    warehouse, tmp_path
):
    unchanged_rows = [
        stored_tx(1, "copy", 1),
        stored_tx(1, "copy", 1),
        stored_tx(9, None, 1),
    ]
    rows_to_update = [
        stored_tx(4, "twice", 1),
        stored_tx(5, "twice", 1),
        stored_tx(None, "no-id", 1),
    ]
    seed_warehouse(warehouse, tmp_path, unchanged_rows + rows_to_update)
    page = tx_page(
        1, *(tx_record(tx_hash, 1) for tx_hash in ("z", "twice", "a", "no-id", "z"))
    )
    load(warehouse, page, page)
    load(warehouse, tx_page(2, tx_record("twice", 1)))
    load(warehouse, tx_page(3, tx_record("refused", 2)))
    load(warehouse, tx_page(4, tx_record("last", 1)))
    assert collect_sorted_rows(
        warehouse.transactions.read(), "id", "transaction_hash", "response_seq"
    ) == [
        (1, "copy", None),
        (1, "copy", None),
        (5, "twice", 2),
        (9, None, None),
        (10, "no-id", 1),
        (11, "z", 1),
        (12, "a", 1),
        (13, "last", 4),
    ]


def test_quarantine_feed_filter_prunes_other_feeds(warehouse):
    load(
        warehouse.initialize(),
        blocks_page(1, block_record(1, hash=None)),
        tx_page(2, tx_record("orphan", 1)),
    )
    quarantined_df = read_quarantine(warehouse).where("feed = 'blocks'")
    assert collect_sorted_rows(quarantined_df, "response_seq", "feed", "reason") == [
        (1, "blocks", "not_null")
    ]
    assert get_physical_plan(quarantined_df).count("FileScan") == 1


def test_replay_computes_changed_outcomes_once_with_duplicates_and_null_keys(
    spark, warehouse
):
    pages = [
        tx_page(1, tx_record("early", 1)),
        blocks_page(2, block_record(1)),
        tx_page(3, tx_record(None, 1)),
        tx_page(4, tx_record("other-reason", 1), coin="ltc"),
    ]
    load(warehouse.initialize(), *pages, *pages)
    warehouse.coins.append(create_df(spark, [("LTC", "Litecoin", None)], COINS))
    plans = capture_executed_plans(spark, lambda: replay_quarantine(warehouse))
    assert collect_sorted_rows(
        read_quarantine(warehouse), "response_seq", "reason"
    ) == [(3, "not_null"), (4, "missing_block")]
    assert collect_sorted_rows(
        read_load_log(warehouse), "response_seq", "reason", "replayed"
    ) == [
        (1, None, True),
        (2, None, False),
        (3, "not_null", False),
        (4, "missing_block", False),
    ]
    log_update_plans = [
        plan for plan in plans if find_file_scans([plan], f"{warehouse.root}/load_log/")
    ]
    assert log_update_plans and not find_file_scans(
        log_update_plans, f"{warehouse.root}/quarantine/"
    )


def test_relationship_and_row_level_tests_share_one_scan(spark, models):
    assert (
        len(
            find_file_scans(
                capture_executed_plans(spark, lambda: failures(spark, models)),
                "payments.parquet",
            )
        )
        == 1
    )


def test_batched_counts_match_failing_rows_with_nulls_duplicates_and_empty_tables(
    spark, models
):
    assert (
        failures(spark, models)
        == [test.failures(models).count() for test in PAYMENT_TESTS]
        == [1, 2, 3, 3, 1]
    )
    assert failures(spark, models | {"blocks": models["blocks"].limit(0)}) == [
        1,
        2,
        5,
        4,
        5,
    ]
    assert (
        failures(spark, {name: df.limit(0) for name, df in models.items()}) == [0] * 5
    )


def test_unbatchable_relationship_test_does_not_affect_other_counts(spark, models):
    missing_parent_test = DataTest(
        "payments", "relationships", "coin", parent="absent", parent_column="coin"
    )
    type_mismatch_test = DataTest(
        "payments",
        "relationships",
        "height",
        parent="blocks",
        parent_column="height_text",
    )
    assert failures(spark, models, [*PAYMENT_TESTS, missing_parent_test]) == [
        1,
        2,
        3,
        3,
        1,
        None,
    ]
    assert failures(spark, models, [*PAYMENT_TESTS, type_mismatch_test]) == [
        1,
        2,
        3,
        3,
        1,
        3,
    ]
