"""Tests that loads are atomic per response, idempotent, and recoverable after a failure at any write."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgermart.ingest.coin_registry import apply_coin_changes, load_coins
from ledgermart.ingest.dump_import import IMPORT_QUARANTINE, import_dumps
from ledgermart.ingest.load_log import (
    LoadLog,
    read_load_log,
    read_quarantine,
    find_requests_to_retry,
)
from ledgermart.ingest.loader import load_chain, load_market, replay_quarantine
from ledgermart.rules import LoadRules
from ledgermart.schemas import (
    CHAIN_REQUESTS,
    CHAIN_RESPONSES,
    COINS,
    DUMP_LINES,
    MARKET_RESPONSES,
)
from ledgermart.sources.dumps import parse_dump_lines
from ledgermart.sources.warehouse import Warehouse
from tests.builders import (
    CHAINS,
    DEFAULT_EVENT_TIME,
    block_record,
    blocks_page,
    chain_response,
    dump_file_rows,
    market_response,
    stored_block,
    stored_tx,
    tx_page,
    tx_record,
)
from tests.support import create_df, collect_sorted_rows, write_dataset

UPDATED_TIME = datetime(2023, 12, 1)
PAGES = [
    tx_page(1, tx_record("before-its-block", 2)),
    blocks_page(2, block_record(2), block_record(1, hash="replacement")),
    blocks_page(3, block_record(3), block_record(4, hash="block-1")),
    tx_page(
        4,
        tx_record("z", 2),
        tx_record("old", 2, time=str(UPDATED_TIME)),
        tx_record("a", 1),
    ),
    tx_page(5, tx_record("z", 1)),
    tx_page(6, tx_record("a", 2), tx_record("in-rejected-block", 3)),
]


@pytest.fixture
def seeded(warehouse, tmp_path):
    existing_txs = [stored_tx(7, "old", 1), stored_tx(3, "untouched", 1)]
    seed_dir = write_dataset(
        tmp_path / "seed",
        coins=CHAINS,
        stored_blocks=[stored_block(1)],
        stored_transactions=existing_txs,
    )
    return warehouse.initialize(seed_dir)


def assert_pages_are_loaded(warehouse):
    assert collect_sorted_rows(warehouse.blocks.read(), "block_id", "hash") == [
        (1, "replacement"),
        (2, "block-2"),
    ]
    tx_rows = collect_sorted_rows(
        warehouse.transactions.read(),
        "id",
        "transaction_hash",
        "block_height",
        "time_utc",
    )
    assert [row[0] for row in tx_rows[:2]] == [3, 7] and len(
        {row[0] for row in tx_rows}
    ) == 4
    assert [row[1:] for row in tx_rows] == [
        ("untouched", 1, DEFAULT_EVENT_TIME),
        ("old", 2, UPDATED_TIME),
        ("z", 1, DEFAULT_EVENT_TIME),
        ("a", 1, DEFAULT_EVENT_TIME),
    ]
    assert warehouse.transactions.snapshot().marks == {"last_id": tx_rows[-1][0]}
    assert collect_sorted_rows(read_load_log(warehouse), "response_seq") == [
        (seq,) for seq in range(1, 7)
    ]
    assert collect_sorted_rows(
        LoadLog(warehouse, "blocks").quarantined(), "response_seq", "reason", "body"
    ) == [(3, "hash_taken", PAGES[2]["body"])]
    assert collect_sorted_rows(
        LoadLog(warehouse, "transactions").quarantined(), "response_seq", "reason"
    ) == [
        (1, "missing_block"),
        (6, "missing_block"),
    ]


def test_rerun_creates_no_new_table_versions(spark, seeded):
    responses_df = create_df(spark, PAGES + PAGES[:3], CHAIN_RESPONSES)
    load_chain(responses_df, seeded)
    versions = seeded.blocks.version(), seeded.transactions.version()
    load_chain(responses_df, seeded)
    assert (seeded.blocks.version(), seeded.transactions.version()) == versions
    assert_pages_are_loaded(seeded)


def test_load_recovers_from_failure_at_each_write(spark, seeded, fail_writes):
    responses_df = create_df(spark, PAGES, CHAIN_RESPONSES)
    for table in (
        "block_hash_owners",
        "blocks",
        "load_log/blocks",
        "transactions",
        "load_log/transactions",
    ):
        fail_writes(table)
        with pytest.raises(OSError, match=f"planted failure in {table}"):
            load_chain(responses_df, seeded)
        if table == "transactions":
            assert seeded.blocks.read().count() == 2
            assert collect_sorted_rows(
                seeded.transactions.read(), "id", "block_height"
            ) == [(3, 1), (7, 1)]
    ids = collect_sorted_rows(seeded.transactions.read(), "transaction_hash", "id")
    load_chain(responses_df, seeded)
    assert (
        collect_sorted_rows(seeded.transactions.read(), "transaction_hash", "id") == ids
    )
    assert_pages_are_loaded(seeded)


def test_overwritten_block_hash_stays_reserved_across_loads(spark, seeded):
    load_chain(create_df(spark, PAGES[:2], CHAIN_RESPONSES), seeded)
    load_chain(create_df(spark, PAGES, CHAIN_RESPONSES), seeded)
    assert_pages_are_loaded(seeded)


def test_insert_only_load_keeps_first_write(spark, seeded, fail_writes):
    responses_df = create_df(spark, PAGES, CHAIN_RESPONSES)
    fail_writes("load_log/transactions")
    with pytest.raises(OSError):
        load_chain(responses_df, seeded, insert_only=True)
    load_chain(responses_df, seeded, insert_only=True)
    assert collect_sorted_rows(seeded.blocks.read(), "hash") == [
        ("block-1",),
        ("block-2",),
    ]
    heights = collect_sorted_rows(
        seeded.transactions.read(), "transaction_hash", "block_height"
    )
    assert heights == [("a", 1), ("old", 1), ("untouched", 1), ("z", 2)]


def test_custom_load_rules_support_wei_and_prefixed_hashes(spark, warehouse):
    warehouse.initialize().set_rules(LoadRules({"transaction_hash": 66}, {"ETH": 18}))
    pages = [
        blocks_page(1, block_record(1)),
        blocks_page(2, block_record(2), coin="ethereum"),
        tx_page(3, tx_record("a" * 64, 1, output_total=15 * 10**7)),
        tx_page(
            4,
            tx_record("0x" + "a" * 64, 2, output_total=250 * 10**18 + 5 * 10**9),
            coin="ethereum",
        ),
    ]
    load_chain(
        create_df(spark, pages, CHAIN_RESPONSES), Warehouse(spark, warehouse.root)
    )
    amounts = collect_sorted_rows(
        warehouse.transactions.read(), "coin_symbol", "output_btc"
    )
    assert amounts == [("BTC", Decimal("1.5")), ("ETH", Decimal("250.00000001"))]
    with pytest.raises(FileExistsError):
        warehouse.set_rules(LoadRules())


def test_late_arriving_quote_does_not_overwrite_newer_quote(spark, warehouse):
    warehouse.initialize()
    for response in (market_response(5, price="50"), market_response(4, price="40")):
        load_market(create_df(spark, [response], MARKET_RESPONSES), warehouse)
    assert collect_sorted_rows(
        warehouse.quotes.read(),
        "coin_symbol",
        "price_date",
        "price_usd",
        "response_seq",
    ) == [("BTC", date(2024, 1, 30), 50, 5)]


def test_invalid_market_responses_are_quarantined_without_writing_quotes(spark, seeded):
    responses = [
        market_response(1, status=503),
        market_response(2, cap="null"),
        market_response(3, coin="none"),
    ]
    load_market(create_df(spark, responses, MARKET_RESPONSES), seeded)
    assert seeded.quotes.version() == 1
    reasons = collect_sorted_rows(
        LoadLog(seeded, "market").quarantined(), "response_seq", "reason"
    )
    assert reasons == [(1, "http_error"), (2, "incomplete"), (3, "bad_request")]


def test_dump_import_is_idempotent_and_quarantines_rows_once(spark, seeded):
    header = "block_id\thash\ttime\tfee_usd"
    lines = [
        *dump_file_rows(
            "bitcoin_2.tsv",
            header,
            f"1\told\t{DEFAULT_EVENT_TIME}\t3",
            f"1\told\t{DEFAULT_EVENT_TIME}\t4",
            f"9\tlost\t{DEFAULT_EVENT_TIME}\t1",
        ),
        *dump_file_rows(
            "bitcoin_1.tsv",
            header,
            "1\tuntimed",
            f"1\tnew\t{DEFAULT_EVENT_TIME}\t2",
            "",
            f"1\told\t{DEFAULT_EVENT_TIME}\t5",
        ),
    ]
    parsed_df = parse_dump_lines(create_df(spark, lines, DUMP_LINES))
    import_dumps(parsed_df, seeded)
    first_import_rows = collect_sorted_rows(seeded.transactions.read())
    import_dumps(parsed_df, seeded)
    assert collect_sorted_rows(seeded.transactions.read()) == first_import_rows
    fees = collect_sorted_rows(
        seeded.transactions.read(), "id", "transaction_hash", "transaction_fee_usd"
    )
    assert [row[1:] for row in fees] == [
        ("untouched", Decimal(1)),
        ("old", Decimal(4)),
        ("new", Decimal(2)),
    ]
    assert collect_sorted_rows(
        seeded.table(IMPORT_QUARANTINE).read(), "file_name", "line_no", "reason"
    ) == [
        ("bitcoin_1.tsv", 2, "not_null"),
        ("bitcoin_2.tsv", 4, "missing_block"),
    ]


def test_coin_list_is_written_only_when_changed(spark, seeded):
    load_coins(create_df(spark, CHAINS, COINS), seeded)
    assert seeded.coins.version() == 1
    load_coins(create_df(spark, [*CHAINS, ("NEW", "Newcoin", None)], COINS), seeded)
    assert seeded.coins.read().count() == 4
    with pytest.raises(ValueError, match="BTC"):
        load_coins(create_df(spark, [*CHAINS, ("BTC", "Other", None)], COINS), seeded)


@pytest.mark.parametrize(
    ("coins", "problem"),
    [
        (
            [*CHAINS, ("XBT", "Bitcoin", None)],
            "'XBT' needs a name and a symbol of its own",
        ),
        ([*CHAINS, ("S" * 11, "Long", None)], "too long"),
        (CHAINS[1:], "'BTC' cannot be removed"),
    ],
)
def test_constraint_violation_rejects_entire_coin_list(spark, seeded, coins, problem):
    with pytest.raises(ValueError, match=problem):
        load_coins(create_df(spark, coins, COINS), seeded)
    assert seeded.coins.version() == 1


def test_coin_changes_are_validated_against_initial_registry(
    spark, seeded, fail_writes
):
    expected = [
        ("add", "BTC", "Other", "exists"),
        ("add", "ETC", "Ethereum", "name_taken"),
        ("add", "N" * 11, "Newcoin", "too_long"),
        ("add", "NEW", "Newcoin", "added"),
        ("add", "ONE", "Twin", "conflict"),
        ("add", "TWO", "Twin", "conflict"),
        ("add", "UNNAMED", None, "incomplete"),
        ("remove", "BTC", "Bitcoin", "in_use"),
        ("remove", "DOGE", "Misspelt", "not_listed"),
        ("remove", "ETH", "Ethereum", "removed"),
        ("rename", "DOGE", "Dogecoin", "unknown_action"),
    ]
    changes_df = create_df(
        spark, [row[:3] for row in expected] * 2, {"action": "string", **COINS}
    )
    fail_writes("coins")
    with pytest.raises(OSError, match="planted"):
        apply_coin_changes(changes_df, seeded)
    assert collect_sorted_rows(apply_coin_changes(changes_df, seeded)) == sorted(
        expected
    )
    assert collect_sorted_rows(seeded.coins.read(), "coin_symbol") == [
        ("BTC",),
        ("DOGE",),
        ("NEW",),
    ]


def test_replay_loads_newly_valid_responses_without_overwriting_newer_rows(
    spark, seeded, fail_writes
):
    pages = [
        tx_page(1, tx_record("early", 2), tx_record("old", 2, output_total_usd=1)),
        blocks_page(2, block_record(2)),
        tx_page(3, tx_record("old", 1, output_total_usd=3)),
        blocks_page(4, block_record(5), coin="ltc"),
        tx_page(5, tx_record("lite", 5), coin="ltc"),
        tx_page(6, tx_record("orphan", 6), coin="ltc"),
    ]
    load_chain(create_df(spark, pages, CHAIN_RESPONSES), seeded)
    load_market(
        create_df(spark, [market_response(1, coin="litecoin")], MARKET_RESPONSES),
        seeded,
    )
    seeded.coins.append(create_df(spark, [("LTC", "Litecoin", None)], COINS))
    fail_writes("quarantine/transactions")
    with pytest.raises(OSError, match="planted"):
        replay_quarantine(seeded)
    ids = collect_sorted_rows(seeded.transactions.read(), "transaction_hash", "id")
    replay_quarantine(seeded)
    version = seeded.transactions.version()
    replay_quarantine(seeded)

    transactions_df = seeded.transactions.read()
    assert (
        seeded.transactions.version() == version
        and collect_sorted_rows(transactions_df, "transaction_hash", "id") == ids
    )
    assert collect_sorted_rows(
        transactions_df, "transaction_hash", "output_usd", "response_seq"
    ) == [
        ("early", 10, 1),
        ("lite", 10, 5),
        ("old", 3, 3),
        ("untouched", 1, None),
    ]
    assert collect_sorted_rows(seeded.quotes.read(), "coin_symbol") == [("LTC",)]
    assert collect_sorted_rows(read_quarantine(seeded), "response_seq", "reason") == [
        (6, "missing_block")
    ]
    assert (
        read_load_log(seeded).count() == 7
        and read_load_log(seeded).where("replayed").count() == 4
    )


def test_failed_request_is_resolved_only_by_later_success_for_same_page(spark, seeded):
    # The malformed response bodies are synthetic.
    page_responses = [
        (1, chain_response(1, "blocks", '{"data": [{"id": 1')),
        (2, chain_response(2, "blocks", "<html>busy</html>")),
        (3, blocks_page(3, block_record(3, time="never"))),
        (4, blocks_page(4, status=500)),
        (4, blocks_page(5, block_record(4))),
        (5, blocks_page(6, block_record(5))),
        (None, tx_page(7, status=429)),
        (1, tx_page(8)),
        (None, chain_response(9, "transactions", "{}")),
    ]
    load_chain(
        create_df(
            spark, [response for _, response in page_responses] * 2, CHAIN_RESPONSES
        ),
        seeded,
    )
    requests_df = create_df(
        spark,
        [(response["response_seq"], page) for page, response in page_responses] * 2,
        CHAIN_REQUESTS,
    )
    assert collect_sorted_rows(
        find_requests_to_retry(read_load_log(seeded), requests_df),
        "response_seq",
        "problem",
        "state",
    ) == [
        (1, "bad_json", "open"),
        (2, "bad_json", "open"),
        (3, "not_null", "open"),
        (7, "http_error", "unconfirmed"),
        (9, "no_data", "open"),
    ]


def test_oversized_response_body_is_quarantined(spark, seeded):
    load_chain(
        create_df(
            spark,
            [blocks_page(1, block_record(2, hash="%" * 7_000_000))],
            CHAIN_RESPONSES,
        ),
        seeded,
    )
    assert collect_sorted_rows(read_quarantine(seeded), "response_seq", "reason") == [
        (1, "too_large")
    ]
