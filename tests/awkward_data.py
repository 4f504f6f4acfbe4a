"""A small dataset of edge cases. All values, including the malformed text, are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import (
    ABSENT,
    CHAINS,
    DEFAULT_LOADED_AT,
    block_record,
    blocks_page,
    chain_response,
    dump_file_rows,
    market_response,
    payment_legs,
    stored_block,
    stored_tx,
    tx_page,
    tx_record,
)
from tests.support import write_dataset

SYMBOLS = ["BTC"] * 6 + ["ETH", "ETH", "DOGE", "btc", "BTC ", "", "TEST", "NEW", None]
TIMES = [
    None,
    datetime(2009, 12, 31, 23, 59, 59, 999999),
    datetime(2010, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 12, 31, 23),
    datetime(2024, 1, 7, 23),
    datetime(2024, 1, 14),
    datetime(2024, 1, 14, 0, 0, 0, 500000),
    datetime(2024, 1, 20, 8),
    datetime(2029, 1, 31, 23),
    datetime(2029, 2, 1),
]
LOAD_TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 1, 15),
    datetime(2024, 1, 16),
    datetime(2024, 1, 16, 0, 0, 0, 1),
    datetime(2024, 1, 30),
    datetime(2024, 1, 31, 12, 0, 0, 250000),
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "-3.50", "0.01", "0.01", "0.07", "2", "2", "9999999999.99"]),
]
PRICES = [
    None,
    *map(
        Decimal, ["0", "-1", "0.000000000000000123", "1", "1", "2.5", "70000000000.5"]
    ),
]


def write_edge_case_dataset(folder, seed=7):
    choice = random.Random(seed).choice
    return write_dataset(
        folder,
        coins=[
            *CHAINS,
            ("ZZ", "Żółw", ' a,"b"\\ '),
            ("AA", "ŻÓŁW", ""),
            ("PEG", " Peg", "line\nbreak"),
        ],
        stored_blocks=[
            stored_block(1),
            stored_block(2),
            stored_block(1, coin_symbol="ETH", hash="eth-1"),
        ],
        stored_transactions=[
            stored_tx(5, "old", 1),
            stored_tx(9, "kept", 1),
            stored_tx(7, "unseen", 2),
        ],
        stored_quotes=_stored_quotes(choice),
        chain_responses=_with_duplicates(_chain_responses()),
        chain_requests=_with_duplicates(
            [
                (1, 7),
                (3, 7),
                (4, 1),
                (5, 8),
                (6, 1),
                (7, None),
                (13, 9),
                (14, 9),
                (16, 1),
            ]
        ),
        market_responses=_with_duplicates(_market_responses()),
        dump_lines=_dump_lines(),
        raw_blocks=_with_duplicates(_raw_blocks(choice)),
        raw_transactions=_with_duplicates(_raw_transactions(choice)),
        raw_quotes=_with_duplicates(_raw_quotes(choice)),
        raw_legs=_with_duplicates(_legs(choice)),
    )


def _with_duplicates(rows):
    return rows + rows[::3]


def _chain_responses():
    def load_time_plus(minutes, seconds=0):
        return DEFAULT_LOADED_AT + timedelta(minutes=minutes, seconds=seconds)

    return [
        tx_page(1, tx_record("too-early", 3)),
        blocks_page(
            2,
            block_record(3),
            block_record(3, hash="rival", guessed_miner=None, size="12.5"),
            7,
            None,
        ),
        tx_page(
            3,
            tx_record("a", 3),
            tx_record("old", 3, time="2023-12-01 00:00:00"),
            {},
            loaded_at=load_time_plus(10),
        ),
        blocks_page(
            4,
            block_record(4),
            block_record(5, hash="block-1"),
            loaded_at=load_time_plus(10, 1),
        ),
        tx_page(5, tx_record("b", 3), tx_record("c", 4), loaded_at=load_time_plus(20)),
        blocks_page(6, block_record(6, hash="block-4"), request_date="2024-01-27"),
        blocks_page(
            7,
            block_record("junk", difficulty="1e3", fee_total=True),
            request_date="2023-11-01",
        ),
        tx_page(
            8,
            tx_record("a", "abc", input_count=2.9, output_count="2.9"),
            coin="Bitcoin",
        ),
        tx_page(
            9, tx_record("a", 1, fee_usd=" 1.005 ", is_coinbase=True), coin="ETHEREUM"
        ),
        blocks_page(
            10,
            block_record(9, hash="other"),
            coin="litecoin",
            request_date="2024-02-30",
        ),
        tx_page(
            11,
            tx_record("h" * 65, 1),
            tx_record("d", 1, time="2024-02-30 00:00:00", output_total=10**20),
        ),
        tx_page(12, tx_record("é" * 64, 1, size=2**31), request_date="2024-01-05"),
        tx_page(13, tx_record("e", 1), status=429, loaded_at=load_time_plus(31)),
        tx_page(14, tx_record("f", 1, is_coinbase=1), tx_record(ABSENT, 1)),
        blocks_page(15, block_record(11, guessed_miner="m" * 256), status=399),
        chain_response(16, "blocks", '{"data": {"id": 1}}'),
        chain_response(17, "blocks", '{"data": [{"id": 1', status=None),
        chain_response(18, "transactions", None),
        chain_response(19, "mempool", [{"hash": "x"}]),
    ]


def _market_responses():
    return [
        market_response(1, price="1.5e-7"),
        market_response(2, price='"2.50"', volume="0", coin="BITCOIN"),
        market_response(3, price="true"),
        market_response(4, cap="1e20", coin="ethereum"),
        market_response(5, coin="żółw", request_date="05-01-2024"),
        market_response(6, coin="bitcoin ", status=500),
        market_response(7, request_date="31-11-2023"),
        market_response(8, request_date="5-1-2024"),
        market_response(9, body='{"market_data": []}'),
        market_response(
            10, body="<html>", loaded_at=DEFAULT_LOADED_AT + timedelta(hours=3)
        ),
        market_response(11, price="-4", request_date="02-01-2024"),
        market_response(12, status=429),
    ]


def _dump_lines():
    header = "block_id\thash\ttime\tis_coinbase\tinput_total\toutput_total\tfee\toutput_total_usd\tfee_usd\tsize"
    noon = "2024-01-30 12:00:00"
    return [
        *dump_file_rows(
            "bitcoin_transactions_20240130_000.tsv",
            header,
            f"1\tkept\t{noon}\t0\t9007199254740995\t9007199254740993\t1\t0.995\t1e0\t7",
            f'1\t"a\t""b"""\t"{noon}"\tFALSE\t 5 \t3\t2\t\t\t',
            "",
            f'2\t"open\t{noon}\tyes\t1\t1\t1\t1\t1\t1\textra',
            f"\tno-block\t{noon}",
            f"8\tfar\t {noon}\t1\t\t\t\tn/a\t1\t12.5",
            " ",
            f"1\tnew\t{noon}\t\t\t\t\t1\t1\t99999999999",
        ),
        *dump_file_rows(
            "bitcoin_x y+%41.tsv",
            "hash\tunknown\ttime\thash\tblock_id",
            f"x\t?\t{noon}\tnew\t2",
            "short",
        ),
        *dump_file_rows(
            "Ethereum_1.tsv",
            '"hash"\tblock_id\ttime',
            f"new\t1\t{noon}",
            f"new\t1\t{noon}",
        ),
        *dump_file_rows("other.tsv", "hash"),
        *dump_file_rows("_x.tsv", "hash\tsize", "bare\rreturn\t1", "ends in one\r"),
        *dump_file_rows(".x.tsv", "hash", "hidden"),
        *dump_file_rows("%5Fx.tsv", "hash", "looks escaped"),
        *dump_file_rows("bitcoin_notes.txt", header, "1\tignored"),
    ]


def _raw_blocks(choice):
    heights = [None, -2, -1, 0, 1, 2, 3, 5, 262143, 262144, 262146, 2**40, 2**40 + 1]
    return [
        (
            seq * 100_003,
            choice(heights),
            choice(SYMBOLS),
            choice([None, "", "0" * 64, "h1", "H1", f"h{seq}"]),
            choice(TIMES),
            choice([None, 0, 1, 2, 3]),
            choice([None, 0, 500, 90_000]),
            choice([None, Decimal("0.00000001"), Decimal(10**15)]),
            choice([None, "", " ", "Unknown", "Pool", " POOL ", "Ünë"]),
            choice(AMOUNTS),
            choice(LOAD_TIMES),
        )
        for seq in range(90)
    ]


def _raw_transactions(choice):
    hashes = [
        None,
        "",
        "0" * 64,
        "a" * 64,
        " 0X" + "A" * 64,
        "a" * 64 + "\n",
        "é",
        "\U0001f600",
        "\uffee",
    ]
    return [
        (
            seq * 100_003 - 5_000_000,
            choice(hashes + [f"{seq:064x}"] * 12),
            choice(SYMBOLS),
            choice([None, 1, 1, 1, 2, 3, 4, 2**40]),
            choice(TIMES),
            choice(AMOUNTS),
            choice(AMOUNTS),
            choice([None, 0, 1, 2, 40]),
            choice([None, -1, 1, 2, 300]),
            choice([None, 0, 3, 200, 200, 2**31 - 1]),
            choice([None, True, False, False, False]),
            choice(LOAD_TIMES),
        )
        for seq in range(600)
    ]


def _raw_quotes(choice):
    ids = [
        None,
        "",
        "test",
        "bitcoin",
        "bitcoin",
        "BITCOIN",
        "bitcoin ",
        "żółw",
        "ethereum",
        " peg",
    ]
    days = [
        None,
        date(2009, 12, 31),
        date(2024, 1, 14),
        date(2024, 1, 14),
        date(2024, 1, 20),
        date(2029, 2, 1),
    ]
    return [
        (
            seq * 20_011,
            choice(ids),
            choice(days),
            choice(PRICES[:1] + PRICES[2:6]),
            None,
            Decimal(3),
            choice(LOAD_TIMES),
        )
        for seq in range(300)
    ]


def _stored_quotes(choice):
    days = [
        date(2023, 11, 20) + timedelta(offset)
        for offset in range(70)
        if offset not in (9, 30, 31)
    ]
    volatile_quotes = [
        (
            symbol,
            day,
            choice(PRICES[:3] + [scale * step for step in range(90, 120)]),
            None,
            choice(PRICES),
        )
        for symbol, scale in (
            ("BTC", Decimal(300)),
            ("ETH", Decimal(9)),
            ("ZZ", Decimal("1e-16")),
        )
        for day in days
    ]
    pegged_quotes = [
        (symbol, day, Decimal("1.1"), None, Decimal(1))
        for symbol in ("DOGE", "PEG")
        for day in days
    ]
    return [*volatile_quotes, *pegged_quotes, ("AA", days[0], Decimal(0), None, None)]


def _legs(choice):
    addresses = [
        None,
        "",
        "hub",
        "hub",
        "é",
        "\U0001f600",
        "\uffee",
        *(f"addr{n}" for n in range(60)),
    ]
    return [
        leg
        for tx_index in range(60)
        for leg in payment_legs(
            f"tx{tx_index % 50}",
            [choice(addresses) for _ in range(choice([0, 1, 1, 1, 2, 2, 3]))],
            [choice(addresses) for _ in range(choice([0, 1, 2]))],
            choice(["BTC", "BTC", "ETH"]),
            choice(TIMES),
        )
    ]
