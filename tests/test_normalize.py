"""Tests for parsing provider JSON. The malformed bodies and invalid values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgermart.ingest.normalize import (
    normalize_blocks,
    normalize_market,
    normalize_transactions,
)
from ledgermart.schemas import CHAIN_RESPONSES, COINS, MARKET_RESPONSES
from ledgermart.sources.responses import summarize_chain_responses
from tests.builders import CHAINS, chain_response, market_response
from tests.support import create_df, collect_sorted_rows

BLOCK_CASES = {
    ("id", "block_id"): {
        "null": 0,
        "12.7": 12,
        "-12.7": -12,
        "0.99999999999999999999999": 0,
        "1.5e3": 1500,
        '"12.7"': 0,
        '" +12 "': 12,
        '"12\\n"': 0,
        '"1e3"': 0,
        '"١٢"': 0,
        "true": 1,
        '"true"': 0,
        '"%N5"': 0,
        '"N5"': 0,
        "[1]": 0,
        "{}": 0,
        "9223372036854775807": 2**63 - 1,
        "9.223372036854775807e18": 2**63 - 1,
        "9223372036854775808": None,
        "1e400": None,
    },
    ("output_total", "output_btc"): {
        "1": Decimal("0.00000001"),
        "0.5": Decimal("0.00000001"),
        "9007199254740993": Decimal("90071992.54740993"),
        "99999999999999999999": Decimal("999999999999.99999999"),
        "99999999999999999999.5": None,
        "1" * 50: None,
        '"NaN"': 0,
        '"1d"': 0,
    },
    ("output_total_usd", "output_usd"): {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "2.82879384806159e17": Decimal("282879384806159000"),
        '"1E+2"': Decimal(100),
        '".5"': Decimal("0.5"),
        '"-5.e1"': -50,
        '"."': 0,
        "0e400": 0,
        "1e-999999999": 0,
        "1e99999999999": None,
    },
    ("size", "size_kb"): {
        "64": Decimal("0.063"),
        "134": Decimal("0.131"),
        '"big"': 0,
        "10240000000": None,
    },
    ("size", "size_bytes"): {
        "64.9": 64,
        '"6.49e1"': 64,
        '"-.5"': 0,
        '"5."': 5,
        '"big"': None,
        "null": None,
    },
    ("hash", "hash"): {
        '" x "': " x ",
        "12": None,
        "1e5": None,
        '"a\\": 1e5,"': 'a": 1e5,',
        '":1e5"': ":1e5",
    },
    ("guessed_miner", "guessed_miner"): {
        "null": None,
        "7": None,
        '""': "",
        '"Żółw + 矿池 \U0001f600"': "Żółw + 矿池 \U0001f600",
        r'"\u017b\ud83d\ude00\u0041\u0025\u002b\n"': "Ż\U0001f600A%+\n",
        r'"\\u017b \\\u017b"': "\\u017b \\Ż",
        '"%N1 100% %41"': "%N1 100% %41",
    },
    ("other", "guessed_miner"): {"1": "Unknown"},
    ("time", "time_utc"): {
        '"2024-02-29 23:59:59"': datetime(2024, 2, 29, 23, 59, 59),
        '"2023-02-29 00:00:00"': None,
        '"2024-01-01 24:00:00"': None,
        '"0000-01-01 00:00:00"': None,
        '"2024-01-01T00:00:00"': None,
        '"2024-01-01 00:00:00 "': None,
        '"2024-01-01"': None,
    },
}


def create_responses_df(spark, feed, bodies):
    return create_df(
        spark,
        [chain_response(seq, feed, body) for seq, body in enumerate(bodies)],
        CHAIN_RESPONSES,
    )


def collect_results_by_case(cases, df, *columns):
    values_by_seq = {
        row[0]: row[1] if len(row) == 2 else row[1:]
        for row in collect_sorted_rows(df, "response_seq", *columns)
    }
    return {case: values_by_seq.get(seq, "no row") for seq, case in enumerate(cases)}


@pytest.mark.parametrize(("field", "column"), BLOCK_CASES)
def test_parses_block_fields_from_exact_json_literals(spark, field, column):
    cases = BLOCK_CASES[field, column]
    responses_df = create_responses_df(
        spark, "blocks", [f'{{"data": [{{"{field}" : {value}}}]}}' for value in cases]
    )
    assert (
        collect_results_by_case(cases, normalize_blocks(responses_df), column) == cases
    )


def test_validates_transaction_block_id_and_coinbase_flag(spark):
    cases = {
        "{}": "no row",
        '{"block_id": null}': "no row",
        '{"block_id": "abc"}': (0, False),
        '{"block_id": 5, "is_coinbase": true}': (5, True),
        '{"block_id": 5, "is_coinbase": "true"}': (5, None),
        '{"block_id": 5, "is_coinbase": null}': (5, None),
        '{"block_id": 5, "block_id": 6}': (6, False),
    }
    responses_df = create_responses_df(
        spark, "transactions", [f'{{"data": [{record}]}}' for record in cases]
    )
    assert (
        collect_results_by_case(
            cases, normalize_transactions(responses_df), "block_height", "is_coinbase"
        )
        == cases
    )


def test_response_body_must_be_single_json_value(spark):
    bad_json = ("bad_json", 0, 0)
    no_data = ("no_data", 0, 0)
    cases = {
        None: bad_json,
        "": bad_json,
        " ": bad_json,
        '{"data": []} x': bad_json,
        '{"data": []}]': bad_json,
        '{"data": []}, "%END"]': bad_json,
        r'{"data": ["\u12"]}': bad_json,
        '{"data": [é]}': bad_json,
        '{"data": []}, {}': bad_json,
        '{"data": []}{"data": []}': bad_json,
        '{"data": [{},]}': bad_json,
        "{'data': []}": bad_json,
        '{"data": [{"id": NaN}]}': bad_json,
        '{"data": [{"id": 01e5}]}': bad_json,
        "[" * 5000: bad_json,
        "null": no_data,
        '"data"': no_data,
        '[{"data": []}]': no_data,
        '{"Data": []}': no_data,
        '{"data": "[{}]"}': no_data,
        '{"data": {"0": {}}}': no_data,
        '\n{ "data" :\r\n[ ] }\t': ("ok", 0, 0),
        '{"data": [{}, null, 1e5, "{}", [{}], {"any_key": 1}]}': ("ok", 6, 2),
    }
    summary_df = summarize_chain_responses(create_responses_df(spark, "blocks", cases))
    assert (
        collect_results_by_case(
            cases, summary_df, "outcome", "element_count", "record_count"
        )
        == cases
    )


def test_price_parsing_preserves_precision_and_rejects_booleans(spark):
    incomplete = ("incomplete", None)
    cases = {
        "0": ("ok", 0),
        "5e-19": ("ok", Decimal("1e-18")),
        "1.23456789012345678901234e5": ("ok", Decimal("123456.789012345678901234")),
        '"2.5e-3"': ("ok", Decimal("0.0025")),
        "1e20": incomplete,
        "true": incomplete,
        "null": incomplete,
        "[1]": incomplete,
    }
    responses_df = create_df(
        spark,
        [market_response(seq, price) for seq, price in enumerate(cases)],
        MARKET_RESPONSES,
    )
    assert (
        collect_results_by_case(
            cases,
            normalize_market(responses_df, create_df(spark, CHAINS, COINS)),
            "outcome",
            "price_usd",
        )
        == cases
    )


def test_large_extra_fields_and_whitespace_do_not_affect_quotes(spark):
    exact_price = "1.234567890123456789012e3"
    body = market_response(0, price=exact_price)["body"]
    bodies = [
        body.replace('"usd":', f'"usd"{" " * 5000}:'),
        f'{{"note": "{"中" * 2_300_000}", {body[1:]}',
        f'{{"notes": ["usd", "\\"{"x" * 21_000_000}"], {body[1:]}',
        f'{{"note": "{"中" * 2_300_000}\\q", {body[1:]}',
    ]
    responses_df = create_df(
        spark,
        [market_response(seq, body=text) for seq, text in enumerate(bodies)],
        MARKET_RESPONSES,
    )
    quotes = collect_sorted_rows(
        normalize_market(responses_df, create_df(spark, CHAINS, COINS)),
        "response_seq",
        "outcome",
        "price_usd",
    )
    assert quotes == [
        *((seq, "ok", Decimal(exact_price)) for seq in range(3)),
        (3, "bad_json", None),
    ]
