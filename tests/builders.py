"""Builders for input rows. All hashes, names, addresses and amounts are synthetic test data."""

import json
from datetime import datetime
from decimal import Decimal

DEFAULT_EVENT_TIME = datetime(2024, 1, 30, 12)
DEFAULT_LOADED_AT = datetime(2024, 1, 31, 1)
ABSENT = object()

CHAINS = [
    ("BTC", "Bitcoin", None),
    ("ETH", "Ethereum", None),
    ("DOGE", "Dogecoin", None),
]


def block_record(height, **fields):
    return _drop_absent_fields(
        {
            "id": height,
            "hash": f"block-{height}",
            "time": str(DEFAULT_EVENT_TIME),
            "size": 2048,
            **fields,
        }
    )


def tx_record(tx_hash, height, **fields):
    return _drop_absent_fields(
        {
            "block_id": height,
            "hash": tx_hash,
            "time": str(DEFAULT_EVENT_TIME),
            "output_total_usd": 10,
            **fields,
        }
    )


def chain_response(seq, feed, records, **fields):
    """Build a chain response. A list of ``records`` becomes the JSON ``data`` array; anything else is the raw body."""
    body = json.dumps({"data": records}) if isinstance(records, list) else records
    request = {
        "response_seq": seq,
        "feed": feed,
        "coin": "bitcoin",
        "request_date": "2024-01-30",
    }
    return {
        **request,
        "status": 200,
        "loaded_at": DEFAULT_LOADED_AT,
        "body": body,
        **fields,
    }


def blocks_page(seq, *records, **fields):
    return chain_response(seq, "blocks", list(records), **fields)


def tx_page(seq, *records, **fields):
    return chain_response(seq, "transactions", list(records), **fields)


def market_response(seq, price="1", volume="2", cap="3", **fields):
    """Build a market response with ``price``, ``volume`` and ``cap`` inserted verbatim into the JSON body."""
    body = (
        f'{{"market_data": {{"current_price": {{"usd": {price}}}, "total_volume": {{"usd": {volume}}},'
        f' "market_cap": {{"usd": {cap}}}}}}}'
    )
    request = {"response_seq": seq, "coin": "bitcoin", "request_date": "30-01-2024"}
    return {
        **request,
        "status": 200,
        "loaded_at": DEFAULT_LOADED_AT,
        "body": body,
        **fields,
    }


def stored_block(height, **fields):
    amounts = dict.fromkeys(
        ["output_btc", "output_usd", "fee_btc", "fee_usd", "size_kb"], Decimal(1)
    )
    key = {"block_id": height, "coin_symbol": "BTC"}
    return {
        **key,
        "hash": f"block-{height}",
        "time_utc": DEFAULT_EVENT_TIME,
        "transaction_count": 1,
        **amounts,
        **fields,
    }


def stored_tx(tx_id, tx_hash, height, **fields):
    amounts = dict.fromkeys(
        ["output_btc", "output_usd", "transaction_fee_usd"], Decimal(1)
    )
    key = {
        "id": tx_id,
        "coin_symbol": "BTC",
        "transaction_hash": tx_hash,
        "block_height": height,
    }
    return {
        **key,
        "input_count": 1,
        "output_count": 1,
        "time_utc": DEFAULT_EVENT_TIME,
        "is_coinbase": False,
        **amounts,
        **fields,
    }


def raw_block(seq, height, **fields):
    key = {
        "ingest_seq": seq,
        "block_id": height,
        "coin_symbol": "BTC",
        "block_hash": f"block-{height}",
    }
    metrics = {
        "transaction_count": 2,
        "size_bytes": 900,
        "difficulty": Decimal(5),
        "fee_usd": Decimal(2),
    }
    return {
        **key,
        "block_time": DEFAULT_EVENT_TIME,
        **metrics,
        "guessed_miner": "Pool",
        "loaded_at": DEFAULT_LOADED_AT,
        **fields,
    }


def raw_tx(seq, tx_hash, **fields):
    key = {
        "ingest_seq": seq,
        "tx_hash": tx_hash,
        "coin_symbol": "BTC",
        "block_id": 1,
        "tx_time": DEFAULT_EVENT_TIME,
    }
    attributes = {
        "input_count": 1,
        "output_count": 2,
        "size_bytes": 200,
        "is_coinbase": False,
    }
    return {
        **key,
        "fee_usd": Decimal(1),
        "output_total_usd": Decimal(10),
        **attributes,
        "loaded_at": DEFAULT_LOADED_AT,
        **fields,
    }


def payment_legs(tx_hash, inputs, outputs, coin="BTC", time=DEFAULT_EVENT_TIME):
    """Build the input and output legs of one transaction."""
    sides = ((True, inputs), (False, outputs))
    return [
        (tx_hash, coin, is_input, index, address, Decimal(100), time)
        for is_input, addresses in sides
        for index, address in enumerate(addresses)
    ]


def dump_file_rows(file_name, *lines):
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def _drop_absent_fields(record):
    return {name: value for name, value in record.items() if value is not ABSENT}
