"""Fuzz tests that check parsing of synthetic valid and malformed text against Python's json and csv modules."""

import csv
import io
import json
import random
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal

from ledgermart.ingest.normalize import normalize_blocks
from ledgermart.schemas import CHAIN_RESPONSES, DUMP_LINES
from ledgermart.sources.dumps import parse_dump_lines
from ledgermart.sources.responses import summarize_chain_responses
from tests.builders import chain_response, dump_file_rows
from tests.support import assert_same_rows, create_df, collect_sorted_rows

HIGH_PRECISION_CONTEXT = Context(prec=400, traps=[])
FRAGMENTS = [
    '"',
    "\\",
    "\\u0041",
    ":",
    ",",
    " ",
    "\t",
    "%",
    "%N",
    "+",
    "1e5",
    "7",
    "a",
    "é",
    "矿",
    "}",
    "]",
    "true",
]


def random_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))


def random_value(rng):
    def random_digits():
        return str(rng.randrange(10 ** rng.choice([1, 3, 9, 19, 21, 45])))

    number = (
        rng.choice(["", "-"])
        + random_digits()
        + rng.choice(["", f".{random_digits()}"])
    )
    number += rng.choice(["", "", f"e{rng.randrange(-50, 30)}", "E+2"])
    text = json.dumps(random_text(rng), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [
            number,
            number,
            f'"{number}"',
            f'" {number} "',
            text,
            text,
            "true",
            "null",
            f"[{number}]",
        ]
    )


def random_body(rng):
    fields = rng.choices(
        ["id", "hash", "output_total", "output_total_usd", "size", random_text(rng)],
        k=6,
    )
    key_separator = rng.choice([":", " : ", "\n:\t"])
    record = (
        "{"
        + ",".join(
            f"{json.dumps(name)}{key_separator}{random_value(rng)}" for name in fields
        )
        + "}"
    )
    body = f'{{"data": [{random_value(rng)}, {record}]}}'
    offset = rng.randrange(len(body) + 1)
    return rng.choice(
        [
            body,
            body,
            body[:offset],
            body[:offset] + rng.choice(FRAGMENTS) + body[offset:],
        ]
    )


def reference_parse_number(value, whole=False):
    pattern = r" *[+-]?\d+ *" if whole else r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    if isinstance(value, str) and re.fullmatch(pattern, value):
        return HIGH_PRECISION_CONTEXT.create_decimal(value.strip())
    return Decimal(value) if isinstance(value, bool | Decimal) else None


def round_or_null_on_overflow(number, scale, limit, rounding=ROUND_HALF_UP):
    if number is None or number.copy_abs() > 2 * limit:
        return None
    rounded = number.quantize(
        Decimal(1).scaleb(-scale), rounding, HIGH_PRECISION_CONTEXT
    )
    return rounded if -limit < rounded < limit else None


def reference_parse_block(record):
    output_total, output_usd, size_bytes = (
        reference_parse_number(record.get(name))
        for name in ("output_total", "output_total_usd", "size")
    )
    return (
        round_or_null_on_overflow(
            reference_parse_number(record.get("id"), whole=True) or Decimal(0),
            0,
            2**63,
            ROUND_DOWN,
        ),
        record["hash"] if isinstance(record.get("hash"), str) else None,
        round_or_null_on_overflow(
            HIGH_PRECISION_CONTEXT.divide(output_total or 0, 10**8), 8, 10**12
        ),
        round_or_null_on_overflow(output_usd or Decimal(0), 2, 10**18),
        round_or_null_on_overflow(
            HIGH_PRECISION_CONTEXT.divide(size_bytes or 0, 1024), 3, 10**7
        ),
        round_or_null_on_overflow(size_bytes, 0, 2**63, ROUND_DOWN),
    )


def test_json_parsing_matches_reference_parser(spark):
    rng = random.Random(0)
    bodies = [random_body(rng) for _ in range(6000)]
    malformed_seqs, expected = [], []
    for seq, body in enumerate(bodies):
        try:
            data = json.loads(
                body,
                parse_float=HIGH_PRECISION_CONTEXT.create_decimal,
                parse_int=Decimal,
            ).get("data", [])
        except ValueError:
            malformed_seqs.append((seq,))
        else:
            expected += [
                (seq, *reference_parse_block(record))
                for record in data
                if isinstance(record, dict)
            ]
    responses_df = create_df(
        spark,
        [chain_response(seq, "blocks", body) for seq, body in enumerate(bodies)],
        CHAIN_RESPONSES,
    )
    assert (
        collect_sorted_rows(
            summarize_chain_responses(responses_df).where("outcome = 'bad_json'"),
            "response_seq",
        )
        == malformed_seqs
    )
    columns = [
        "response_seq",
        "block_id",
        "hash",
        "output_btc",
        "output_usd",
        "size_kb",
        "size_bytes",
    ]
    assert_same_rows(
        collect_sorted_rows(normalize_blocks(responses_df), *columns), expected
    )


def test_quoted_dump_fields_round_trip(spark):
    rng = random.Random(0)
    rows = [[random_text(rng) for _ in range(3)] for _ in range(3000)]
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer,
            delimiter="\t",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(row)
    lines_df = create_df(
        spark,
        dump_file_rows(
            "random.tsv", "time\tfee\thash", *buffer.getvalue().splitlines()
        ),
        DUMP_LINES,
    )
    parsed_rows = collect_sorted_rows(
        parse_dump_lines(lines_df), "line_no", "time", "fee", "hash"
    )
    assert [list(row[1:]) for row in parsed_rows] == rows
