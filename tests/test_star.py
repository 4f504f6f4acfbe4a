"""Tests for the materialized star schema: daily incremental updates, data quality checks and atomic publishing."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from ledgermart.ingest.loader import load_chain, load_market
from ledgermart.models.star import STAR_MODELS
from ledgermart.quality.data_tests import select_tests
from ledgermart.quality.suites import WAREHOUSE_TESTS
from ledgermart.quality.warehouse_tests import check_warehouse
from ledgermart.schemas import CHAIN_RESPONSES, COINS, MARKET_RESPONSES
from ledgermart.sources.table import day_of_folder
from tests.builders import (
    DEFAULT_LOADED_AT,
    block_record,
    blocks_page,
)
from tests.support import create_df, collect_sorted_rows

RUN_DATE = date(2024, 1, 31)
PREVIOUS_DATE = date(2024, 1, 30)


def noon_timestamp(day):
    return f"2024-01-{day:02} 12:00:00"


def get_rewritten_days(before, after):
    return {
        name: {day_of_folder(folder) for folder in before[name] ^ after[name]}
        for name in STAR_MODELS[2:]
    }


def test_freshness_ignores_rejected_responses_and_unbuilt_star_reports_error(
    spark, warehouse
):
    next_loaded_at = DEFAULT_LOADED_AT + timedelta(days=1)
    pages = [
        blocks_page(1, block_record(1)),
        blocks_page(2, block_record(2, time="never"), loaded_at=next_loaded_at),
    ]
    load_chain(create_df(spark, pages, CHAIN_RESPONSES), warehouse.initialize())
    block_tests = select_tests(WAREHOUSE_TESTS, "raw_blocks")
    report_df, passed = check_warehouse(
        warehouse, next_loaded_at + timedelta(seconds=1), block_tests
    )
    assert passed and collect_sorted_rows(
        report_df, "test_kind", "failures", "age_seconds", "status"
    ) == [
        ("freshness", None, 86_401, "WARN"),
        ("not_null", 0, None, "PASS"),
        ("unique", 0, None, "PASS"),
    ]
    report_df, passed = check_warehouse(
        warehouse, next_loaded_at, select_tests(WAREHOUSE_TESTS, "dim_date")
    )
    assert not passed and collect_sorted_rows(report_df, "table_name", "status") == [
        ("dim_date", "ERROR")
    ]


def reference_totals(models):
    def to_numeric(value):
        if isinstance(value, datetime):
            return Decimal(
                (value - datetime(1970, 1, 1)) // timedelta.resolution
            ).scaleb(-6)
        if isinstance(value, date):
            return (value - date(1970, 1, 1)).days
        return len(value) if isinstance(value, str) else value

    for name, df in models.items():
        rows = df.collect()
        values_by_column = defaultdict(list)
        for row in rows:
            for column, value in row.asDict().items():
                values_by_column[column] += [] if value is None else [to_numeric(value)]
        for column, dtype in df.dtypes:
            with localcontext(prec=60):
                total = Decimal(sum(values_by_column[column])).quantize(
                    Decimal("1e-8"), ROUND_HALF_UP
                )
            has_total = values_by_column[column] and dtype != "double"
            yield name, column, len(rows), len(rows) - len(values_by_column[column]), (
                total if has_total else None
            )
