"""Tests for declaring, selecting and running data quality tests."""

import pytest

from ledgermart.quality.data_tests import DataTest, select_tests
from ledgermart.quality.queries import quality_report, run_source_tests
from ledgermart.quality.runner import run_tests
from ledgermart.quality.suites import STAR_TESTS
from tests.support import create_df, collect_sorted_rows, write_dataset


@pytest.fixture
def models(spark):
    payments = [
        (1, "BTC", 5),
        (1, "BTC", -5),
        (2, "XYZ", 0),
        (None, None, None),
        (None, "BTC", 1),
    ]
    return {
        "payments": create_df(
            spark, payments, {"id": "int", "coin": "string", "fee": "int"}
        ),
        "listed": create_df(spark, [("BTC",), ("BTC",), (None,)], {"symbol": "string"}),
    }


def test_each_test_kind_counts_failures_and_handles_nulls(spark, models):
    tests = [
        DataTest("payments", "not_null", "id"),
        DataTest("payments", "not_negative", "fee"),
        DataTest("payments", "accepted_values", "coin", values=["BTC"]),
        DataTest("payments", "not_accepted_values", "coin", values=["BTC"]),
        DataTest("payments", "expression", name="paid", sql="fee > 0"),
        DataTest("payments", "unique", ["id", "coin"]),
        DataTest(
            "payments", "relationships", "coin", parent="listed", parent_column="symbol"
        ),
        DataTest(
            "payments",
            "singular",
            name="own",
            sql="SELECT * FROM payments JOIN listed ON coin = symbol",
        ),
    ]
    result = run_tests(spark, models, tests)
    assert [outcome.failures for outcome in result.outcomes] == [2, 1, 1, 3, 2, 1, 1, 6]
    assert not result.passed
    assert run_tests(
        spark, {name: df.limit(0) for name, df in models.items()}, tests
    ).passed


def test_error_in_one_data_test_does_not_block_others(spark, models):
    tests = [
        DataTest("payments", "not_null", "missing_column"),
        DataTest(
            "payments", "expression", name="raises", sql="assert_true(fee > 0) IS NULL"
        ),
        DataTest("missing_model", "unique", "anything"),
        DataTest("payments", "unheard_of", "coin"),
        DataTest("payments", "not_negative", "id"),
    ]
    result = run_tests(spark, models, tests)
    assert collect_sorted_rows(
        result.report(), "column_name", "failures", "status"
    ) == [
        ("anything", None, "ERROR"),
        ("coin", None, "ERROR"),
        ("id", 0, "PASS"),
        ("missing_column", None, "ERROR"),
        ("raises", None, "ERROR"),
    ]
    assert not result.passed


def test_missing_source_affects_only_dependent_tests(spark, tmp_path):
    data_dir = write_dataset(tmp_path)
    (tmp_path / "raw_quotes.parquet").unlink()
    assert set(
        collect_sorted_rows(quality_report(spark, data_dir), "model_name", "status")
    ) == {
        ("dim_block", "PASS"),
        ("fct_transactions_star", "PASS"),
        ("fct_daily_market_summary", "ERROR"),
    }


def test_warning_does_not_fail_run(spark, models):
    result = run_tests(
        spark, models, [DataTest("payments", "not_null", "id", warn_only=True)]
    )
    assert result.passed and result.outcomes[0].status == "WARN"


def test_selects_tests_by_model_and_tag(spark, datasets):
    assert len(select_tests(STAR_TESTS, model="dim_block")) == 3
    assert [test.column for test in select_tests(STAR_TESTS, "dim_block", "links")] == [
        "coin_symbol"
    ]
    with pytest.raises(ValueError, match="no test matches"):
        select_tests(STAR_TESTS, tag="misspelled")
    report_df = run_source_tests(spark, datasets("empty"), source="raw_quotes")
    assert collect_sorted_rows(report_df, "column_name", "status") == [
        ("coin_id", "PASS"),
        ("price_date", "PASS"),
    ]
