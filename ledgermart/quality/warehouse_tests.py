"""Data quality checks on a persisted warehouse: source tables, source freshness and the latest star schema build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgermart.ingest.load_log import LoadLog
from ledgermart.models import staging
from ledgermart.models.star import STAR_MODELS
from ledgermart.models.star_tables import built_models
from ledgermart.operators.rows import create_empty_df, union_all
from ledgermart.quality.data_tests import DataTest, get_required_models
from ledgermart.quality.monitoring import (
    FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
    evaluate_freshness,
)
from ledgermart.quality.runner import load_available_models, run_tests
from ledgermart.quality.suites import WAREHOUSE_TESTS
from ledgermart.schemas import BLOCK_FEED, MARKET_FEED, TRANSACTION_FEED
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import Warehouse

# Maps each source table's name in the tests to the feed that populates it.
_SOURCE_FEEDS = {
    "raw_blocks": BLOCK_FEED,
    "raw_transactions": TRANSACTION_FEED,
    "raw_quotes": MARKET_FEED,
}
_REPORT_COLUMNS = {
    "table_name": "string",
    "test_kind": "string",
    "column_name": "string",
    "failures": "bigint",
    "max_loaded_at": "timestamp_ntz",
    "age_seconds": "bigint",
    "status": "string",
}


def check_warehouse(
    warehouse: Warehouse,
    check_time: datetime,
    tests: Sequence[DataTest] = WAREHOUSE_TESTS,
    thresholds: Mapping[str, FreshnessThresholds] = FRESHNESS_THRESHOLDS,
) -> tuple[DataFrame, bool]:
    """Run the tests and return a report with one row per test, plus a flag that is True if none failed or errored.

    No models are rebuilt, and a test that cannot run is reported as ERROR. Each tested source listed in
    ``thresholds`` also gets a freshness check based on when its latest loaded response landed. Failed and
    rejected responses do not count toward freshness.
    """
    spark = warehouse.spark
    models = load_available_models(
        spark,
        get_required_models(tests, [*_SOURCE_FEEDS, *STAR_MODELS]),
        partial(_read_source_or_model, warehouse),
    )
    test_results = (
        run_tests(spark, models, tests)
        .report()
        .withColumnRenamed("model_name", "table_name")
    )
    freshness_results = [
        evaluate_freshness(
            LoadLog(warehouse, feed).read().where("verdict = 'loaded'"),
            thresholds[name],
            [check_time],
        ).selectExpr(
            f"'{name}' AS table_name",
            "'freshness' AS test_kind",
            "'loaded_at' AS column_name",
            "*",
        )
        for name, feed in _SOURCE_FEEDS.items()
        if name in thresholds and any(test.model == name for test in tests)
    ]
    report = materialize(
        union_all(
            [create_empty_df(spark, _REPORT_COLUMNS), test_results, *freshness_results]
        ).select(*_REPORT_COLUMNS)
    )
    return report, report.where("status IN ('FAIL', 'ERROR')").isEmpty()


def _read_source_or_model(warehouse: Warehouse, name: str) -> DataFrame:
    source_readers = {
        "raw_blocks": lambda: staging.conform_blocks(warehouse.blocks.read()),
        "raw_transactions": lambda: staging.conform_transactions(
            warehouse.transactions.read()
        ),
        "raw_quotes": lambda: staging.conform_quotes(
            warehouse.quotes.read(), warehouse.coins.read()
        ),
    }
    return (
        source_readers[name]()
        if name in source_readers
        else built_models(warehouse, [name])[name]
    )
