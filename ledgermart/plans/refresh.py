"""Full pipeline: ingest both feeds, build the star schema, and release it only if its tests pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, to_json

from ledgermart.functions.aggregates import usd_sum
from ledgermart.ingest.coin_registry import load_coins
from ledgermart.models.star_tables import BUILD, built_models, release_star, update_star
from ledgermart.operators.rows import union_with_label
from ledgermart.plans.feeds import Feeds
from ledgermart.session import run_concurrently
from ledgermart.sources.table import ProgressMarkers
from ledgermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILING_ROWS = "star/failing_rows"
TEST_REPORT = "star/test_report"

# The column summed to produce each fact table's control total.
_CONTROL_TOTALS = {
    "fct_transactions_star": "output_total_usd",
    "fct_daily_block_summary": "total_fees_collected_on_day_usd",
}


def run_refresh(
    feeds: Feeds, coins: DataFrame, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Run all stages and report each model's row count, failed row count, control total and release status.

    Only changed dates are rebuilt. Each table records the inputs it was built from, so a restart
    resumes at the first incomplete table.
    """
    load_coins(coins, warehouse)
    feeds.load(warehouse)
    update_star(warehouse, run_date)

    models = built_models(warehouse)
    report_builders = {
        FAILING_ROWS: partial(_find_failing_rows, models),
        TEST_REPORT: partial(_build_test_report, models),
    }
    _write_stale_models(
        warehouse, report_builders, {"build": warehouse.pointer(BUILD).version()}
    )

    report_df = warehouse.table(TEST_REPORT).read()
    tests_passed = report_df.where("failed_rows > 0").isEmpty()
    if tests_passed:
        release_star(warehouse)
    else:
        log.warning(
            "the star failed its tests and is not released; see the table %s",
            FAILING_ROWS,
        )
    return report_df.withColumn("released", lit(tests_passed))


def _write_stale_models(
    warehouse: Warehouse,
    builders: Mapping[str, Callable[[], DataFrame]],
    markers: ProgressMarkers,
) -> None:
    def write_if_stale(name: str) -> None:
        table = warehouse.table(name)
        if table.snapshot().marks != markers:
            table.replace(builders[name](), marks=markers)

    run_concurrently(
        warehouse.spark, [partial(write_if_stale, name) for name in builders]
    )


def _is_invalid_row(df: DataFrame) -> Column:
    """Return a predicate matching rows with a null key or a negative USD amount."""
    conditions = [
        f"{name} IS NULL" for name in df.columns if name.endswith(("_key", "_pk"))
    ]
    conditions += [f"{name} < 0" for name in df.columns if name.endswith("_usd")]
    return expr(" OR ".join(conditions))


def _find_failing_rows(models: dict[str, DataFrame]) -> DataFrame:
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    failures_by_model = {
        name: df.where(_is_invalid_row(df)).select(row_json)
        for name, df in models.items()
    }
    return union_with_label("model_name", failures_by_model)


def _build_test_report(models: dict[str, DataFrame]) -> DataFrame:
    def summarize_model(name: str) -> DataFrame:
        amount = col(_CONTROL_TOTALS[name]) if name in _CONTROL_TOTALS else lit(None)
        return (
            models[name]
            .withColumn("amount", amount)
            .agg(
                count("*").alias("row_count"),
                count_if(_is_invalid_row(models[name])).alias("failed_rows"),
                usd_sum("amount").alias("usd_total"),
            )
        )

    return union_with_label(
        "model_name", {name: summarize_model(name) for name in models}
    )
