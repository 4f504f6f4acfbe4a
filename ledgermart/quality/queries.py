"""Data tests, monitoring reports and reconciliations on a dataset directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgermart.defaults import FIRST_ACTIVE_DAY, FRESHNESS_CHECK_TIMES, LAST_ACTIVE_DAY
from ledgermart.functions.coins import CHAIN_COINS, known_chain_symbol
from ledgermart.models.facts import with_transaction_pk
from ledgermart.models.staging import get_current_blocks, get_current_transactions
from ledgermart.models.star import StarSchema
from ledgermart.models.typed_dumps import TypedDumpTable
from ledgermart.operators.rows import union_all, union_with_label
from ledgermart.quality import listings, monitoring, reconcile, suites
from ledgermart.quality.data_tests import DataTest, get_required_models, select_tests
from ledgermart.quality.runner import inspect_test, run_dataset_tests, run_star_tests
from ledgermart.schemas import DATASET_TABLES
from ledgermart.sources.dataset import read_table, read_tables
from ledgermart.sources.dumps import parse_dump_lines
from ledgermart.sources.warehouse import Warehouse

Tests = Sequence[DataTest]


def run_source_tests(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Run the uniqueness and not-null tests for one or all sources and report each test's failure count and status."""
    report_df = run_dataset_tests(
        spark, data_dir, select_tests(suites.SOURCE_TESTS, source)
    ).report()
    return report_df.select(
        col("model_name").alias("table_name"),
        "column_name",
        "test_kind",
        "failures",
        "status",
    )


def quality_report(
    spark: SparkSession, data_dir: str, model: str | None = None, tag: str | None = None
) -> DataFrame:
    """Run the star schema tests, optionally filtered by model or tag, and report their failure counts and statuses."""
    return run_star_tests(
        StarSchema.of_dataset(spark, data_dir),
        select_tests(suites.STAR_TESTS, model, tag),
    ).report()


def check_singular(
    spark: SparkSession, data_dir: str, test: DataTest = suites.NO_NEGATIVE_VALUE_TEST
) -> DataFrame:
    """Return the failing rows of a SQL test on the ``current_transactions`` view. It passes if there are none."""
    transactions = with_transaction_pk(
        StarSchema.of_dataset(spark, data_dir).transactions()
    )
    _, failures_df = inspect_test({"current_transactions": transactions}, test)
    return failures_df


def check_not_null(
    spark: SparkSession, data_dir: str, tests: Tests = suites.NOT_NULL_TESTS
) -> DataFrame:
    """List the nulls in required source columns."""
    failures_df = listings.find_failing_records(
        _read_tables_under_test(spark, data_dir, tests), tests, "column_name"
    )
    return failures_df.select("table_name", "ingest_seq", "column_name", "row_count")


def check_expression(
    spark: SparkSession, data_dir: str, tests: Tests = suites.EXPRESSION_TESTS
) -> DataFrame:
    """List the source rows that violate an expression rule."""
    failures_df = listings.find_failing_records(
        _read_tables_under_test(spark, data_dir, tests), tests, "rule_name"
    )
    return failures_df.select("rule_name", "table_name", "ingest_seq", "row_count")


def check_accepted_values(
    spark: SparkSession, data_dir: str, tests: Tests = suites.ACCEPTED_SYMBOL_TESTS
) -> DataFrame:
    """Return the coin symbols that are not in the accepted list, with their row counts."""
    return listings.find_failing_values(
        _read_tables_under_test(spark, data_dir, tests), tests, "coin_symbol"
    ).drop("column_name")


def check_not_accepted_values(
    spark: SparkSession, data_dir: str, tests: Tests = suites.NO_PLACEHOLDER_TESTS
) -> DataFrame:
    """Return the placeholder values found in the sources, with their row counts."""
    return listings.find_failing_values(
        _read_tables_under_test(spark, data_dir, tests), tests, "forbidden_value"
    )


def check_relationships(
    spark: SparkSession, data_dir: str, tests: Tests = suites.SOURCE_RELATIONSHIP_TESTS
) -> DataFrame:
    """List the source rows that reference a missing block or coin."""
    return listings.find_orphaned_records(
        _read_tables_under_test(spark, data_dir, tests), tests
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate block heights, block hashes and transaction hashes."""
    unique_columns = {
        "raw_blocks": ["block_id", "block_hash"],
        "raw_transactions": ["tx_hash"],
    }
    sources = _read_tables_by_name(spark, data_dir, unique_columns)
    return union_with_label(
        "table_name",
        {
            name: listings.find_duplicate_values(sources[name], unique_columns[name])
            for name in sources
        },
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate source keys, distinguishing identical reloads from conflicting versions."""
    key_columns = {
        "raw_blocks": ("coin_symbol", "block_id"),
        "raw_transactions": ("coin_symbol", "tx_hash"),
        "raw_quotes": ("coin_id", "price_date"),
    }
    sources = _read_tables_by_name(spark, data_dir, key_columns)
    return union_with_label(
        "table_name",
        {
            name: listings.find_duplicate_keys(sources[name], *key_columns[name])
            for name in key_columns
        },
    )


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mart's row count with its source's to detect dropped or duplicated rows."""
    star = StarSchema.of_dataset(spark, data_dir)
    source_by_model = {
        "fct_transactions_star": "raw_transactions",
        "dim_block": "raw_blocks",
        "fct_daily_market_summary": "raw_quotes",
    }
    return union_all(
        monitoring.compare_row_counts(
            read_table(spark, data_dir, source), star.model(model)
        ).select(lit(model).alias("model_name"), lit(source).alias("source_name"), "*")
        for model, source in source_by_model.items()
    )


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Report the freshness of the block and quote sources at each check time."""
    freshness_by_source = {
        name: monitoring.evaluate_freshness(
            read_table(spark, data_dir, name), thresholds, check_times
        )
        for name, thresholds in monitoring.FRESHNESS_THRESHOLDS.items()
    }
    return union_with_label("table_name", freshness_by_source)


def check_row_count(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_ACTIVE_DAY,
    last_day: date = LAST_ACTIVE_DAY,
    coin_symbols: Sequence[str] = CHAIN_COINS,
) -> DataFrame:
    """Check that each source meets its minimum row count per coin and day."""
    sources = _read_tables_by_name(spark, data_dir, monitoring.MIN_DAILY_ROWS)
    sources["raw_quotes"] = sources["raw_quotes"].withColumn(
        "coin_symbol", known_chain_symbol(col("coin_id"))
    )
    return monitoring.check_daily_volume(
        sources, monitoring.MIN_DAILY_ROWS, coin_symbols, first_day, last_day
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of days between event date and load date for each source."""
    return monitoring.compute_arrival_lag(
        _read_tables_by_name(spark, data_dir, monitoring.EVENT_TIME_COLUMNS)
    )


def block_height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of block heights that were never loaded."""
    raw_blocks, coins = read_tables(spark, data_dir, "raw_blocks", "coins")
    return monitoring.find_height_gaps(get_current_blocks(raw_blocks), coins)


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of ``raw_transactions``."""
    return monitoring.profile_columns(read_table(spark, data_dir, "raw_transactions"))


def check_value_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump transactions whose inputs do not equal their outputs plus the fee."""
    return reconcile.find_unbalanced_transactions(
        parse_dump_lines(read_table(spark, data_dir, "dump_lines"))
    )


def reconcile_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each block's declared transaction count and fees against its loaded transactions."""
    raw_blocks, raw_transactions = read_tables(
        spark, data_dir, "raw_blocks", "raw_transactions"
    )
    return reconcile.reconcile_blocks_with_transactions(
        get_current_blocks(raw_blocks), get_current_transactions(raw_transactions)
    )


def reconcile_dump_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that differ between the dumps and the stored table, or are missing from either."""
    staging_table = TypedDumpTable(Warehouse.temporary(spark))
    staging_table.add(parse_dump_lines(read_table(spark, data_dir, "dump_lines")))
    return reconcile.find_dump_store_mismatches(
        staging_table.rows(), read_table(spark, data_dir, "stored_transactions")
    )


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def _read_tables_under_test(
    spark: SparkSession, data_dir: str, tests: Tests
) -> dict[str, DataFrame]:
    return _read_tables_by_name(
        spark, data_dir, get_required_models(tests, DATASET_TABLES)
    )
