"""Ingestion jobs and reports that run against a dataset directory.

Jobs that write use a temporary warehouse seeded from the dataset's stored tables, so the dataset itself
is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart import schemas
from ledgermart.ingest import diagnostics, loader, normalize, validate
from ledgermart.ingest.dump_import import import_dumps
from ledgermart.ingest.load_log import find_requests_to_retry, summarize_loads
from ledgermart.ingest.page_limit import PAGE_LIMIT, limit_records_per_day
from ledgermart.sources.dataset import read_table, read_tables
from ledgermart.sources.dumps import first_dump_rows, parse_dump_lines
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.responses import (
    summarize_chain_responses,
    summarize_market_responses,
)
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import (
    BLOCK_SEEDS,
    CHAIN_SEEDS,
    MARKET_SEEDS,
    Warehouse,
)


def scan_chain_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw chain response contains records, and how many."""
    return summarize_chain_responses(read_table(spark, data_dir, "chain_responses"))


def scan_market_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw market response contains market data, and for which coin."""
    return summarize_market_responses(read_table(spark, data_dir, "market_responses"))


def normalize_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw block records as typed rows, before validation."""
    return normalize.normalize_blocks(read_table(spark, data_dir, "chain_responses"))


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transaction records as typed rows, before validation."""
    return normalize.normalize_transactions(
        read_table(spark, data_dir, "chain_responses")
    )


def normalize_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD quote from each market response, or the reason it is missing."""
    quotes = normalize.normalize_market(
        *read_tables(spark, data_dir, "market_responses", "coins")
    )
    return quotes.select(
        "response_seq", *schemas.QUOTE_KEY, "outcome", *schemas.QUOTE_MEASURES
    ).distinct()


def validate_chain_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each chain response passes validation and, if not, which constraint it violates."""
    verdicts = validate.dry_run(
        *read_tables(spark, data_dir, "chain_responses", "stored_blocks", "coins")
    )
    return verdicts.select("response_seq", "feed", "row_count", "verdict", "reason")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, failures and loaded rows per feed, coin and request date."""
    return summarize_loads(_dry_run_all_feeds(spark, data_dir))


def refetch_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages to refetch because their latest response failed, was unreadable or was rejected."""
    verdicts = materialize(_dry_run_all_feeds(spark, data_dir))
    return find_requests_to_retry(
        verdicts, read_table(spark, data_dir, "chain_requests")
    )


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw elements dropped because they are not JSON objects or do not reference a block."""
    return diagnostics.find_dropped_elements(
        read_table(spark, data_dir, "chain_responses")
    )


def numeric_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, malformed and valid values for each numeric field in the raw records."""
    return diagnostics.profile_numeric_fields(
        read_table(spark, data_dir, "chain_responses")
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that do not fit their target column types."""
    return diagnostics.find_type_violations(
        read_table(spark, data_dir, "chain_responses")
    )


def limit_per_coin_day(
    spark: SparkSession, data_dir: str, limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the records that a single page per feed, coin and day would contain."""
    return limit_records_per_day(read_table(spark, data_dir, "chain_responses"), limit)


def preview_dump_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return a deterministic preview of the first ``count`` dump rows."""
    preview = first_dump_rows(
        parse_dump_lines(read_table(spark, data_dir, "dump_lines")), count
    )
    return preview.select(
        "row_no", "file_name", "block_id", "hash", "time", "output_total_usd"
    )


def ingest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw block responses and return the resulting block table."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir, BLOCK_SEEDS)
    loader.load_blocks(read_table(spark, data_dir, "chain_responses"), warehouse)
    return warehouse.blocks.read().select(*schemas.STORED_BLOCKS)


def ingest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw block and transaction responses and return the resulting transaction table."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir, CHAIN_SEEDS)
    loader.ingest_chain(LandingZone.of_table(data_dir, "chain_responses"), warehouse)
    return warehouse.transactions.read().select(*schemas.STORED_TRANSACTIONS)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only load and return the transaction table, with inserted rows flagged ``is_new``."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir, CHAIN_SEEDS)
    loader.ingest_chain(
        LandingZone.of_table(data_dir, "chain_responses"), warehouse, insert_only=True
    )
    is_new = col("first_response_seq").isNotNull()
    return warehouse.transactions.read().select(
        *schemas.TRANSACTION_VALUES, is_new.alias("is_new")
    )


def ingest_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw market responses and return the resulting quote table."""
    warehouse = Warehouse.temporary(spark).initialize(data_dir, MARKET_SEEDS)
    loader.ingest_market(LandingZone.of_table(data_dir, "market_responses"), warehouse)
    return warehouse.quotes.read().select(*schemas.STORED_QUOTES)


def import_dump_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all dumps and return the resulting transaction table."""
    warehouse = Warehouse.temporary(spark).initialize(
        data_dir, ["stored_blocks", "stored_transactions"]
    )
    import_dumps(parse_dump_lines(read_table(spark, data_dir, "dump_lines")), warehouse)
    return warehouse.transactions.read().select(*schemas.STORED_TRANSACTIONS)


def _dry_run_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    chain_verdicts = validate.dry_run(
        *read_tables(spark, data_dir, "chain_responses", "stored_blocks", "coins")
    )
    quotes = normalize.normalize_market(
        *read_tables(spark, data_dir, "market_responses", "coins")
    )
    return chain_verdicts.unionByName(validate.validate_market(quotes))
