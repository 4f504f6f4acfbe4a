"""Bulk-loading transaction history from dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgermart.ingest.normalize import normalize_dump_rows
from ledgermart.ingest.upsert import upsert
from ledgermart.ingest.validate import build_column_checks
from ledgermart.operators.joins import lookup, find_missing_keys
from ledgermart.operators.merge import insert_if_absent
from ledgermart.schemas import STORED_TRANSACTION_KEY, TRANSACTION_VALUES
from ledgermart.session import run_concurrently
from ledgermart.sources.dumps import DUMP_ORDER
from ledgermart.sources.scratch import scratch_space
from ledgermart.sources.warehouse import Warehouse

IMPORT_QUARANTINE = "quarantine/dump_import"


def import_dumps(dump_rows: DataFrame, warehouse: Warehouse) -> None:
    """Upsert dump rows into the transaction table, keeping the latest row per key by file, then line.

    A file can hold millions of rows, so unlike a response it is not rejected as a whole: invalid rows are
    quarantined individually with their file, line and reason. The import is idempotent.
    """
    block_key = ["coin_symbol", "block_height"]
    blocks = warehouse.blocks.read().withColumnRenamed("block_id", "block_height")
    checks = build_column_checks(TRANSACTION_VALUES, warehouse.rules) | {
        "missing_block": col("no_block")
    }
    reason = coalesce(
        *(when(is_violated, name) for name, is_violated in checks.items())
    )
    with scratch_space(warehouse.spark) as checkpoint:
        normalized = checkpoint(normalize_dump_rows(dump_rows, warehouse.rules))
        missing_blocks = checkpoint(
            find_missing_keys(normalized, blocks, block_key).withColumn(
                "no_block", lit(True)
            )
        )
        validated = (
            lookup(normalized, missing_blocks, block_key)
            .withColumn("reason", reason)
            .drop("no_block")
        )
        rejected = validated.where("reason IS NOT NULL")
        accepted = validated.where("reason IS NULL")
        run_concurrently(
            warehouse.spark,
            [
                lambda: insert_if_absent(
                    warehouse.table(IMPORT_QUARANTINE), rejected, DUMP_ORDER
                ),
                lambda: upsert(
                    warehouse.transactions, accepted, STORED_TRANSACTION_KEY, DUMP_ORDER
                ),
            ],
        )
