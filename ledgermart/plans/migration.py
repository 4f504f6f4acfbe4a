"""Migration from a legacy loader that stored its tables in a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from ledgermart.schemas import DATASET_TABLES
from ledgermart.sources.database import Database
from ledgermart.sources.dataset import require_columns, table_path

# Maps each dataset table to its default name in the source database.
DATABASE_TABLES = {
    "coins": "coins",
    "stored_blocks": "blocks",
    "stored_transactions": "transactions",
    "stored_quotes": "raw_market_prices_volumes",
}
_SPLIT_COLUMNS = {
    "stored_blocks": "block_id",
    "stored_transactions": "id",
    "stored_quotes": "price_date",
}
_OPTIONAL_COLUMNS = {"project_website", "size_bytes", "difficulty"}


def export_database(
    spark: SparkSession,
    database: Database,
    data_dir: str,
    tables: Mapping[str, str] = DATABASE_TABLES,
) -> None:
    """Export the database's keyed tables to a new dataset folder that can be used to bootstrap a warehouse.

    Missing optional columns are filled with null. Stop all writes to the database first,
    since each connection reads its own snapshot.
    """
    for target_table, source_table in tables.items():
        schema = DATASET_TABLES[target_table]
        df = database.read_in_ranges(
            spark, source_table, _SPLIT_COLUMNS.get(target_table)
        )
        require_columns(df, schema.keys() - _OPTIONAL_COLUMNS, source_table)
        df = df.withColumns(
            {column: lit(None) for column in schema if column not in df.columns}
        )
        typed_df = df.select(
            *(col(column).cast(data_type) for column, data_type in schema.items())
        )
        typed_df.write.parquet(table_path(data_dir, target_table))
