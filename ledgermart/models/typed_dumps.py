"""Strictly typed staging for all-string dump rows.

Unlike the loader, staging applies no default values: empty fields become null, and rows with a field that
fails type conversion are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    size,
    trim,
    when,
)

from ledgermart.functions.coins import dump_symbol
from ledgermart.functions.dates import day_of, parse_timestamp
from ledgermart.functions.numbers import parse_flag, real_text, whole_text
from ledgermart.sources.dumps import DUMP_ORDER
from ledgermart.sources.table import ProgressMarkers
from ledgermart.sources.warehouse import Warehouse

# Validated dump field -> (staged column, parser that accepts only well-formed values).
_CONVERSIONS = {
    "block_id": ("block_id", whole_text),
    "time": ("transaction_timestamp_utc", parse_timestamp),
    "fee_usd": ("fee_usd", real_text),
    "output_total_usd": ("output_total_usd", real_text),
    "input_count": ("input_count", whole_text),
    "output_count": ("output_count", whole_text),
    "size": ("transaction_size_bytes", whole_text),
    "is_coinbase": ("is_coinbase_transaction", parse_flag),
}
TYPED_COLUMNS = {
    "tx_hash": "string",
    "coin_symbol": "string",
    "block_id": "bigint",
    "transaction_timestamp_utc": "timestamp_ntz",
    "transaction_date": "date",
    "fee_usd": "decimal(38,18)",
    "output_total_usd": "decimal(38,18)",
    "input_count": "int",
    "output_count": "int",
    "transaction_size_bytes": "int",
    "is_coinbase_transaction": "boolean",
}
_TABLE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    **TYPED_COLUMNS,
    "bad_fields": "map<string,string>",
    "quarantined": "boolean",
}


def convert_dump_rows(dump_rows: DataFrame) -> DataFrame:
    """Cast dump rows to typed columns, adding a ``bad_fields`` map from each invalid field to its text."""
    trimmed = dump_rows.select(
        *DUMP_ORDER,
        nullif(trim("hash"), lit("")).alias("tx_hash"),
        dump_symbol(col("file_name")).alias("coin_symbol"),
        *(
            nullif(trim(field), lit("")).alias(f"{field}_text")
            for field in _CONVERSIONS
        ),
    )
    typed = trimmed.withColumns(
        {
            name: parse(col(f"{field}_text")).try_cast(TYPED_COLUMNS[name])
            for field, (name, parse) in _CONVERSIONS.items()
        }
    ).withColumn("transaction_date", day_of("transaction_timestamp_utc"))
    cast_failures = map_from_arrays(
        lit(list(_CONVERSIONS)),
        array(
            *(
                when(isnull(name), col(f"{field}_text"))
                for field, (name, _) in _CONVERSIONS.items()
            )
        ),
    )
    bad_fields = map_filter(cast_failures, lambda _, text: text.isNotNull())
    return typed.select(*DUMP_ORDER, *TYPED_COLUMNS, bad_fields.alias("bad_fields"))


class TypedDumpTable:
    """A table of staged dump rows, with quarantined rows in a separate partition.

    A single write populates both partitions, so the dumps are parsed once and each row lands in exactly one.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "stg_transactions_typed"
    ) -> None:
        self.table = warehouse.table(name, partition_by=["quarantined"])
        self.table.create(_TABLE_COLUMNS)

    def add(self, dump_rows: DataFrame, marks: ProgressMarkers | None = None) -> None:
        """Convert and append dump rows."""
        typed = convert_dump_rows(dump_rows).withColumn(
            "quarantined", size("bad_fields") > 0
        )
        self.table.append(typed, marks)

    def rows(self) -> DataFrame:
        """Return the valid rows, with their source file and line number."""
        return (
            self.table.read()
            .where("NOT quarantined")
            .select(*DUMP_ORDER, *TYPED_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the source file, line number and invalid fields of each quarantined row."""
        return self.table.read().where("quarantined").select(*DUMP_ORDER, "bad_fields")
