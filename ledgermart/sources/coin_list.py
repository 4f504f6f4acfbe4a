"""CSV import and export for the manually maintained coin list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.schemas import COINS, to_ddl

_FILE_COLUMNS = {"symbol": "string", "full_name": "string", "project_website": "string"}

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_coin_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the coin list CSV into the coin table schema, failing on a mismatched header or a malformed row.

    An unquoted empty field is read as null, and a quoted empty field as an empty string.
    """
    # Spark reads a quoted empty field as null unless nullValue is overridden, so set it to a sentinel.
    reader = spark.read.schema(to_ddl(_FILE_COLUMNS)).options(
        **_CSV_OPTIONS, nullValue="\ufdd0"
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST").toDF(
        *COINS
    )


def write_coin_list(coins: DataFrame, folder: str) -> None:
    """Export the coin table to a new directory, in the CSV format that ``read_coin_list`` expects."""
    coins.select(*COINS).toDF(*_FILE_COLUMNS).write.options(**_CSV_OPTIONS).csv(folder)
