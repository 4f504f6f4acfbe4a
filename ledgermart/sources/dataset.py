"""Readers for a dataset: a directory that stores each input table as a ``<name>.parquet`` file or subdirectory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgermart.schemas import DATASET_TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by its logical name, with its declared schema."""
    return spark.read.schema(to_ddl(DATASET_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def require_columns(
    df: DataFrame, expected_columns: Iterable[str], table_name: str
) -> None:
    """Raise a ``ValueError`` listing any expected columns that are missing from the DataFrame."""
    missing_columns = sorted(set(expected_columns) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks the expected columns: {', '.join(missing_columns)}"
        )
