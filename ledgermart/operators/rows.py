"""Helpers for creating literal DataFrames and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from ledgermart.schemas import Columns, to_ddl


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan using it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Columns
) -> DataFrame:
    """Create a small DataFrame of parameter or result rows that evaluates without a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = (struct(*map(lit, row)).cast(f"struct<{to_ddl(schema)}>") for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name as the first column, ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
