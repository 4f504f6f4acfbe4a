"""Detailed listings of data quality failures in the source tables, for troubleshooting.

Listings are never truncated, and duplicate rows are collapsed into a count. A table's row-level rules
share a single scan, and only failing rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ledgermart.operators.rows import union_with_label
from ledgermart.quality.data_tests import DataTest, Models
from ledgermart.session import run_concurrently

_INGEST_METADATA_COLUMNS = ("ingest_seq", "loaded_at")


def find_failing_records(
    sources: Models, tests: Sequence[DataTest], label_column: str
) -> DataFrame:
    """Count failures per ``table_name``, row-level rule and ``ingest_seq``. ``label_column`` holds the rule name."""
    return _count_failures(sources, tests, label_column, lambda test: col("ingest_seq"))


def find_failing_values(
    sources: Models, tests: Sequence[DataTest], value_column: str
) -> DataFrame:
    """Count row-level rule failures per ``table_name``, ``column_name`` and failing value."""
    return _count_failures(
        sources,
        tests,
        "column_name",
        lambda test: expr(test.column).cast("string").alias(value_column),
    )


def find_orphaned_records(sources: Models, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per relationship test and orphaned ``ingest_seq``, with the referenced coin and block."""

    def select_orphans(test: DataTest) -> DataFrame:
        orphans_df = test.failures(sources)
        coin = col("coin_id" if "coin_id" in orphans_df.columns else "coin_symbol")
        block_id = (
            col("block_id") if "block_id" in test.column else lit(None).cast("bigint")
        )
        return orphans_df.select(
            "ingest_seq", coin.alias("coin"), block_id.alias("block_id")
        )

    orphan_dfs = run_concurrently(
        sources[tests[0].model].sparkSession,
        [partial(select_orphans, test) for test in tests],
    )
    return union_with_label(
        "rule_name", {test.label: df for test, df in zip(tests, orphan_dfs)}
    ).distinct()


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values in each column, with their row count and distinct coin count."""
    unpivoted_df = df.select(
        "coin_symbol", *(col(name).cast("string") for name in columns)
    ).unpivot("coin_symbol", list(columns), "column_name", "repeated_value")
    return (
        unpivoted_df.where("repeated_value IS NOT NULL")
        .groupBy("column_name", "repeated_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("coin_symbol").alias("coin_count"),
        )
        .where("row_count > 1")
    )


def find_duplicate_keys(df: DataFrame, coin_column: str, key_column: str) -> DataFrame:
    """Return duplicate (coin, key) pairs. A ``variant_count`` of 1 means the rows match apart from ingest metadata."""
    variants_df = (
        df.where(col(coin_column).isNotNull() & col(key_column).isNotNull())
        .groupBy(*(name for name in df.columns if name not in _INGEST_METADATA_COLUMNS))
        .agg(count("*").alias("deliveries"))
    )
    return (
        variants_df.groupBy(
            col(coin_column).alias("coin"),
            col(key_column).cast("string").alias("key_value"),
        )
        .agg(F.sum("deliveries").alias("row_count"), count("*").alias("variant_count"))
        .where("row_count > 1")
    )


def _count_failures(
    sources: Models,
    tests: Sequence[DataTest],
    label_column: str,
    build_detail: Callable[[DataTest], Column],
) -> DataFrame:
    def scan_table(table_name: str) -> DataFrame:
        rules = [test for test in tests if test.model == table_name]
        failure_structs = (
            when(
                test.fails(),
                struct(lit(test.label).alias(label_column), build_detail(test)),
            )
            for test in rules
        )
        invalid_df = sources[table_name].where(
            reduce(or_, (test.fails() for test in rules))
        )
        return invalid_df.select(inline(array_compact(array(*failure_structs))))

    failures_df = union_with_label(
        "table_name",
        {name: scan_table(name) for name in dict.fromkeys(t.model for t in tests)},
    )
    return failures_df.groupBy(*failures_df.columns).agg(count("*").alias("row_count"))
