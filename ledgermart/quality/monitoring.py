"""Freshness checks, completeness checks and column profiling for source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    inline,
    least,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from ledgermart.functions.dates import (
    day_of,
    explode_date_range,
    seconds_between,
    time_literal,
)
from ledgermart.functions.sketches import (
    estimate_distinct_count,
    build_theta_sketch,
    merge_group_key,
)
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import with_next_row
from ledgermart.operators.rows import create_literal_df, union_with_label


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the age of a source's latest load. None disables the error threshold."""

    warn_after: timedelta
    error_after: timedelta | None = None


FRESHNESS_THRESHOLDS = {
    "raw_blocks": FreshnessThresholds(
        warn_after=timedelta(hours=24), error_after=timedelta(hours=48)
    ),
    "raw_quotes": FreshnessThresholds(warn_after=timedelta(days=2)),
}
MIN_DAILY_ROWS = {"raw_blocks": 1, "raw_transactions": 10, "raw_quotes": 1}

# The column that determines a row's event date in each source.
EVENT_TIME_COLUMNS = {
    "raw_blocks": "block_time",
    "raw_transactions": "tx_time",
    "raw_quotes": "price_date",
}


def evaluate_freshness(
    df: DataFrame, thresholds: FreshnessThresholds, check_times: Sequence[datetime]
) -> DataFrame:
    """Return the age and status of a source's latest load at each check time. An empty source reports ERROR."""
    age = col("age_seconds")
    status = when(age.isNull(), "ERROR")
    if thresholds.error_after is not None:
        status = status.when(age > thresholds.error_after.total_seconds(), "ERROR")
    return (
        df.agg(F.max("loaded_at").alias("max_loaded_at"))
        .select(
            explode(array(*map(time_literal, check_times))).alias("checked_at"),
            "max_loaded_at",
        )
        .withColumn(
            "age_seconds",
            floor(seconds_between(col("max_loaded_at"), col("checked_at"))).cast(
                "bigint"
            ),
        )
        .withColumn(
            "status",
            status.when(age > thresholds.warn_after.total_seconds(), "WARN").otherwise(
                "PASS"
            ),
        )
    )


def check_daily_volume(
    sources: Mapping[str, DataFrame],
    min_rows: Mapping[str, int],
    coin_symbols: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Check that each source meets its minimum row count per coin and day, including days with no data."""
    group_keys = ["table_name", "coin_symbol", "data_date"]
    events_df = union_with_label(
        "table_name",
        {
            name: df.select(
                "coin_symbol", day_of(EVENT_TIME_COLUMNS[name]).alias("data_date")
            )
            for name, df in sources.items()
        },
    )
    counts_df = (
        events_df.where(
            col("coin_symbol").isin(*coin_symbols)
            & col("data_date").between(first_day, last_day)
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"))
    )
    expected_df = create_literal_df(
        events_df.sparkSession,
        [(name, symbol, min_rows[name]) for name in sources for symbol in coin_symbols],
        {"table_name": "string", "coin_symbol": "string", "min_rows": "int"},
    ).withColumn("data_date", explode_date_range(first_day, last_day))
    return (
        expected_df.join(counts_df, group_keys, "left")
        .select(*group_keys, zeroifnull("row_count").alias("row_count"), "min_rows")
        .withColumn("status", _pass_if(col("row_count") >= col("min_rows")))
    )


def compare_row_counts(source_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return a single row comparing the row counts of a model and its source."""
    combined_df = union_with_label(
        "side", {"source": source_df.select(), "model": model_df.select()}
    )
    return (
        combined_df.agg(
            *(
                count_if(col("side") == side).alias(f"{side}_rows")
                for side in ("source", "model")
            )
        )
        .withColumn("difference", F.abs(col("source_rows") - col("model_rows")))
        .withColumn("status", _pass_if(col("difference") == 0))
    )


def compute_arrival_lag(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distribution of days between event date and load date, for sizing a load's lookback window."""

    def compute_source_lag(name: str) -> DataFrame:
        days_late = datediff(day_of("loaded_at"), day_of(EVENT_TIME_COLUMNS[name]))
        return (
            sources[name]
            .where(col(EVENT_TIME_COLUMNS[name]).isNotNull())
            .select("ingest_seq", days_late.alias("days_late"))
        )

    table_window = Window.partitionBy("table_name")
    return (
        union_with_label(
            "table_name", {name: compute_source_lag(name) for name in sources}
        )
        .distinct()
        .groupBy("table_name", "days_late")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "cumulative_share",
            F.sum("row_count").over(table_window.orderBy("days_late"))
            / F.sum("row_count").over(table_window),
        )
    )


def find_height_gaps(blocks: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the height ranges missing between each registered coin's current blocks, so they can be refetched.

    Gaps are derived from adjacent blocks, so the cost does not depend on their length.
    """
    registered_blocks_df = lookup(
        blocks, coins.select("coin_symbol"), ["coin_symbol"], "left_semi"
    )
    block_pairs_df = with_next_row(
        registered_blocks_df.select("coin_symbol", "block_id", "block_time"),
        ["coin_symbol"],
        "block_id",
        "above",
    )
    return block_pairs_df.where(col("above.block_id") - 1 > col("block_id")).select(
        "coin_symbol",
        (col("block_id") + 1).alias("first_missing"),
        (col("above.block_id") - 1).alias("last_missing"),
        try_subtract(col("above.block_id") - 1, "block_id").alias("missing_count"),
        col("block_time").alias("time_before"),
        col("above.block_time").alias("time_after"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column in a single scan."""

    def build_partial_stats(name: str) -> Column:
        return struct(
            count(name).alias("values"), build_theta_sketch(name).alias("sketch")
        ).alias(name)

    def merge_partial_stats(name: str) -> Column:
        row_count = zeroifnull(F.sum("_rows"))
        non_null_count = zeroifnull(F.sum(col(name)["values"]))
        return struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            least(estimate_distinct_count(col(name)["sketch"]), non_null_count).alias(
                "approx_distinct"
            ),
        )

    return (
        df.withColumn("_tasks", merge_group_key())
        .groupBy("_tasks")
        .agg(count("*").alias("_rows"), *map(build_partial_stats, df.columns))
        .agg(array(*map(merge_partial_stats, df.columns)).alias("columns"))
        .select(inline("columns"))
    )


def _pass_if(condition: Column) -> Column:
    return when(condition, "PASS").otherwise("FAIL")
