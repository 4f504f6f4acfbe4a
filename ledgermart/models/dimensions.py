"""The date, coin and block dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    date_add,
    dayofmonth,
    dayofweek,
    dayofyear,
    elt,
    lit,
    lower,
    month,
    quarter,
    weekofyear,
    year,
)

from ledgermart.functions.dates import day_of
from ledgermart.functions.keys import surrogate_key
from ledgermart.sources.coin_list import read_coin_list
from ledgermart.sources.table import Table

# Date dimension range, and the padded width of month and weekday names.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_YEARS_AHEAD = 5
NAME_WIDTH = 9

_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()


def build_date_dimension(
    spark: SparkSession, run_date: date, start: date = CALENDAR_START
) -> DataFrame:
    """Build one row per day from ``start`` to five years after the run date, in date order.

    Weekdays are numbered from 0 for Sunday, and weeks are ISO weeks.
    """
    max_days = max(0, (run_date - start).days + 366 * CALENDAR_YEARS_AHEAD)
    day = col("full_date")
    return (
        spark.range(max_days, numPartitions=1)
        .select(date_add(lit(start), col("id").cast("int")).alias("full_date"))
        .where(day <= add_months(lit(run_date), 12 * CALENDAR_YEARS_AHEAD))
        .select(
            surrogate_key("full_date").alias("date_key"),
            day,
            year(day).alias("year"),
            month(day).alias("month"),
            _padded_name(_MONTHS, month(day)).alias("month_name"),
            dayofmonth(day).alias("day_of_month"),
            (dayofweek(day) - 1).alias("day_of_week_number"),
            _padded_name(_WEEKDAYS, dayofweek(day)).alias("day_of_week_name"),
            quarter(day).alias("quarter_of_year"),
            weekofyear(day).alias("week_of_year"),
            dayofyear(day).alias("day_of_year"),
            dayofweek(day).isin(1, 7).alias("is_weekend"),
        )
    )


def join_date_dimension(
    df: DataFrame, dim_date: DataFrame, date_col: Column, how: str
) -> DataFrame:
    """Join ``df`` to the date dimension on ``date_col``.

    The dimension grows by at most 366 rows a year regardless of data volume, so it is always broadcast.
    """
    return df.join(broadcast(dim_date), date_col == col("full_date"), how)


def to_coin_dimension(coins: DataFrame) -> DataFrame:
    """Return one row per coin, with its surrogate key and provider-specific identifiers."""
    return coins.select(
        surrogate_key("coin_symbol").alias("crypto_key"),
        col("coin_symbol").alias("symbol"),
        col("coin_name").alias("full_name"),
        "project_website",
        lower("coin_name").alias("chain_coin_name"),
        lower("coin_name").alias("market_coin_id"),
    )


def rebuild_coin_dimension(coin_list_path: str, target: Table) -> DataFrame:
    """Rebuild the coin dimension from the coin list CSV and return the written table."""
    target.replace(to_coin_dimension(read_coin_list(target.spark, coin_list_path)))
    return target.read()


def build_block_dimension(blocks: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Build one row per current block across all chains. Blocks outside ``dim_date`` get a null date key."""
    return join_date_dimension(blocks, dim_date, day_of("block_time"), "left").select(
        surrogate_key("block_id", "coin_symbol").alias("block_pk"),
        "block_id",
        "block_hash",
        "coin_symbol",
        col("block_time").alias("block_timestamp_utc"),
        col("date_key").alias("block_date_key"),
        col("transaction_count").alias("transaction_count_in_block"),
        col("size_bytes").alias("block_size_bytes"),
        "difficulty",
    )


def _padded_name(names: Sequence[str], index: Column) -> Column:
    return elt(index, *(lit(name.ljust(NAME_WIDTH)) for name in names))
