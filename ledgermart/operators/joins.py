"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct

from ledgermart.operators.rows import union_all


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per key, using null-safe equality.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits skewed
    partitions across tasks, but only if both sides are shuffled for the join itself. A table that was just
    grouped by the same keys would skip that shuffle. A null-safe join hashes its keys differently, which
    forces the shuffle on both sides.

    Materialize a small lookup table that is derived from a large one. Otherwise Spark only discovers its
    size after it has started shuffling ``rows``.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def find_missing_keys(
    rows: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``rows`` missing from ``parents``. Each task shuffles a hot key only once."""
    return (
        rows.select(*keys)
        .distinct()
        .join(parents.select(*keys).distinct(), list(keys), "left_anti")
    )


def as_of_day_join(
    rows: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Join each row to the latest series entry for its key on or before its date, with no lookback limit.

    ``series`` must have at most one entry per key and date. Only the distinct dates of ``rows`` are unioned
    with the entries, so a window partition holds at most two rows per date regardless of input size.
    """
    entry = struct(*(name for name in series.columns if name not in keys))
    timeline = union_all(
        [
            series.dropna(subset=[*keys, series_date_col]).select(
                *keys,
                col(series_date_col).alias(date_col),
                entry.alias("_entry"),
                lit(False).alias("_asked"),
            ),
            rows.select(*keys, date_col).distinct().withColumn("_asked", lit(True)),
        ]
    )
    window = Window.partitionBy(*keys).orderBy(date_col, "_asked")
    forward_filled = (
        timeline.withColumn("_entry", last("_entry", ignorenulls=True).over(window))
        .where("_asked")
        .select(*keys, date_col, "_entry.*")
    )
    return lookup(rows, forward_filled, [*keys, date_col])
