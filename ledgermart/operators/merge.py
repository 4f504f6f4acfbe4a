"""Keyed table writes: upsert, delete-insert and insert-only loads.

A batch is evaluated more than once, so it must be deterministic. Materialize it first if it is
expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ledgermart.operators.joins import lookup
from ledgermart.sources.table import ProgressMarkersUpdate, Snapshot, Table

MergeResolver = Callable[[DataFrame], DataFrame]


def merge(
    table: Table,
    keys: DataFrame,
    resolver: MergeResolver,
    markers: ProgressMarkersUpdate = None,
) -> None:
    """Replace the existing rows for the given keys with the output of ``resolver``.

    ``keys`` contains only the key columns. ``resolver`` receives the existing rows for those keys and returns
    their complete new set of rows, so it can insert, update and delete.

    Only the table's key columns are fully scanned, and only folders containing a matching key are
    rewritten. A row that moves to another day therefore leaves no stale version behind, and most of
    a large table is never rewritten. Nothing is written if there are no keys and no explicit progress markers.
    """
    snapshot = table.snapshot()
    affected_folders = _find_folders_with_keys(table, snapshot, keys)
    if not affected_folders and not isinstance(markers, Mapping) and keys.isEmpty():
        return
    existing_df = table.read_folders(snapshot.columns, affected_folders)
    join_on_keys = partial(lookup, table=keys.distinct(), keys=keys.columns)
    resolved_df = resolver(join_on_keys(existing_df, how="left_semi")).select(
        *snapshot.columns
    )
    table.exchange(
        snapshot,
        affected_folders,
        join_on_keys(existing_df, how="left_anti").unionByName(resolved_df),
        markers,
    )


def delete_insert_by_key(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> None:
    """Delete existing rows whose key is in the batch, then insert the whole batch, including duplicates."""
    if table.exists():
        merge(table, batch_df.select(*keys), lambda existing_df: batch_df)
    else:
        table.replace(batch_df)


def filter_new_keys(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the table. The batch must have one row per key.

    The table is first filtered to the batch's keys, which avoids shuffling it when the batch is small.
    """
    if not table.exists():
        return batch_df
    existing_keys_df = (
        table.read().select(*keys).join(batch_df.select(*keys), list(keys), "left_semi")
    )
    return batch_df.join(existing_keys_df, list(keys), "left_anti")


def filter_new_by_sequence(
    table: Table, batch_df: DataFrame, sequence_col: str
) -> DataFrame:
    """Like ``filter_new_keys``, for a key that increases in arrival order.

    Both sides are filtered to the relevant key range: first that of the batch, then that of its new
    rows. Parquet statistics then allow older files to be skipped, regardless of how much history there is.
    """
    if not table.exists():
        return batch_df
    existing_df = (
        table.read()
        .select(sequence_col)
        .where(build_range_filter(batch_df, sequence_col))
    )
    in_new_range = build_range_filter(
        batch_df.select(sequence_col).join(existing_df, sequence_col, "left_anti"),
        sequence_col,
    )
    batch_df = batch_df.where(in_new_range)
    existing_df = existing_df.where(in_new_range)
    return (
        batch_df
        if existing_df.isEmpty()
        else batch_df.join(existing_df, sequence_col, "left_anti")
    )


def insert_if_absent(table: Table, batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Append rows with new keys, leaving existing rows unchanged. The batch must have one row per key."""
    table.append(filter_new_keys(table, batch_df, keys))


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter on the column's min/max range in ``df`` that can be pushed down to the file scan."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return (
        lit(False) if min_value is None else col(column).between(min_value, max_value)
    )


def _find_folders_with_keys(
    table: Table, snapshot: Snapshot, keys: DataFrame
) -> list[str]:
    """Return the folders that may contain any of the given keys.

    The search covers the whole table, so it compares 8-byte hashes. A collision only causes an extra rewrite.
    """
    if not snapshot.folders:
        return []
    key_hash = xxhash64(
        *(col(key).cast(snapshot.columns[key]) for key in keys.columns)
    ).alias("_key_hash")
    existing_df = table.scan(snapshot.columns, snapshot.folders).select(
        "_folder", key_hash
    )
    matched_df = existing_df.join(
        keys.select(key_hash).distinct(), "_key_hash", "left_semi"
    )
    return [folder for (folder,) in matched_df.select("_folder").distinct().collect()]
