"""Write accepted rows to the loader's keyed tables.

In tables with a surrogate ``id`` column, existing keys retain their ids, and new keys are assigned ids above
the current maximum in order of first arrival.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct

from ledgermart.operators.merge import filter_new_keys, merge
from ledgermart.operators.ranking import with_increasing_ids
from ledgermart.operators.rows import union_all
from ledgermart.operators.versions import get_earliest_per_key
from ledgermart.sources.table import ProgressMarkers, Table


def upsert(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Insert new keys and overwrite existing ones, taking all values from the latest row by ``order``.

    Existing rows are ranked by the ``response_seq`` that wrote them, so a replayed or older response never
    overwrites a newer one.
    """
    if "id" not in table.snapshot().columns:
        merge(
            table,
            rows.select(*keys),
            lambda stored: _get_latest_per_key(
                stored, _with_lineage(rows), keys, order
            ),
        )
        return
    last_id = _get_last_id(table)
    write_metrics = Observation()

    def resolve(stored: DataFrame) -> DataFrame:
        latest = _get_latest_per_key(stored, _with_lineage(rows), keys, order)
        # New keys have a null id, so they sort first and receive the lowest generated ids.
        numbered = with_increasing_ids(
            latest, ["id", "first_arrival"], "next_id", last_id
        )
        # Observe the maximum id during the write. A maximum is unaffected by task retries.
        max_id = greatest(F.max("id"), lit(last_id)).alias("last_id")
        return numbered.withColumn("id", coalesce("id", "next_id")).observe(
            write_metrics, max_id
        )

    merge(table, rows.select(*keys), resolve, lambda _: write_metrics.get)


def insert_new(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Append the earliest row for each key not yet in the table, leaving existing rows unchanged."""
    columns = table.snapshot().columns
    watermark_fn = None
    new_rows = filter_new_keys(
        table, get_earliest_per_key(rows, keys, struct(*order)), keys
    )
    if "id" in columns:
        last_id = _get_last_id(table)
        new_rows = with_increasing_ids(new_rows, order, "id", last_id)
        watermark_fn = partial(_compute_id_watermark, at_least=last_id)
    table.append(_with_lineage(new_rows).select(*columns), watermark_fn)


def _with_lineage(rows: DataFrame) -> DataFrame:
    if "response_seq" not in rows.columns:
        return rows
    return rows.withColumn("first_response_seq", col("response_seq"))


def _get_latest_per_key(
    stored: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Nulls sort first in a struct, so rows without lineage rank as oldest."""
    sort_key = struct(*order)
    metadata_aggs = {
        "first_arrival": F.min(sort_key),
        "first_response_seq": F.min(struct("first_response_seq"))["first_response_seq"],
        **{
            name: F.max(name)
            for name in ("id", "response_seq")
            if name in stored.columns
        },
    }
    values = struct(
        *(name for name in stored.columns if name not in (*keys, *metadata_aggs))
    )
    return (
        union_all([stored, rows])
        .groupBy(*keys)
        .agg(
            max_by(values, sort_key).alias("last"),
            *(expr.alias(name) for name, expr in metadata_aggs.items()),
        )
        .select(*keys, "last.*", *metadata_aggs)
    )


def _get_last_id(table: Table) -> int:
    """Return the highest id assigned so far. Every write persists it, so only a table's seed rows are scanned."""
    return (table.snapshot().marks or _compute_id_watermark(table.read(), at_least=0))[
        "last_id"
    ]


def _compute_id_watermark(rows: DataFrame, at_least: int) -> ProgressMarkers:
    return {"last_id": max(at_least, rows.agg(F.max("id")).first()[0] or 0)}
