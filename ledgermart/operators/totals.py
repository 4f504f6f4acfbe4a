"""Incremental maintenance of a summary table of counts and sums from its detail table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermart.functions.aggregates import usd_sum_or_zero
from ledgermart.operators.merge import merge
from ledgermart.sources.scratch import scratch_space
from ledgermart.sources.table import Table

_COUNTED_FOLDERS = "detail_folders"


@dataclass(frozen=True)
class TotalsAggregator:
    """Maintains a row count and USD sums per group. ``sums`` maps each output column to its detail column.

    Detail rows with a null in any grouping column are excluded, and null amounts are treated as 0.
    """

    group: Sequence[str]
    count: str
    sums: Mapping[str, str]

    def catch_up(self, summary_table: Table, detail_table: Table) -> None:
        """Update the groups affected by writes to the detail table since the last call.

        Rows in new folders are added and rows in removed folders are subtracted, so rows that were
        rewritten unchanged cancel out and no other folders are read. Groups with no remaining rows
        are deleted. The processed folders are committed with the totals, so rerunning, even after
        an interruption at any point, never double-counts.
        """
        detail_snapshot = detail_table.snapshot()
        summary_snapshot = summary_table.snapshot()
        processed_folders = set(summary_snapshot.marks.get(_COUNTED_FOLDERS, ()))
        current_folders = set(detail_snapshot.folders)
        if summary_snapshot.version and processed_folders == current_folders:
            return
        markers = {_COUNTED_FOLDERS: detail_snapshot.folders}
        added_df = self._signed(
            detail_table.read_folders(
                detail_snapshot.columns, current_folders - processed_folders
            ),
            1,
        )
        if not processed_folders:
            summary_table.replace(self._add_up(added_df), markers)
            return
        removed_df = self._signed(
            detail_table.read_folders(
                detail_snapshot.columns, processed_folders - current_folders
            ),
            -1,
        )
        has_changes = " OR ".join(f"{name} != 0" for name in (self.count, *self.sums))
        with scratch_space(summary_table.spark) as checkpoint:
            deltas_df = checkpoint(
                self._add_up(added_df.unionByName(removed_df)).where(has_changes)
            )

            def apply_deltas(existing_df: DataFrame) -> DataFrame:
                return self._add_up(existing_df.unionByName(deltas_df)).where(
                    col(self.count) > 0
                )

            merge(summary_table, deltas_df.select(*self.group), apply_deltas, markers)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        amounts = (
            (col(source_col) * sign).alias(name)
            for name, source_col in self.sums.items()
        )
        return df.dropna(subset=self.group).select(
            *self.group, lit(sign).alias(self.count), *amounts
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (usd_sum_or_zero(name).alias(name) for name in self.sums)
        return df.groupBy(*self.group).agg(F.sum(self.count).alias(self.count), *sums)
