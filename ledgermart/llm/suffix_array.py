"""A distributed suffix array with longest common prefix (LCP) lengths, over multiple sequences of integer symbols.

Prefix doubling (Manber and Myers, "Suffix arrays", 1993) assigns each suffix a lexicographic *name*: an
order-preserving id for its first 1, 2, 4, ... symbols. One round of shuffles can perform several doublings by
combining four or more consecutive names. Only distinct tuples are sorted, so a symbol or sequence that occurs
millions of times adds just one row to the sort. Iteration stops when the number of distinct names stops growing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    when,
    zeroifnull,
    zip_with,
)

from ledgermart.llm.ordering import with_row_index
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import with_increasing_ids
from ledgermart.sources.scratch import ScratchMaterializer

_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class SuffixArray:
    """``names`` maps each ``position`` to the ``name`` of its full suffix. ``entries`` has ``size`` rows, one per name,
    with its zero-based ``rank``, its ``lcp`` with the previous entry, and the input columns at its first position.
    """

    names: DataFrame
    entries: DataFrame
    size: int

    def with_intervals(self, min_lcp: int) -> DataFrame:
        """Return the entries with their LCP ``interval``: the first rank of the run that shares ``min_lcp`` symbols.

        Ranks are bucketed by range and only one row per bucket is carried forward, so intervals can be any size.
        """
        num_buckets = _BUCKETS_PER_PARTITION * int(
            self.entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket = expr(f"rank div {max(1, math.ceil(self.size / num_buckets))}")
        bucketed = self.entries.withColumns(
            {"band": bucket, "opening": when(col("lcp") < min_lcp, col("rank"))}
        )
        preceding_buckets = Window.orderBy("band").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover_starts = (
            bucketed.groupBy("band")
            .agg(F.max("opening").alias("last_opening"))
            .select(
                "band", F.max("last_opening").over(preceding_buckets).alias("carried")
            )
        )
        start_in_bucket = F.max("opening").over(
            Window.partitionBy("band").orderBy("rank")
        )
        return bucketed.join(broadcast(carryover_starts), "band").select(
            *self.entries.columns,
            coalesce(start_in_bucket, "carried").alias("interval"),
        )


def build_suffix_array(
    symbols: DataFrame, save: ScratchMaterializer, doublings_per_round: int = 2
) -> SuffixArray:
    """Build a suffix array from rows with a ``symbol``, a unique ``position`` and the suffix length ``remaining``.

    Positions within a sequence must be consecutive. Suffixes do not cross sequence boundaries.
    """
    part_cols = [f"part_{i}" for i in range(1 << doublings_per_round)]
    sequence_window = Window.partitionBy("end").orderBy("position")
    names = symbols.selectExpr(
        "position", "position + remaining AS end", "symbol AS name"
    )
    name_tables: list[DataFrame] = []
    prev_prefixes: list[DataFrame] = []
    num_names = None
    while True:
        stride = len(part_cols) ** len(name_tables)
        lead_cols = (
            lead("name", i * stride).over(sequence_window).alias(part)
            for i, part in enumerate(part_cols)
        )
        prefixes = save(
            names.select("position", "end", *lead_cols), replacing=prev_prefixes
        )
        name_table = save(
            with_increasing_ids(
                prefixes.select(*part_cols).distinct(), part_cols, "name"
            )
        )
        num_names, prev_num_names = name_table.count(), num_names
        if num_names == prev_num_names:
            break
        name_tables.append(name_table)
        names = lookup(prefixes, name_table, part_cols)
        prev_prefixes = [prefixes]

    names = prefixes.select("position", col(part_cols[0]).alias("name"))
    first_occurrences = (
        names.groupBy("name")
        .agg(F.min("position").alias("position"))
        .join(symbols, "position")
    )
    entries = with_row_index(first_occurrences, ["name"], "rank", save)
    with_lcp = entries.join(
        _compute_lcp(entries, name_tables, part_cols), "rank", "left"
    ).fillna(0, "lcp")
    return SuffixArray(names, save(with_lcp, replacing=name_tables), num_names)


def _compute_lcp(
    entries: DataFrame, name_tables: list[DataFrame], part_cols: list[str]
) -> DataFrame:
    """Compute the ``lcp`` for each ``rank`` whose first symbol matches that of the previous rank.

    Each pair of names is expanded into its component names from the previous round. Matching leading parts add their
    full length, and the first mismatched parts are expanded in turn, down to individual symbols.
    """
    prev_entries = entries.selectExpr("rank + 1 AS rank", "symbol", "name AS other")
    pairs = entries.join(prev_entries, ["rank", "symbol"]).selectExpr(
        "rank", "name AS own", "other", "0L AS lcp"
    )
    for level, name_table in reversed(list(enumerate(name_tables))):
        for side in ("own", "other"):
            name_parts = name_table.select(
                col("name").alias(side), array(*part_cols).alias(f"{side}_parts")
            )
            pairs = lookup(pairs, name_parts, [side])
        mismatches = zip_with(
            "own_parts",
            "other_parts",
            lambda left, right: ~(left == right).eqNullSafe(True),
        )
        pairs = pairs.withColumn(
            "equal", zeroifnull(array_position(mismatches, True) - 1).cast("int")
        ).select(
            "rank",
            *(get(f"{side}_parts", "equal").alias(side) for side in ("own", "other")),
            (
                col("lcp") + col("equal") * lit(len(part_cols) ** level).cast("long")
            ).alias("lcp"),
        )
    return pairs.select("rank", "lcp")
