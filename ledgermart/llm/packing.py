"""Sequence packing for training data, reducing padding without splitting documents that fit in one sequence.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A partition
whose sequence count meets its lower bound is optimal and is finalized. The others finalize their full sequences, and
the remainder is reshuffled and repacked. Packing uses only lengths; token ids are shuffled once, to join them with
their placements.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgermart.llm.arrays import to_binary_array, sizes_to_offsets, enumerate_lists
from ledgermart.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from ledgermart.llm.tokens import task_encoder, read_tokenizer_definition
from ledgermart.llm.workers import (
    RecordBatches,
    WorkerResults,
    map_batches,
    map_groups,
    slice_text_batches,
)
from ledgermart.operators.rows import union_all
from ledgermart.sources.scratch import materialize, scratch_space

SEQUENCE_TOKENS = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``. Only
    a document's first piece can be shorter than ``capacity``. A null or empty text yields one piece containing just
    ``end_id``. Each row is processed independently, even if its id is null or duplicated. Other columns are dropped.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def tokenize_and_split(batches: RecordBatches) -> WorkerResults:
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = task_encoder(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            full_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_indices, piece_indices = enumerate_lists(full_pieces + 1)
            lengths = np.where(
                piece_indices == 0, remainders[doc_indices] + 1, capacity
            )
            piece_offsets = sizes_to_offsets(lengths)
            starts = piece_offsets[:-1] - doc_offsets[doc_indices]
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, starts, lengths, to_binary_array(token_ids, piece_offsets)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = 100_000,
    exchanges: int = 3,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity`` tokens.

    Adds ``sequence_id``, ``offset`` (contiguous from 0) and ``gap``, the partition's sequence count minus its lower
    bound. A gap of 0 proves the partition is packed optimally. Partitions hold about ``partition_pieces`` rows and are
    reshuffled at most ``exchanges`` times, stopping early once the sequence count no longer decreases.

    Duplicate rows are placed separately, and rows of equal length are placed in input order. Empty input produces
    empty output. Rows whose length is null, negative or above ``capacity`` get nulls in the added columns.
    """
    length = col("length").cast("long").alias("length")
    item_id = monotonically_increasing_id().alias("item")
    items = materialize(pieces.select(struct("*").alias("row"), length, item_id))
    needs_packing = coalesce(col("length").between(0, capacity - 1), lit(False))
    short_items = items.where(needs_packing)
    packed = short_items.join(
        _compute_placements(
            short_items.drop("row"), capacity, partition_pieces, exchanges
        ),
        "item",
    )

    standalone_placement = {"sequence_id": col("item"), "offset": lit(0), "gap": lit(0)}
    standalone = items.where(~needs_packing).withColumns(
        {
            name: when(col("length") == capacity, value)
            for name, value in standalone_placement.items()
        }
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in standalone_placement
    ]
    return packed.unionByName(standalone).select(
        *passthrough_columns, *standalone_placement
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and ordered piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _compute_placements(
    items: DataFrame, capacity: int, partition_pieces: int, exchanges: int
) -> DataFrame:
    """Compute ``sequence_id``, ``offset`` and ``gap`` for each ``item``, starting from one sequence per item."""
    schema = "item long, length long, sequence_id long, offset long, gap long"
    repack = partial(_repack_partition, capacity=capacity)
    pending = items.withColumn("sequence_id", col("item"))
    n_pending_pieces = n_pending_sequences = items.count()
    finalized = []
    with scratch_space(items.sparkSession) as save:
        for iteration in range(exchanges + 1):
            n_partitions = max(1, math.ceil(n_pending_pieces / partition_pieces))
            partitioned = pending.withColumn(
                "partition",
                pmod(xxhash64("sequence_id", lit(iteration)), lit(n_partitions)),
            )
            packed = save(
                map_groups(partitioned, ["partition"], repack, schema, n_partitions)
            )
            finalized.append(packed.where("gap = 0"))
            pending, prev_n_sequences = packed.where("gap > 0"), n_pending_sequences
            n_sequences, n_pending_sequences, n_pending_pieces = packed.selectExpr(
                "count_if(item = sequence_id)",
                "count_if(item = sequence_id AND gap > 0)",
                "count_if(gap > 0)",
            ).first()
            if not n_pending_pieces or n_sequences == prev_n_sequences:
                break
        return materialize(union_all([*finalized, pending]).drop("length"))


def _repack_partition(partition: pa.RecordBatch, capacity: int) -> WorkerResults:
    """Repack a partition unless its current packing uses fewer sequences. Each sequence takes its first item's id."""
    partition = partition.sort_by("item")
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    current_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
    gap = bins.max() + 1 - max(1, bin_count_lower_bound(lengths, capacity))

    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = sizes_to_offsets(np.bincount(bins))
    token_offsets = sizes_to_offsets(lengths)
    offsets = token_offsets[:-1] - token_offsets[bin_starts[bins]]
    # Full sequences meet the volume lower bound, so they form an optimal partition on their own and get a gap of 0.
    is_full = np.diff(token_offsets[bin_starts]) == capacity
    yield items, lengths, items[bin_starts[bins]], offsets, np.where(
        is_full[bins], 0, gap
    )
