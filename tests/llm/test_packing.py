"""Tests for sequence packing: valid layouts, no lost tokens, and lower bounds checked against the optimum."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np

from ledgermart.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from ledgermart.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from ledgermart.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    id_bytes,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_shared_dataset_dir,
    read_table_rows,
)


def brute_force_optimal_packing(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:index], load + first, *loads[index + 1 :])
        for index, load in enumerate([*loads, 0])
    }
    return min(
        brute_force_optimal_packing(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def validate_and_group_sequences(rows, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = id_bytes(text)
        ends = range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[4 * start : 4 * end]


def test_lower_bound_never_exceeds_optimum_and_best_fit_matches_reference():
    randint = random.Random(0).randint
    for _ in range(300):
        capacity = randint(1, 30)
        lengths = [randint(1, capacity) for _ in range(randint(1, 7))]
        bins = best_fit_decreasing(np.array(lengths), capacity)
        assert sorted(np.bincount(bins, lengths)) == reference_best_fit(
            lengths, capacity
        )
        assert (
            sum(lengths) / capacity
            <= bin_count_lower_bound(np.array(lengths), capacity)
            <= brute_force_optimal_packing(lengths, capacity)
        )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.full(100, 34), 100) == 50
    assert bin_count_lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_exchanging_pieces_between_suboptimal_partitions_reduces_sequence_count(spark):
    randint = random.Random(0).randint
    pieces_df = create_df(
        spark, [(randint(15, 55),) for _ in range(2000)], {"length": "int"}
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 100, partition_pieces=100, exchanges=rounds).collect()
        for rounds in (0, 3)
    )
    assert len(baseline) == len(exchanged) == 2000
    assert len(validate_and_group_sequences(exchanged, 100)) < len(
        validate_and_group_sequences(baseline, 100)
    )
    assert sum(row.gap > 0 for row in exchanged) < sum(row.gap > 0 for row in baseline)


def test_query_matches_reference_pieces_and_packs_near_optimally(spark):
    data_dir = get_shared_dataset_dir("sf0.001")
    rows = packed_pieces(spark, data_dir).collect()
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(texts, 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len(validate_and_group_sequences(rows, 2048))
        < sum(row.length for row in rows) / 2048 + 2
    )


def test_edge_case_rows_are_packed_and_assembled_without_token_loss(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(
                create_documents_df(spark, EDGE_CASE_DOCUMENTS), "ids"
            ),
            512,
        ),
        512,
    )
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], list(reference_pieces(EDGE_CASE_DOCUMENTS, 512))
    )
    expected = {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in validate_and_group_sequences(rows, 512).items()
    }
    assert (
        dict(collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected
    )


def test_preserves_extra_columns_and_leaves_invalid_lengths_unassigned(spark):
    lengths_df = create_df(
        spark, [(None,), (-1,), (11,), (10,), (0,), (5,), (5,)], {"length": "bigint"}
    )
    packed_df = pack_pieces(with_conflicting_columns(lengths_df, "offset"), 10)
    assert collect_sorted_rows(packed_df.where("sequence_id IS NULL"), "length") == [
        (None,),
        (-1,),
        (11,),
    ]
    assert (
        len(
            validate_and_group_sequences(
                packed_df.dropna(subset="sequence_id").collect(), 10
            )
        )
        == 2
    )
    assert_conflicting_columns_preserved(packed_df)


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(create_documents_df(spark, [])))
    ).isEmpty()
