"""Tests for the suffix array and line deduplication, checked against a naive suffix sort and a sequential scan."""

import os.path
import random

import pytest

from ledgermart.llm.line_dedup import remove_repeated_lines
from ledgermart.llm.queries import texts_without_repeated_lines
from ledgermart.llm.suffix_array import build_suffix_array
from ledgermart.session import scoped_settings
from ledgermart.sources.scratch import ScratchMaterializer
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    get_shared_dataset_dir,
    read_table_rows,
)


def reference_line_dedup(rows, min_lines=1, long_line_words=50):
    """Yield (doc_id, text, removed line count) after removing previously seen line windows and long lines."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for index, line in enumerate(lines):
            windows = (
                {tuple(lines[index : index + min_lines])}
                if index + min_lines <= len(lines)
                else set()
            )
            runs = windows | (
                {(line,)} if len(words_of(line)) >= long_line_words else set()
            )
            removed_indices.update(
                index + offset for run in runs & seen for offset in range(len(run))
            )
            seen |= runs
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize("doublings_per_round", [1, 2])
def test_suffix_array_ranks_lcp_and_intervals_match_naive_sort(
    spark, doublings_per_round
):
    choice = random.Random(0).choice
    sequences = [
        [choice([-5, 3]) for _ in range(choice(range(1, 12)))] for _ in range(40)
    ] + [[3] * 11, [3] * 11]
    suffixes = [
        tuple(sequence[start:])
        for sequence in sequences
        for start in range(len(sequence))
    ]
    rows = [
        (position, len(suffix), suffix[0]) for position, suffix in enumerate(suffixes)
    ]
    symbols_df = create_df(
        spark, rows, {"position": "bigint", "remaining": "int", "symbol": "bigint"}
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        entries_df = build_suffix_array(
            symbols_df, ScratchMaterializer(spark), doublings_per_round
        ).with_intervals(2)
        actual = collect_sorted_rows(entries_df, "rank", "position", "lcp", "interval")

    sorted_suffixes = sorted(set(suffixes))
    expected = []
    for rank, (previous, suffix) in enumerate(
        zip([(), *sorted_suffixes], sorted_suffixes)
    ):
        lcp = len(os.path.commonprefix([previous, suffix]))
        expected.append(
            (rank, suffixes.index(suffix), lcp, rank if lcp < 2 else expected[-1][3])
        )
    assert actual == expected


def test_query_matches_reference_dedup(spark):
    data_dir = get_shared_dataset_dir("sf0.01")
    result_df = texts_without_repeated_lines(spark, data_dir)
    expected = reference_line_dedup(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == list(
        expected
    )
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_low_cardinality_lines_match_reference_dedup(spark, min_lines):
    rng = random.Random(min_lines)
    lines = [*"abcde", "a long line", "another long line"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in range(60)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines, long_line_words=3
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == list(
        reference_line_dedup(rows, min_lines, 3)
    )


def test_keeps_only_first_occurrence_of_short_line_between_unique_lines(spark):
    rows = [
        (doc_id, f"before {doc_id}\nshare this\nafter {doc_id}") for doc_id in range(12)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, [*rows, (12, "twice\nonce\ntwice")])
    )
    deduplicated_rows = [
        (doc_id, f"before {doc_id}\nafter {doc_id}") for doc_id in range(1, 12)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        *deduplicated_rows,
        (12, "twice\nonce"),
    ]


@pytest.mark.parametrize(
    ("options", "with_solo_line"),
    [
        ({}, ("own\n\n\nmore", [(2, 5), (8, 8)])),
        ({"min_lines": 2}, ("own\n\n\nmore\nsolo", [(2, 5)])),
    ],
)
def test_handles_edge_cases_blank_lines_and_maximal_runs(
    spark, options, with_solo_line
):
    long_line = generate_text(1, words=50)
    many_lines = "\n".join(map(str, range(30_000)))
    cases = [
        (10, f"a\nb\nc\nsolo\n{long_line}", None, []),
        (11, "own\n\na\n \nb\nc\n\nmore\nsolo", *with_solo_line),
        (12, f"b\nc\nbetween\n{long_line}", "between", [(0, 1), (3, 3)]),
        (12, f"b\nc\nbetween\n{long_line}", "between", [(0, 1), (3, 3)]),
        (12, "another text under that id", None, []),
        (13, "echo\necho\necho\necho", "echo", [(1, 3)]),
        (14, "one\nrow", None, []),
        (14, "one\nrow", None, []),
        (15, many_lines, None, []),
        (16, many_lines, "", [(0, 29_999)]),
        (None, "a\nb\n", "", [(0, 1)]),
        *((doc_id, text, None, []) for doc_id, text in EDGE_CASE_DOCUMENTS),
    ]
    result_df = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, cases), "removed_runs"),
        **options,
    )
    expected = [
        (doc_id, text if expected_text is None else expected_text, runs)
        for doc_id, text, expected_text, runs in cases
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "text", "removed_runs"), expected
    )
    assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
