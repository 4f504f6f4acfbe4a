"""Tests for IBLT fingerprint decoding, checked against Python set differences."""

import pytest
import xxhash
from pyspark.sql.functions import lit, transform

from ledgermart.llm.fingerprints import (
    TABLE_WIDTH,
    compare_versions,
    diff_fingerprints,
    fingerprint_documents,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def make_paragraphs(*ranges):
    return "\n".join(f"paragraph {number}" for numbers in ranges for number in numbers)


def digests(text):
    unsigned = (
        xxhash.xxh64_intdigest(line, 42)
        for line in (text or "").encode().split(b"\n")
        if line.strip()
    )
    return {digest - (digest >> 63 << 64) for digest in unsigned}


def test_compare_versions_recovers_all_changes_and_widens_table_as_needed(spark):
    versions = {
        1: (make_paragraphs(range(5000)), make_paragraphs(range(2, 5003))),
        2: (make_paragraphs(range(20_000)), make_paragraphs(range(15_000, 30_000))),
        3: (
            make_paragraphs(range(9), range(9)),
            make_paragraphs(range(8, -1, -1)) + "\n\n \n",
        ),
        4: (None, ""),
        5: (None, "Żółw"),
        None: ("no id", "no id\neither"),
        **{
            10
            + size: (
                make_paragraphs(range(size)),
                make_paragraphs(range(size // 2, 2 * size)),
            )
            for size in range(40)
        },
    }
    before, after = (
        [(doc_id, texts[side]) for doc_id, texts in versions.items()] for side in (0, 1)
    )
    versions |= {6: ("only before", None), 7: (None, "only after")}
    diff_df = compare_versions(
        with_conflicting_columns(
            create_documents_df(spark, [*before, *before[2:], (6, "only before")]),
            "before",
        ),
        create_documents_df(spark, [*after, (7, "only after")]),
    )
    rows_by_id = {row.doc_id: row for row in diff_df.collect()}
    assert rows_by_id.keys() == versions.keys() and "Python" not in get_physical_plan(
        diff_df
    )
    for doc_id, texts in versions.items():
        (old, new), row = map(digests, texts), rows_by_id[doc_id]
        assert (sorted(row.removed), sorted(row.added)) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.likeness == pytest.approx(
            2 * len(old & new) / (len(old) + len(new)) if old | new else 1
        )
    assert (
        rows_by_id[1].width == TABLE_WIDTH and rows_by_id[2].width > 1000 * TABLE_WIDTH
    )


def test_diff_fingerprints_decodes_small_diffs_and_flags_large_diffs_incomplete(spark):
    texts = [
        make_paragraphs(range(900)),
        make_paragraphs(range(1, 902)),
        make_paragraphs(range(500)),
        None,
    ]
    baseline, *others = (
        row[1]
        for row in collect_sorted_rows(
            fingerprint_documents(create_documents_df(spark, enumerate(texts))).drop(
                "text"
            )
        )
    )
    differences = transform(
        lit(others), lambda other: diff_fingerprints(lit(baseline), other)
    )
    small_diff, large_diff, null_text_diff = (
        spark.range(1).select(differences).first()[0]
    )
    assert (
        small_diff.complete
        and not large_diff.complete
        and not null_text_diff.complete
        and len(baseline) < 2100
    )
    assert (set(small_diff.removed), set(small_diff.added)) == (
        digests(make_paragraphs([0])),
        digests(make_paragraphs([900, 901])),
    )


def test_edge_case_fingerprints_match_iff_paragraph_sets_match(spark):
    result_df = fingerprint_documents(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), "fingerprint"
        )
    )
    pairs = [
        (frozenset(digests(text)), fingerprint)
        for text, fingerprint in collect_sorted_rows(result_df, "text", "fingerprint")
    ]
    assert len(pairs) == len(EDGE_CASE_DOCUMENTS) and dict(pairs)[frozenset()] == "iblt"
    assert len(set(pairs)) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        fingerprint_documents(empty_df).isEmpty()
        and compare_versions(empty_df, empty_df).isEmpty()
    )
