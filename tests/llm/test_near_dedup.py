"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm import lsh_forest, near_dedup
from ledgermart.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgermart.llm.queries import near_duplicates
from ledgermart.llm.shingles import (
    fold_sketch,
    compute_minhash_signatures,
    build_parity_sketch,
    compute_shingle_sets,
)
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
    collect_sorted_rows,
    get_shared_dataset_dir,
    read_table_rows,
)


def get_shingles(text, size):
    words = words_of(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_near_dedup(rows, size=5):
    shingle_sets = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if groups[left] != groups[right]
            else 0
        )
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted([groups[left], groups[right]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in groups.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_minhash_estimates_jaccard_and_parity_sketch_bounds_symmetric_difference():
    rng = random.Random(0)
    for num_words in (8, 250, 260, 3000):
        text = generate_text(num_words, num_words)
        left, right = shingle_sets = compute_shingle_sets(
            pa.array(
                [text, apply_random_edits(text, num_words // 50, rng) + " and more" * 3]
            ),
            5,
        )
        overlap = len(np.intersect1d(left, right))
        diff_size = len(np.setxor1d(left, right))
        assert np.equal(
            *compute_minhash_signatures(shingle_sets, 2000)
        ).mean() == pytest.approx(overlap / (overlap + diff_size), abs=0.04)
        length = min(len(build_parity_sketch(shingles)) for shingles in shingle_sets)
        hamming_distance = np.bitwise_count(
            np.bitwise_xor(
                *(
                    fold_sketch(build_parity_sketch(shingles), length)
                    for shingles in shingle_sets
                )
            )
        ).sum()
        assert 0.8 * diff_size <= hamming_distance <= diff_size


def test_query_matches_brute_force(spark):
    data_dir = get_shared_dataset_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert collect_sorted_rows(
        near_duplicates(spark, data_dir)
    ) == brute_force_near_dedup(rows, size=4)


def test_dense_clusters_and_chains_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "_TILE_DOCUMENTS", 50)
    rng = random.Random(1)
    original = generate_text(1, 150)
    variants = [
        apply_random_edits(original, rng.randint(2, 5), rng) for _ in range(300)
    ]
    texts = [
        *variants,
        *(apply_random_edits(text, 3, rng) for text in variants[:60]),
        *[original] * 100,
        generate_text(2, 150),
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_near_dedup(rows)


def test_expanded_search_finds_all_duplicates_without_initial_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup,
        "likeliest_pairs",
        lambda members: lsh_forest.likeliest_pairs(members).limit(0),
    )
    monkeypatch.setattr(near_dedup, "_BROADCAST_IDS", 0)
    words = generate_text(3, 200).split()
    rows = list(
        enumerate(
            " ".join([*words[start : start + 180], f"end{n}"])
            for start in (0, 17)
            for n in range(12)
        )
    )
    groups = collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    )
    assert groups == brute_force_near_dedup(rows) and {row[2] for row in groups} == {0}


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    similar_rows = [
        (20, "a b c d"),
        (21, "A\tB\nC  D e"),
        (22, "ONE"),
        (23, "a row without an id"),
        (24, "a b c x"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *similar_rows]), "kept"
    )
    canonical_ids = {21: 20, 22: 4}
    expected = [
        (
            doc_id,
            len(get_shingles(text, 1)),
            canonical_ids.get(doc_id, doc_id),
            doc_id not in canonical_ids,
        )
        for doc_id, text in [*EDGE_CASE_DOCUMENTS, *similar_rows]
    ]
    assert_same_rows(
        find_near_duplicate_groups(docs_df, Similarity(shingle_words=1)).collect(),
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs_df, Similarity(shingle_words=1))
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        {*EDGE_CASE_DOCUMENTS, *similar_rows} - {*similar_rows[1:3]},
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
