"""Tests for language model token counts, probability normalization and held-out scores."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm import language_model
from ledgermart.llm.language_model import score_documents, train_language_model
from ledgermart.llm.maxent import CELLS, FEATURES, MaxEnt, hash_context_features
from ledgermart.llm.queries import language_model_scores
from ledgermart.llm.words import split_words
from ledgermart.llm.workers import map_batches
from ledgermart.specs import load_spec_sql
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_corpus_sql,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_shared_dataset_dir


def test_word_hashes_match_iff_words_match():
    words = [
        "a" * size + suffix for size in range(1, 40) for suffix in ("", "b", "\x00")
    ]
    words += ["12345678abcdefghABCDEFGH", "12345678ABCDEFGHabcdefgh"]
    tokenized = split_words(
        pa.array([" ".join(words), None, "", "\n\t".join(words) + " "])
    )
    first, second = tokenized.hashes().reshape(2, -1)
    assert tokenized.counts.tolist() == [len(words), 0, 0, len(words)]
    assert (first == second).all() and len(set(first)) == len(words)


def test_trained_cell_probabilities_sum_to_one_for_each_context():
    cells = np.random.default_rng(0).zipf(1.5, 20_000) % CELLS
    features = hash_context_features(cells + 1, np.arange(len(cells)))
    model = MaxEnt.untrained(np.bincount(cells, minlength=CELLS) + 0.1, rows=512)
    model.learn(features, cells)
    for position in (0, 1, 500):
        repeated_context = np.repeat(features[:, [position]], CELLS, axis=1)
        assert (
            10 ** model.log_probabilities(repeated_context, np.arange(CELLS))
        ).sum() == pytest.approx(1, abs=1e-5)


def test_counts_match_reference_sql_and_model_beats_unigram_on_held_out_data(spark):
    data_dir = get_shared_dataset_dir("sf0.01")
    scores_df = language_model_scores(spark, data_dir)
    assert_matches_corpus_sql(scores_df, data_dir, load_spec_sql("unigram_scores"))
    held_out = scores_df.where("held_out").collect()
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )


def test_learns_word_order_and_non_adjacent_dependencies(spark):
    texts = [
        " ".join(
            f"open{n % 3} w{(n * seed) % 97} close{n % 3}" for n in range(seed, 3000)
        )
        for seed in range(30)
    ]
    model = train_language_model(create_documents_df(spark, enumerate(texts)))
    eval_texts = ["open1 unseen close1", "open1 unseen close2", "close1 unseen open1"]
    matching, mismatched, reversed_order = collect_sorted_rows(
        score_documents(create_documents_df(spark, enumerate(eval_texts)), model)
    )
    assert matching[3] == pytest.approx(reversed_order[3])
    assert matching[4] > max(mismatched[4], reversed_order[4]) + 0.5


@pytest.mark.parametrize("max_common_words", [1 << 20, 1])
def test_distinguishes_rare_words_with_shared_prefix_as_context_and_target(
    spark, max_common_words
):
    frequent_text = " ".join(f"w{number}" for number in range(2100))
    pairs = ["thermal w1", "theatre w2", "w3 thermal", "w4 theatre"]
    swapped = ["theatre w1", "thermal w2", "w3 theatre", "w4 thermal"]
    train_df = create_documents_df(
        spark, enumerate([frequent_text] * 90 + pairs * 40)
    ).coalesce(1)
    model = train_language_model(train_df, rounds=1, max_common_words=max_common_words)
    scores_df = score_documents(
        create_documents_df(spark, enumerate(pairs + swapped)), model
    )
    scores = [score for _, score in collect_sorted_rows(scores_df, "doc_id", "score")]
    assert all(
        pair_score > swapped_score + 0.5
        for pair_score, swapped_score in zip(scores[:4], scores[4:])
    )


def test_shared_cell_leaf_probabilities_start_at_prior_and_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    cells = np.repeat([0, 5, 40, 41, 42, CELLS - 1], [1, 2, 32, 33, 63, 3000])
    leaves = rng.zipf(1.2, 20_000) % len(cells)
    all_leaves = np.arange(len(cells))
    smoothed_counts = np.bincount(leaves, minlength=len(cells)) + 0.1
    features = hash_context_features(leaves + 1, np.arange(len(leaves)))
    repeated_context = np.repeat(features[:, [500]], len(cells), axis=1)
    model = MaxEnt.untrained(smoothed_counts, 512, cells)
    assert 10 ** model.log_probabilities(repeated_context, all_leaves) == pytest.approx(
        smoothed_counts / smoothed_counts.sum(), rel=1e-4
    )
    model.learn(features, leaves)
    assert (
        10 ** model.log_probabilities(repeated_context, all_leaves)
    ).sum() == pytest.approx(1, abs=1e-5)


@pytest.fixture
def sent_steps(monkeypatch):
    """Capture the weight updates that replicas send for averaging, as one Arrow table per round."""
    captured_updates = []

    def spy_map_batches(rows, compute, schema):
        result_df = map_batches(rows, compute, schema)
        if "block" in result_df.columns:
            captured_updates.append(result_df.toArrow())
        return result_df

    monkeypatch.setattr(language_model, "map_batches", spy_map_batches)
    return captured_updates


def test_update_payload_scales_with_corpus_size_not_weight_table_size(
    spark, sent_steps
):
    for count in (150, 750):
        train_df = create_documents_df(
            spark, [(seed, generate_text(seed)) for seed in range(count)]
        )
        assert (
            len(train_language_model(train_df, max_weight_rows=1 << 15).maxent.weights)
            == 1 << 15
        )
    small_corpus_bytes, large_corpus_bytes = np.reshape(
        [updates.nbytes for updates in sent_steps], (2, -1)
    ).sum(axis=1)
    assert large_corpus_bytes > 2 * small_corpus_bytes


@pytest.mark.parametrize(("count", "replicas"), [(100, 1), (250, 2)])
def test_replicas_scale_with_token_count_and_train_on_all_tokens(
    spark, sent_steps, count, replicas
):
    train_df = create_documents_df(
        spark, [(seed, generate_text(seed, vocabulary=500)) for seed in range(count)]
    )
    model = train_language_model(train_df, rounds=1, max_weight_rows=2048)
    assert sent_steps[0]["block"].to_pylist() == [0] * min(
        replicas, spark.sparkContext.defaultParallelism
    )
    # With a vocabulary this small, each word has its own cell, so each token takes two prediction steps.
    assert model.maxent.updates.sum() == 2 * len(FEATURES) * 61 * count


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [generate_text(1, 900)],
        [generate_text(1, 900), None, generate_text(2, 70_000)],
    ],
    ids=len,
)
def test_training_round_applies_weighted_mean_of_replica_deltas(spark, texts):
    model = train_language_model(
        create_documents_df(spark, [(1, generate_text(0, 2000))]),
        rounds=1,
        max_weight_rows=4099,
    )
    initial = model.maxent.replica()
    update_counts = np.zeros_like(initial.updates)
    weighted_deltas = np.zeros(initial.weights.shape)
    for text in texts:
        replica = initial.replica()
        tokens = language_model._Tokens.of(pa.array([text], pa.string()))
        replica.learn(*tokens.as_events(model.common_words, model.bucket_leaves)[:2])
        update_counts += replica.updates - initial.updates
        weighted_deltas += (replica.updates - initial.updates)[:, None] * (
            replica.weights - initial.weights
        )

    partitioned_df = spark.sparkContext.parallelize(
        [(text,) for text in texts], len(texts) or 1
    ).toDF("text string")
    language_model._train_round(
        partitioned_df,
        model.common_words,
        model.bucket_leaves,
        model.maxent,
        len(texts) or 1,
    )
    assert (model.maxent.updates == initial.updates + update_counts).all()
    mean_delta = weighted_deltas / np.maximum(update_counts, 1)[:, None]
    np.testing.assert_allclose(
        model.maxent.weights - initial.weights, mean_delta, rtol=1e-3, atol=1e-4
    )


def test_rare_word_join_gives_exact_counts_for_edge_cases(spark):
    train_rows = [*EDGE_CASE_DOCUMENTS, (8, "THE the The end")]
    eval_rows = [
        *train_rows,
        (9, generate_text(1, vocabulary=9000)),
        (9, "another text under that id"),
    ]
    model = train_language_model(
        with_conflicting_columns(create_documents_df(spark, train_rows)),
        rounds=1,
        max_common_words=4000,
    )
    assert 0 < len(model.common_words) <= 4000
    scores_df = score_documents(
        with_conflicting_columns(create_documents_df(spark, eval_rows), "score"), model
    )

    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text), "end"]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    doc_token_counts = [
        (doc_id, [counts[token] for token in [*words_of(text), "end"]])
        for doc_id, text in eval_rows
    ]
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / total) for count in token_counts),
        )
        for doc_id, token_counts in doc_token_counts
    ]
    assert_same_rows(
        collect_sorted_rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score"),
        expected,
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    empty_df = create_documents_df(spark, [])
    model = train_language_model(empty_df, rounds=1)
    assert score_documents(empty_df, model).isEmpty()
    row = score_documents(create_documents_df(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, round(row.base_score, 9)) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
