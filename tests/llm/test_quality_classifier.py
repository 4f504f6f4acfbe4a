"""Tests for the quality classifier's gradients, held-out accuracy and attention weights."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from ledgermart.llm.attention_network import AttentionNetwork
from ledgermart.llm.quality_classifier import (
    PASSAGE_WORDS,
    drop_low_quality,
    encode_passages,
    train_quality_classifier,
    with_quality_score,
)
from ledgermart.llm.queries import quality_scores, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows, get_shared_dataset_dir

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def generate_article(seed, spam_index=None):
    """Generate a six-passage article, optionally turning one passage into all-caps spam."""
    passages = [generate_text(10 * seed + index, PASSAGE_WORDS) for index in range(6)]
    if spam_index is not None:
        passages[spam_index] = passages[spam_index].upper().replace(" ", "!!! ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def network(spark):
    randrange = random.Random(0).randrange
    docs_df = create_documents_df(
        spark,
        [
            *(
                (n, generate_article(n, None if n % 2 else randrange(6)))
                for n in range(10, 210)
            ),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    labels = [
        *((n, n % 2) for n in range(10, 210)),
        (1, 1),
        (2, None),
        (None, 0),
        (6, 1),
        (6, 1),
        (999, 0),
    ]
    return train_quality_classifier(
        with_conflicting_columns(docs_df, "quality"),
        create_df(spark, labels, LABEL_SCHEMA),
        steps=300,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = AttentionNetwork.untrained(features=5).weights
    model = AttentionNetwork(
        {
            name: rng.normal(0, 0.4, value.shape)
            for name, value in initial_weights.items()
        }
    )
    passages = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, delta):
        scores = (
            AttentionNetwork(model.weights | {name: model.weights[name] + delta})
            .forward(passages, sizes)
            .scores
        )
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(passages, sizes, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )


def test_batch_encoding_matches_individual_encoding():
    texts = [
        generate_article(1),
        None,
        generate_article(1),
        "same same",
        "same same",
        generate_article(2, 3),
    ]
    expected = np.vstack(
        [encode_passages(pa.array([text], pa.string()))[0] for text in texts]
    )
    assert (encode_passages(pa.array(texts))[0] == expected).all()


def test_held_out_documents_are_classified_correctly(spark):
    data_dir = get_shared_dataset_dir("sf0.1")
    predictions_df = quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        predictions_df.where("held_out").groupBy("quality").agg(avg("predicted"))
    )
    assert false_positive_rate < 0.03 and true_positive_rate > 0.995


def test_single_spam_passage_causes_rejection_and_has_highest_attention(spark, network):
    eval_df = create_documents_df(
        spark,
        [
            (index, generate_article(500 + index, index if index < 6 else None))
            for index in range(12)
        ],
    )
    for index, (score, attention) in collect_sorted_rows(
        with_quality_score(eval_df, network), "doc_id", "quality"
    ):
        assert sum(attention) == pytest.approx(1)
        assert (
            (score < 0.1 and np.argmax(attention) == index)
            if index < 6
            else score > 0.9
        )
    filtered_df = drop_low_quality(
        with_conflicting_columns(eval_df, "quality"), network
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "quality") == [
        (index, "kept") for index in range(6, 12)
    ]
    assert_conflicting_columns_preserved(filtered_df)


def test_edge_case_scores_depend_only_on_text(spark, network):
    scored_rows = collect_sorted_rows(
        with_quality_score(create_documents_df(spark, EDGE_CASE_DOCUMENTS), network),
        "text",
        "quality.score",
    )
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        len(
            {
                round(score, 12)
                for text, score in scored_rows
                if not (text or "").strip()
            }
        )
        == 1
    )


def test_model_trained_on_empty_input_returns_neutral_score(spark):
    empty_df = create_documents_df(spark, [])
    network = train_quality_classifier(empty_df, create_df(spark, [], LABEL_SCHEMA))
    assert drop_low_quality(empty_df, network).isEmpty()
    assert (
        with_quality_score(create_documents_df(spark, [(1, "any text")]), network)
        .first()
        .quality.score
        == 0.5
    )
