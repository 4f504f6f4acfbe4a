"""Tests for source mixing: targets match hand-computed values and copy counts match sampling rates."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgermart.llm.mixing import mix_sources, plan_mixture, with_copy_counts
from ledgermart.llm.queries import source_mixture
from ledgermart.specs import load_spec_sql
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENT_WITH_SOURCE_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    create_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shared_dataset_dir,
)


def create_corpus_df(spark, doc_counts):
    """Create a DataFrame with the given number of single-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_documents_df(
        spark,
        [(doc_id, "word", source) for doc_id, source in enumerate(sources)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )


def test_query_matches_reference_sql_and_meets_targets_within_tolerance(spark):
    data_dir = get_shared_dataset_dir("sf0.1")
    mixture_df = source_mixture(spark, data_dir)
    assert_matches_corpus_sql(mixture_df, data_dir, load_spec_sql("mixture_targets"))
    source_stats = (
        mixture_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("copies"))
        .collect()
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.03) and max_copies <= 2
        for _, target, sampled_size, max_copies in source_stats
    )
    assert "Python" not in get_physical_plan(
        mixture_df
    ) and "hashpartitioning" not in get_physical_plan(mixture_df)


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    docs_df = create_corpus_df(
        spark, {"Z": 10, "a": 40, "\uffee": 100, "\U0001f600": 80, None: 170}
    )
    targets = collect_sorted_rows(
        plan_mixture(docs_df, (5, 2, 1), budget=1.5), "source", "target"
    )
    assert_same_rows(
        targets,
        [
            ("Z", 20.0),
            ("a", 80.0),
            ("\uffee", 340 / 3),
            ("\U0001f600", 160.0),
            (None, 680 / 3),
        ],
    )
    assert {
        rate
        for (rate,) in collect_sorted_rows(
            plan_mixture(docs_df, (5, 2, 1), budget=9), "rate"
        )
    } == {2.0}


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    docs_df = create_corpus_df(spark, {"up": 3000, "down": 3000, "unnamed": 1500})
    plan_df = plan_mixture(docs_df, {"up": 9, "down": 1}, max_rate=10, seeds=[0])
    mixed_rows = collect_sorted_rows(mix_sources(docs_df, plan_df), "source", "doc_id")
    assert mixed_rows == collect_sorted_rows(
        mix_sources(docs_df.repartition(7), plan_df), "source", "doc_id"
    )
    for source, rate in (("up", 2.25), ("down", 0.25), ("unnamed", 0)):
        copy_counts = Counter(doc_id for name, doc_id in mixed_rows if name == source)
        assert set(copy_counts.values()) <= {math.floor(rate), math.ceil(rate)}
        assert copy_counts.total() == pytest.approx(
            3000 * rate, abs=4 * math.sqrt(3000 * 0.25 * 0.75)
        )


def test_edge_case_rows_are_counted_and_upsampled_unchanged(spark):
    rows = [(*row, None) for row in EDGE_CASE_DOCUMENTS]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, (9, None, "wordless")], DOCUMENT_WITH_SOURCE_SCHEMA
        ),
        "size",
    )
    plan_df = plan_mixture(docs_df, {None: 1, "wordless": 1}, budget=2)
    mixed_df = mix_sources(docs_df, plan_df)
    assert_same_rows(
        collect_sorted_rows(mixed_df, *DOCUMENT_WITH_SOURCE_SCHEMA, "size"),
        [(*row, "kept") for row in rows * 2],
    )
    assert_conflicting_columns_preserved(mixed_df)
    expected = [(doc_id, len(words_of(text)), 2) for doc_id, text, _ in rows]
    assert_same_rows(
        collect_sorted_rows(
            with_copy_counts(docs_df, plan_df), "doc_id", "size", "copies"
        ),
        [*expected, (9, 0, 0)],
    )


def test_empty_input_returns_empty_plan_that_samples_no_rows(spark):
    plan_df = plan_mixture(create_corpus_df(spark, {}), (1,))
    assert (
        plan_df.isEmpty()
        and mix_sources(create_corpus_df(spark, {"unplanned": 3}), plan_df).isEmpty()
    )
