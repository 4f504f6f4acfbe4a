"""Tests for URL rules on hand-computed cases and for the boosted tree model on held-out URLs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, when

from ledgermart.llm.boosted_trees import fit_boosted_trees
from ledgermart.llm.queries import URL_RULES, url_verdicts
from ledgermart.llm.url_filter import (
    UrlRule,
    _entropy,
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from ledgermart.specs import load_spec_sql
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    get_shared_dataset_dir,
)

LABELLED_URL_SCHEMA = {"url": "string", "blocked": "boolean"}


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs: benign pages, plus blocked URLs with random hosts, tracking parameters or a spam suffix."""
    rng = random.Random(seed)
    for _ in range(count):
        word = rng.choice(["news", "garden", "library", "maps"])
        number = rng.randrange(10**5)
        yield rng.choice(
            [
                (f"https://{word}.example/{word}/{number}", False),
                (f"https://www.{word}.test/{word}?page={number}", False),
                (f"https://{rng.getrandbits(60):x}.example/{word}", True),
                (f"https://{word}.test/r?a={number}&b=1&c=2&d=3", True),
                (f"https://{word}.invalid/{word}/{number}", True),
            ]
        )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        create_df(spark, [("http://unlabelled.example", None)], LABELLED_URL_SCHEMA)
    )


def test_rule_verdicts_match_sql_and_model_classifies_unmatched_urls(spark):
    data_dir = get_shared_dataset_dir("sf0.1")
    verdicts_df = url_verdicts(spark, data_dir)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_matches_corpus_sql(rule_verdicts_df, data_dir, load_spec_sql("url_rulings"))
    unmatched_rows = collect_sorted_rows(
        verdicts_df.where("rule IS NULL"), "host", "verdict"
    )
    assert {verdict for host, verdict in unmatched_rows if "casino" in host} == {
        "block"
    }
    assert sum(verdict == "block" for _, verdict in unmatched_rows) < 0.15 * len(
        unmatched_rows
    )
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "hashpartitioning" not in get_physical_plan(verdicts_df)


def test_classifies_held_out_urls_correctly(spark):
    train_df = create_df(
        spark,
        [*generate_labelled_urls(1, 2000), (None, False), ("", False)] * 2,
        LABELLED_URL_SCHEMA,
    )
    model = train_url_model(
        with_conflicting_columns(train_df, "label"), max_examples=2000
    )
    classified_df = classify_urls(
        create_df(spark, generate_labelled_urls(2, 500), LABELLED_URL_SCHEMA), model
    )
    assert collect_sorted_rows(
        classified_df.select("blocked", "verdict").distinct()
    ) == [(False, "allow"), (True, "block")]


def test_suffix_statistics_include_urls_outside_training_sample(spark):
    # The URLs and their suffixes are synthetic.
    common_urls = [(f"https://site.example/{number}", False) for number in range(170)]
    rare_urls = [(f"https://site.rare{number}/", True) for number in range(30)]
    model = train_url_model(
        create_df(spark, common_urls + rare_urls * 2, LABELLED_URL_SCHEMA),
        max_examples=20,
        trees=1,
        depth=1,
    )
    suffix_stats = {
        suffix: stats
        for suffix, *stats in collect_sorted_rows(
            model.suffixes, "suffix", "suffix_share", "suffix_rate"
        )
    }
    assert suffix_stats.pop("example") == pytest.approx([170 / 200, 3 / 190])
    assert suffix_stats == {
        f"rare{number}": pytest.approx([1 / 200, 4 / 21]) for number in range(30)
    }
    assert model.block_rate == pytest.approx(30 / 200)


def test_boosted_ensemble_outperforms_single_tree(spark):
    features = np.random.default_rng(0).random((4000, 3))
    df = spark.createDataFrame(
        pa.table(
            {"features": features.tolist(), "label": (features.sum(axis=1) > 1.5) * 1}
        )
    )
    model = fit_boosted_trees(df.limit(3000), trees=12, depth=1, learning_rate=1)

    def compute_accuracy():
        is_correct = (model.probability(col("features")) > 0.5) == (col("label") == 1)
        return df.offset(3000).agg(avg(is_correct.cast("int"))).first()[0]

    assert compute_accuracy() > 0.87
    del model.trees[1:]
    assert compute_accuracy() < 0.75


def test_entropy_is_in_bits_per_byte(spark):
    texts = ["", "aaaa", "abab", "abcd", "é", "aab"]
    entropies = spark.range(1).select(*(_entropy(lit(text)) for text in texts)).first()
    assert list(entropies) == pytest.approx([0, 0, 1, 2, 1, 0.9182958])


def test_url_parsing_and_rule_matching_handle_edge_cases(spark, untrained):
    long_path = "/" + "中x" * 200_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.example.net/x", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/",
            "a.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/?q=/en/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x?y://net/a\nb#://org/fr/", "net", "/a\nb", "net/", "block"),
        ("://É.example.com/de/", "É.example.com", "/de/", "example.com/de/", "block"),
        ("http://a.tie/bc", "a.tie", "/bc", "tie/bc", "block"),
        (f"http://org/fr{long_path}", "org", f"/fr{long_path}", "org/fr/", "allow"),
    ] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, cases, {"url": "string"}), "host", "verdict"
    )
    classified_df = classify_urls(
        pages_df,
        untrained,
        [*URL_RULES, UrlRule("allow", "a.tie", "/"), UrlRule("block", "tie", "/bc")],
    )
    assert_same_rows(
        collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict"),
        cases,
    )
    assert_conflicting_columns_preserved(classified_df)


def test_weak_labels_match_whole_words_in_host(spark):
    cases = [
        ("http://my-CASINO7.example/", True),
        ("http://roads.example/casino", False),
        (None, False),
    ]
    assert_same_rows(
        label_by_host_words(create_df(spark, cases, {"url": "string"})).collect(), cases
    )


def test_empty_input_returns_no_verdicts(spark, untrained):
    assert classify_urls(create_df(spark, [], LABELLED_URL_SCHEMA), untrained).isEmpty()
