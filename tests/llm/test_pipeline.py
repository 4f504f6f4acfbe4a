"""End-to-end tests that the packed sequences reflect every corpus pipeline stage."""

import zlib
from collections import Counter

import corpus_pipeline
from ledgermart.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    id_bytes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows, write_parquet

CORPUS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def write_corpus(folder, rows, labels=()):
    write_parquet(folder / "documents.parquet", rows, CORPUS_SCHEMA)
    write_parquet(
        folder / "labels.parquet", labels, {"doc_id": "bigint", "quality": "int"}
    )
    return str(folder)


def test_pipeline_removes_spam_duplicates_and_repeated_lines(spark, tmp_path):
    footer = "\nall rights reserved\nsubscribe today"
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)}
    spam = {doc_id: "BUY!!! NOW!!! " * doc_id for doc_id in range(100, 140)}
    duplicates = {200: clean[5], 201: clean[6] + " and a little more"}
    texts = clean | spam | duplicates | {0: clean[0] + footer, 1: clean[1] + footer}
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | spam]
    # Flip the held-out labels, which must not affect the result.
    labels = [
        (doc_id, label if zlib.crc32(b"%d" % doc_id) % 5 else 1 - label)
        for doc_id, label in labels
    ]
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        labels,
    )

    copy_counts = Counter(
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
    )
    assert copy_counts.keys() == {
        (doc_id, id_bytes(text)) for doc_id, text in (clean | {0: texts[0]}).items()
    }
    assert set(copy_counts.values()) == {1, 2} and 85 <= copy_counts.total() <= 95


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, "two\nlines", None, "web", 9),
        (11, "two\nlines\nmöre", None, "web", 14),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, CORPUS_SCHEMA), "removed_lines"
    )
    data_dir = write_corpus(tmp_path, [])
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    row_counts = []
    for _, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        row_counts.append(docs_df.count())
    assert row_counts[:3] == [len(rows), len(rows), len(rows) - 1]
    assert set(
        collect_sorted_rows(docs_df.where("doc_id = 11"), "text", "n_chars")
    ) == {("möre", 4)}
    assert_conflicting_columns_preserved(docs_df)
    assert pack(spark, docs_df, data_dir).where("piece = 0").count() == row_counts[3]


def test_line_dedup_keeps_only_first_occurrence_of_short_line(spark, tmp_path):
    texts = ["first\nshare this", "share this\nsecond", "share this"]
    docs_df = create_df(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
        CORPUS_SCHEMA,
    )
    result_df = corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (0, texts[0], 16),
        (1, "second", 6),
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
