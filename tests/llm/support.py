"""Small test corpora and plain Python reference implementations of logic shared by the operators."""

import os
import random
import re
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from tokenizers import Tokenizer

from tests.support import assert_same_rows, create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCUMENT_WITH_SOURCE_SCHEMA = DOCUMENT_SCHEMA | {"source": "string"}
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "position",
    "item",
    "hash",
    "rate",
    "seed",
    "features",
    "runs",
    "count",
    "a.b",
)


def generate_text(seed, words=60, vocabulary=5000):
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Ünï çödé \U0001f600 no\u00a0break\x00nul İ"),
    (6, "twice the same row"),
    (6, "twice the same row"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, generate_text(0, words=400_000)),
    (7, "x" * 100_000),
]


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_df(spark, rows, schema).repartition(3, "doc_id")


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *(
            f"'kept' AS `{name}`"
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(result_df):
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert distinct_rows == [("kept",) * len(CONFLICTING_COLUMN_NAMES)]


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def id_bytes(text):
    token_ids = plain_tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, 0], "<u4").tobytes()


def assert_matches_corpus_sql(result_df, data_dir, sql):
    """Assert that the result has the same rows as a DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            if Path(data_dir, f"{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(
            result_df.select(*expected.columns).collect(), expected.fetchall()
        )
