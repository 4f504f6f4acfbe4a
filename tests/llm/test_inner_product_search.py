"""Tests for pruned top-k inner product search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgermart.llm import inner_product_search
from ledgermart.llm.inner_product_search import quantize, top_inner_products
from ledgermart.llm.queries import nearest_embeddings
from ledgermart.specs import load_spec_sql
from tests.llm.support import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import collect_sorted_rows, get_shared_dataset_dir

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def create_vector_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )


def brute_force_top_k(vectors, queries, k):
    def get_distinct_valid_rows(rows):
        return {
            (key, tuple(vector))
            for key, vector in rows
            if None not in (key, vector) and None not in vector
        }

    def clamped_inner_product(left, right):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    return sorted(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in get_distinct_valid_rows(queries)
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-clamped_inner_product(query, vector), key)
                for key, vector in get_distinct_valid_rows(vectors)
                if key != query_id
            )[:k],
            start=1,
        )
    )


def generate_anisotropic_vectors(count, dim=24):
    rng = np.random.default_rng(0)
    scaled = (
        rng.normal(size=(count, dim))
        * 0.7 ** np.arange(dim)
        * rng.lognormal(5, 1, (count, 1))
    )
    return (scaled @ np.linalg.qr(rng.normal(size=(dim, dim)))[0]).astype(int)


def test_query_matches_reference_sql(spark):
    data_dir = get_shared_dataset_dir("sf0.1")
    assert_matches_corpus_sql(
        nearest_embeddings(spark, data_dir),
        data_dir,
        load_spec_sql("nearest_embeddings"),
    )


EDGE_CASE_VECTORS = [
    *(
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [1, 2, 3]),
        (5, [1, 2, 3]),
    ),
    *(
        (6, [-7]),
        (6, [3, 1]),
        (7, [2**62, 2**62]),
        (8, [-(2**63), 1]),
        (9, [2**53 + 1, -(2**53)]),
        (10, [1, 1]),
    ),
]
CASES = {
    "uneven lengths": (
        list(enumerate(generate_anisotropic_vectors(1500).tolist())),
        50,
        10,
        600,
    ),
    "a third are copies": (
        [(n, [3, 4] if n % 3 == 0 else [n % 5 - 2, n % 7 - 3]) for n in range(200)],
        3,
        4,
        32,
    ),
    "odd rows": (EDGE_CASE_VECTORS, 1, 2, 3),
    "fewer than k": (EDGE_CASE_VECTORS, 1, 20, 4),
    "no rows": ([], 1, 10, 4),
}


@pytest.mark.parametrize(
    ("rows", "every", "k", "block_rows"), CASES.values(), ids=CASES
)
def test_top_inner_products_matches_brute_force(spark, rows, every, k, block_rows):
    vectors_df, queries_df = (
        spark.createDataFrame(create_vector_table(subset))
        for subset in (rows, rows[::every])
    )
    result_df = top_inner_products(
        with_conflicting_columns(vectors_df, "norm", "score"), queries_df, k, block_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, rows[::every], k)


def test_most_pairs_are_pruned_before_scoring(monkeypatch):
    matrix = generate_anisotropic_vectors(30_000)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    rotation = np.linalg.svd(matrix.T @ matrix.astype(float))[0]
    vectors = inner_product_search._Vectors.of(
        create_vector_table(enumerate(matrix.tolist())).to_batches()[0], rotation
    )
    exact_products = inner_product_search._exact_products
    pair_counts = []

    def spy_exact_products(left, rows, right, columns):
        pair_counts.append(len(rows))
        return exact_products(left, rows, right, columns)

    monkeypatch.setattr(inner_product_search, "_exact_products", spy_exact_products)
    inner_product_search._scan_top_k(
        vectors[::1000], np.full(30, -math.inf), vectors, k=10
    )
    assert len(pair_counts) < 15 and sum(pair_counts[1:]) < 300


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -1e-9], [], None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    embeddings_df = spark.createDataFrame(
        pa.table({"embedding": pa.array(embeddings, pa.list_(pa.float32()))})
    )
    quantized = [
        row[0] for row in embeddings_df.select(quantize(col("embedding"))).collect()
    ]
    assert quantized == [[512, -1], [], None, None, None, None, [2**63 - 1]]
