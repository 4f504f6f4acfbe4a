"""Exact top-k maximum inner product search over integer vectors.

Vectors are sorted by descending norm and split into blocks. Each query searches the first block to get a score
threshold, and is then shuffled only to blocks whose maximum norm is large enough to reach it. Within a block,
vectors are rotated into the SVD basis so that the leading dimensions account for most of the inner product. A pair is
pruned once its partial sum plus the Cauchy-Schwarz bound on the remainder falls below the threshold (Li, Chan, Yiu and
Mamoulis, "FEXIPRO", 2017). The remaining pairs are scored with integer arithmetic, so results have no rounding error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from ledgermart.llm.arrays import enumerate_lists
from ledgermart.llm.ordering import with_row_index
from ledgermart.llm.workers import WorkerResults, map_groups
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.sources.scratch import materialize, scratch_space

_PARTIAL_SUMS = 8
_QUERIES_PER_BATCH = 256
_VECTORS_PER_BATCH = 512
_COMPONENTS_PER_BATCH = 1 << 20
# Below this fraction of remaining pairs, scoring them individually is cheaper than computing another partial sum.
_SPARSE_PAIR_FRACTION = 0.01
# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    block_size: int = 8192,
    svd_sample_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. A task holds at most
    ``block_size`` rows from each side. The rotation is fitted on at most ``svd_sample_size`` vectors and affects
    only performance.

    Rows with a null id, vector or component are dropped, and identical rows are deduplicated. Different vectors with
    the same id stay separate rows. Shorter vectors are zero-padded. Scores that overflow int64 are clamped.
    """
    with scratch_space(vectors_df.sparkSession) as save:
        vectors_df, queries_df = (
            with_row_index(
                _filter_valid_vectors(df), [desc("norm"), "vec_id"], "position", save
            )
            for df in (vectors_df, queries_df)
        )
        (num_vectors, width), (num_queries, query_width) = (
            df.agg(count("*"), F.max(size("vector"))).first()
            for df in (vectors_df, queries_df)
        )
        num_blocks = math.ceil(num_vectors / block_size)
        num_batches = math.ceil(num_queries / block_size)
        sample_df = vectors_df.where(
            col("position") % max(1, math.ceil(num_vectors / svd_sample_size)) == 0
        )
        rotation = _compute_singular_vectors(
            sample_df, max(width or 1, query_width or 1)
        )
        chunk_id = expr(f"position div {block_size}")
        vectors_df = vectors_df.withColumn("block", chunk_id).drop("position")
        queries_df = queries_df.withColumn("batch", chunk_id).withColumnRenamed(
            "position", "query"
        )

        def search_blocks(probes_df: DataFrame, num_groups: int) -> DataFrame:
            probed_vectors_df = vectors_df.join(
                probes_df.select("batch", "block").distinct(), "block"
            )
            union_df = probes_df.unionByName(
                probed_vectors_df, allowMissingColumns=True
            )
            schema = "query long, query_id long, vec_id long, score long"
            return map_groups(
                union_df,
                ["batch", "block"],
                partial(_search_block, rotation=rotation, k=k),
                schema,
                num_groups,
            )

        initial_hits_df = save(
            search_blocks(
                queries_df.withColumns({"block": lit(0), "to_beat": lit(-math.inf)}),
                num_batches,
            )
        )
        remaining_hits_df = search_blocks(
            _find_candidate_blocks(
                queries_df, initial_hits_df, vectors_df, num_blocks, k
            ),
            num_batches * (num_blocks - 1),
        )
        top_k_df = top_n_per_group(
            initial_hits_df.unionByName(remaining_hits_df),
            ["query"],
            [desc("score"), "vec_id"],
            k,
            "rank",
        )
        return materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    ).distinct()
    return valid_df.withColumn(
        "norm", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    )


def _compute_singular_vectors(sample_df: DataFrame, width: int) -> np.ndarray:
    """Return the sample's right singular vectors as columns of an orthogonal matrix, by descending singular value."""
    matrix = _pad_vectors(
        sample_df.select("vector").toArrow()["vector"].combine_chunks(), width
    ).astype(float)
    return np.linalg.svd(matrix.T @ matrix)[0]


def _find_candidate_blocks(
    queries_df: DataFrame,
    hits_df: DataFrame,
    vectors_df: DataFrame,
    blocks: int,
    k: int,
) -> DataFrame:
    """Pair each query with every remaining block whose norm bound reaches its score threshold (``to_beat``)."""
    has_threshold = (count("*") == k) & (F.min("score") > _INT64_INFO.min)
    thresholds_df = hits_df.groupBy("query").agg(
        when(has_threshold, F.min("score").cast("double")).alias("to_beat")
    )
    max_norms_df = (
        vectors_df.where("block > 0")
        .groupBy("block")
        .agg(F.max("norm").alias("longest"))
    )
    return (
        queries_df.join(thresholds_df, "query", "left")
        .fillna(-math.inf, "to_beat")
        .withColumn("block", explode(sequence(lit(1), lit(max(1, blocks - 1)))))
        .join(max_norms_df, "block")
        .where(col("norm") * col("longest") * (1 + _BOUND_TOLERANCE) >= col("to_beat"))
        .drop("longest")
    )


@dataclass(frozen=True)
class _Vectors:
    """Vectors in ``exact`` integer and ``rotated`` form, with residual norms (``rest``) at each partial-sum offset."""

    ids: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, rotation: np.ndarray) -> _Vectors:
        exact = _pad_vectors(rows["vector"], len(rotation))
        rotated = exact @ rotation
        residual_norms = np.column_stack(
            [
                np.linalg.norm(rotated[:, offset:], axis=1)
                for offset in _partial_sum_offsets(len(rotation))
            ]
        )
        return cls(rows["vec_id"].to_numpy(), exact, rotated, residual_norms)

    def __getitem__(self, rows: slice | np.ndarray) -> _Vectors:
        return _Vectors(
            self.ids[rows], self.exact[rows], self.rotated[rows], self.rest[rows]
        )


def _search_block(rows: pa.RecordBatch, rotation: np.ndarray, k: int) -> WorkerResults:
    queries = rows.filter(rows["query"].is_valid())
    vectors = _Vectors.of(
        rows.filter(rows["query"].is_null()).sort_by([("norm", "descending")]), rotation
    )
    for start in range(0, queries.num_rows, _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        query_indices, vec_ids, scores = _scan_top_k(
            _Vectors.of(batch, rotation), batch["to_beat"].to_numpy().copy(), vectors, k
        )
        yield batch["query"].take(query_indices), batch["vec_id"].take(
            query_indices
        ), vec_ids, scores


def _scan_top_k(
    queries: _Vectors, to_beat: np.ndarray, vectors: _Vectors, k: int
) -> np.ndarray:
    """Return each query's top ``k`` hits as an array with three rows: query index, vector id and score."""
    top_hits = np.empty((3, 0), np.int64)
    for start in range(0, len(vectors.ids), _VECTORS_PER_BATCH):
        batch = vectors[start : start + _VECTORS_PER_BATCH]
        active = np.flatnonzero(
            queries.rest[:, 0] * batch.rest[0, 0] * (1 + _BOUND_TOLERANCE) >= to_beat
        )
        if not len(active):
            break
        rows, columns = _find_candidate_pairs(queries[active], to_beat[active], batch)
        scores = _exact_products(queries.exact, active[rows], batch.exact, columns)
        hits = np.hstack([top_hits, [active[rows], batch.ids[columns], scores]])
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        ranks = enumerate_lists(np.bincount(hits[0]))[1]
        top_hits = hits[:, ranks < k]
        query_indices, _, kth_scores = hits[
            :, (ranks == k - 1) & (hits[2] > _INT64_INFO.min)
        ]
        to_beat[query_indices] = np.maximum(to_beat[query_indices], kth_scores)
    return top_hits


def _find_candidate_pairs(
    queries: _Vectors, to_beat: np.ndarray, vectors: _Vectors
) -> tuple[np.ndarray, np.ndarray]:
    score_gap = to_beat[:, None] - _BOUND_TOLERANCE * np.outer(
        queries.rest[:, 0], vectors.rest[:, 0]
    )
    candidate_mask = queries.ids[:, None] != vectors.ids
    for stage, (start, stop) in enumerate(
        pairwise(_partial_sum_offsets(queries.rotated.shape[1])), start=1
    ):
        score_gap -= queries.rotated[:, start:stop] @ vectors.rotated[:, start:stop].T
        candidate_mask &= (
            np.outer(queries.rest[:, stage], vectors.rest[:, stage]) >= score_gap
        )
        if (
            np.count_nonzero(candidate_mask)
            < _SPARSE_PAIR_FRACTION * candidate_mask.size
        ):
            break
    return np.nonzero(candidate_mask)


def _exact_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    pairs_per_batch = max(1, _COMPONENTS_PER_BATCH // left.shape[1])
    for start in range(0, len(rows), pairs_per_batch):
        batch = slice(start, start + pairs_per_batch)
        operands = left[rows[batch]], right[columns[batch]]
        exact = np.einsum("ij,ij->i", *operands)
        approx = np.einsum("ij,ij->i", *operands, dtype=float)
        overflowed = np.abs(approx - exact) > _INT64_INFO.max
        scores[batch] = np.where(
            overflowed, np.where(approx > 0, _INT64_INFO.max, _INT64_INFO.min), exact
        )
    return scores


def _partial_sum_offsets(width: int) -> np.ndarray:
    return np.unique(np.linspace(0, width, _PARTIAL_SUMS + 1).astype(int))


def _pad_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
