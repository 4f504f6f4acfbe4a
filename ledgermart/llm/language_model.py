"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words plus one end token, each identified by a 64-bit hash. The model
predicts a token's *leaf* in a vocabulary tree from the three preceding full tokens. Each common word has its own leaf.
Rare words are hashed into about a million additional leaves; colliding words split the leaf's probability by their
smoothed counts, with one share reserved for unseen words. This bounds the size of the weights, while the counts table
covers the full vocabulary and stays distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from ledgermart.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    mix64,
    to_list_array,
)
from ledgermart.llm.maxent import CELLS, FEATURES, WIDTH, MaxEnt, hash_context_features
from ledgermart.llm.words import split_words
from ledgermart.llm.workers import (
    RecordBatches,
    WorkerResults,
    map_batches,
    map_groups,
    slice_text_batches,
)
from ledgermart.session import scoped_settings
from ledgermart.sources.scratch import materialize, scratch_space

SMOOTHING = 0.1

_END_TOKEN = 0
_SHARED_CELLS = 256
_DEDICATED_CELLS = CELLS - _SHARED_CELLS
_BUCKETS_PER_CELL = 4096
_TOKENS_PER_REPLICA = 1 << 23
_TOKENS_PER_COPIED_ROW = 4
_REPLICAS_PER_MERGE = 256
_ROWS_PER_BLOCK = 2048
_DELTA_DTYPE = np.dtype([("updates", "<f4"), ("change", "<f2", WIDTH)])
_PACKED_DELTAS_SCHEMA = "block long, rows int, nonzero binary, values binary"


@dataclass(frozen=True)
class _Tokens:
    """Flattened tokens for a batch of texts: token hashes (``words``), hash ``buckets`` and per-text ``sizes``."""

    words: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = split_words(pc.ascii_lower(texts))
        end_offsets = np.cumsum(words.counts)
        hashes = words.hashes()
        # Words with the same prefix map to the same tree cell, so they share the weights along the path to it.
        buckets = (
            mix64(words.prefixes(3)) % _SHARED_CELLS * _BUCKETS_PER_CELL
            + hashes % _BUCKETS_PER_CELL
        )
        tokens = np.insert(hashes.view(np.int64), end_offsets, _END_TOKEN)
        return cls(
            tokens,
            np.insert(buckets.astype(np.int32), end_offsets, 0),
            words.counts + 1,
        )

    def as_events(
        self, common_words: np.ndarray, bucket_leaves: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's context features, leaf and rank in ``common_words`` (-1 if absent)."""
        ranks = pc.index_in(self.words, pa.array(common_words)).fill_null(-1).to_numpy()
        leaves = np.where(ranks >= 0, ranks, bucket_leaves[self.buckets])
        return (
            hash_context_features(self.words, enumerate_lists(self.sizes)[1]),
            leaves,
            ranks,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``common_words`` is sorted by descending frequency; ``rare_counts`` covers all other words."""

    train_tokens: int
    distinct_tokens: int
    common_words: np.ndarray
    common_counts: np.ndarray
    rare_counts: DataFrame
    bucket_leaves: np.ndarray
    leaf_mass: np.ndarray
    maxent: MaxEnt


def train_language_model(
    docs_df: DataFrame,
    rounds: int = 3,
    max_weight_rows: int = 1 << 19,
    max_common_words: int = 1 << 20,
) -> LanguageModel:
    """Count all tokens, then train the weights for one epoch over the corpus, split into ``rounds`` equal shards.

    In each round, every task trains a replica of the weights on its partition, and a shuffle averages the deltas
    (McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010). The weight table
    has one row per feature per training token, capped at ``max_weight_rows``. A row takes 136 bytes, so by default
    a replica takes at most 71 MB, and it sends only the weights that changed. A word is *common* if it accounts for
    at least one in ``max_common_words`` tokens, so at most that many words are broadcast.

    Duplicate rows are counted, and a null or empty text is a single end token. Empty input produces a model with
    an empty vocabulary.
    """
    docs_df = docs_df.select("doc_id", "text")
    counts_df = materialize(
        map_batches(
            docs_df.select("text"), _count_tokens, "word long, bucket int, count long"
        )
        .groupBy("word")
        .agg(F.min("bucket").alias("bucket"), F.sum("count").alias("count"))
    )
    train_tokens, distinct_tokens = counts_df.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    is_common = col("count") >= math.ceil(train_tokens / max_common_words)
    common_table = (
        counts_df.where(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    common_words, common_buckets, common_counts = (
        column.to_numpy() for column in common_table.columns
    )
    bucket_leaves, leaf_mass, cells = _build_leaves(
        common_buckets, common_counts, counts_df.where(~is_common)
    )

    weight_rows = min(
        max_weight_rows, max(_ROWS_PER_BLOCK, len(FEATURES) * train_tokens)
    )
    maxent = MaxEnt.untrained(leaf_mass, weight_rows, cells)
    num_replicas = _choose_replica_count(
        train_tokens / rounds,
        weight_rows,
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    for round_index in range(rounds):
        shard_df = docs_df.where(
            pmod(xxhash64("doc_id"), lit(rounds)) == round_index
        ).select("text")
        _train_round(shard_df, common_words, bucket_leaves, maxent, num_replicas)
    rare_counts_df = counts_df.where(~is_common).select("word", "count")
    return LanguageModel(
        train_tokens,
        distinct_tokens,
        common_words,
        common_counts,
        rare_counts_df,
        bucket_leaves,
        leaf_mass,
        maxent,
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``n_known`` counts tokens seen in training. Scores are log10 probabilities of the full text: ``score`` under the
    model, and ``base_score`` under a smoothed unigram baseline. A null or empty text is scored as a single end token.
    Rows with null or duplicate ids are scored normally, empty input gives empty output, and other columns are dropped.
    """
    spark = docs_df.sparkSession
    # Rare words have rank -1, which indexes the trailing zero; their counts are joined in later.
    log_counts = np.append(np.log10(model.common_counts + SMOOTHING), 0.0)
    model_broadcast = spark.sparkContext.broadcast(
        (
            model.common_words,
            model.bucket_leaves,
            log_counts,
            model.leaf_mass,
            model.maxent,
        )
    )

    def score_batches(batches: RecordBatches) -> WorkerResults:
        common_words, bucket_leaves, log_counts, leaf_mass, maxent = (
            model_broadcast.value
        )
        for batch in slice_text_batches(batches):
            tokens = _Tokens.of(batch["text"])
            features, leaves, ranks = tokens.as_events(common_words, bucket_leaves)
            offsets, rare_indices = sizes_to_offsets(tokens.sizes), np.flatnonzero(
                ranks < 0
            )
            log_per_count = maxent.log_probabilities(features, leaves) - np.log10(
                leaf_mass[leaves]
            )
            doc_sums = (
                np.add.reduceat(terms, offsets[:-1])
                for terms in (log_per_count, log_counts[ranks])
            )
            yield batch["doc_id"], tokens.sizes, *doc_sums, to_list_array(
                tokens.words[rare_indices], np.searchsorted(rare_indices, offsets)
            )

    schema = "doc_id long, n_tokens long, log_per_count double, log_common_counts double, rare_words array<long>"
    with scratch_space(spark) as save:
        partial_scores_df = map_batches(
            docs_df.select("doc_id", "text"), score_batches, schema
        )
        partial_scores_df = save(
            partial_scores_df.withColumns(
                {"row": monotonically_increasing_id(), "n_rare": size("rare_words")}
            )
        )
        rare_stats_df = (
            partial_scores_df.select("row", explode("rare_words").alias("word"))
            .join(model.rare_counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_seen"),
                F.sum(log10(col("count") + SMOOTHING)).alias("log_rare_counts"),
            )
        )
        num_unseen = col("n_rare") - col("n_seen")
        log_all_counts = (
            col("log_common_counts")
            + col("log_rare_counts")
            + num_unseen * math.log10(SMOOTHING)
        )
        log_total = math.log10(
            model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
        )
        scores_df = (
            partial_scores_df.join(rare_stats_df, "row", "left")
            .fillna(0, ["n_seen", "log_rare_counts"])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - num_unseen).alias("n_known"),
                (log_all_counts - col("n_tokens") * log_total).alias("base_score"),
                (log_all_counts + col("log_per_count")).alias("score"),
            )
        )
        return materialize(
            scores_df.withColumn(
                "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
            )
        )


def _count_tokens(batches: RecordBatches) -> WorkerResults:
    for batch in slice_text_batches(batches):
        tokens = _Tokens.of(batch["text"])
        encoded = pa.array(tokens.words).dictionary_encode()
        indices = encoded.indices.to_numpy()
        buckets = np.empty(len(encoded.dictionary), np.int32)
        buckets[indices] = tokens.buckets
        yield encoded.dictionary, buckets, np.bincount(indices)


def _build_leaves(
    common_buckets: np.ndarray, common_counts: np.ndarray, rare_counts_df: DataFrame
) -> tuple[np.ndarray, ...]:
    """Return the bucket-to-leaf mapping, and each leaf's mass (smoothed count) and cell.

    There is one leaf per common word, one per bucket with rare words, and one per shared cell for its empty buckets.
    """
    mass_by_bucket = (
        rare_counts_df.groupBy("bucket")
        .agg(F.sum("count") + SMOOTHING * count("*"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, rare_mass = (column.to_numpy() for column in mass_by_bucket.columns)
    leaf_mass = (
        np.concatenate([common_counts, rare_mass, np.zeros(_SHARED_CELLS)]) + SMOOTHING
    )
    cells = _DEDICATED_CELLS + np.append(
        np.append(common_buckets, buckets) // _BUCKETS_PER_CELL,
        np.arange(_SHARED_CELLS),
    )
    # Give the most frequent words dedicated cells so they have the shortest paths in the tree.
    top_ranks = np.arange(min(_DEDICATED_CELLS, len(common_counts)))
    cells[top_ranks] = top_ranks
    bucket_leaves = np.arange(
        len(leaf_mass) - _SHARED_CELLS, len(leaf_mass), dtype=np.int32
    ).repeat(_BUCKETS_PER_CELL)
    bucket_leaves[buckets] = len(common_counts) + np.arange(len(buckets))
    return bucket_leaves, leaf_mass, cells


def _choose_replica_count(num_tokens: float, weight_rows: int, num_cores: int) -> int:
    """Choose the number of tasks per round: enough to cap the tokens per task, and more if cores are available.

    Each replica copies the weights and shuffles its deltas, so extra cores are used only if the token count justifies it.
    """
    max_useful_replicas = math.ceil(num_tokens / (_TOKENS_PER_COPIED_ROW * weight_rows))
    return max(
        1,
        min(num_cores, max_useful_replicas),
        math.ceil(num_tokens / _TOKENS_PER_REPLICA),
    )


def _train_round(
    texts_df: DataFrame,
    common_words: np.ndarray,
    bucket_leaves: np.ndarray,
    maxent: MaxEnt,
    num_replicas: int,
) -> None:
    """Train replicas and apply their mean delta to ``maxent`` in place, weighted by each one's per-row update count."""
    model_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (common_words, bucket_leaves, maxent)
    )

    def train_replica(batches: RecordBatches) -> WorkerResults:
        common_words, bucket_leaves, base_model = model_broadcast.value
        replica = base_model.replica()
        for batch in slice_text_batches(batches):
            features, leaves, _ = _Tokens.of(batch["text"]).as_events(
                common_words, bucket_leaves
            )
            replica.learn(features, leaves)
        for block, start in enumerate(
            range(0, len(base_model.weights), _ROWS_PER_BLOCK)
        ):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            deltas = np.empty(len(base_model.weights[rows]), _DELTA_DTYPE)
            deltas["updates"] = replica.updates[rows] - base_model.updates[rows]
            deltas["change"] = replica.weights[rows] - base_model.weights[rows]
            yield from _pack_deltas(block, deltas)

    num_blocks = math.ceil(len(maxent.weights) / _ROWS_PER_BLOCK)
    # The deltas' shuffle files are read only once. Without cleanup, they stay on disk until the next garbage collection.
    with scoped_settings(
        texts_df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        deltas_df = map_batches(
            texts_df.coalesce(num_replicas), train_replica, _PACKED_DELTAS_SCHEMA
        )
        while num_replicas > 1:
            num_replicas = math.ceil(num_replicas / _REPLICAS_PER_MERGE)
            salted_df = deltas_df.withColumn(
                "merger", spark_partition_id() % num_replicas
            )
            deltas_df = map_groups(
                salted_df,
                ["block", "merger"],
                _average_deltas,
                _PACKED_DELTAS_SCHEMA,
                num_blocks * num_replicas,
            )
        merged_deltas = deltas_df.toArrow()
    model_broadcast.destroy()
    for block, mean_delta in zip(
        merged_deltas["block"].to_pylist(), _unpack_deltas(merged_deltas)
    ):
        rows = slice(block * _ROWS_PER_BLOCK, (block + 1) * _ROWS_PER_BLOCK)
        maxent.weights[rows] += mean_delta["change"]
        maxent.updates[rows] += mean_delta["updates"]


def _average_deltas(block: pa.RecordBatch) -> WorkerResults:
    deltas = np.stack(list(_unpack_deltas(block)))
    mean_delta = np.empty(deltas.shape[1], _DELTA_DTYPE)
    mean_delta["updates"] = deltas["updates"].sum(axis=0)
    mixing_weights = deltas["updates"] / np.maximum(mean_delta["updates"], 1)
    mean_delta["change"] = sum(
        weight[:, None] * change
        for weight, change in zip(mixing_weights, deltas["change"])
    )
    yield from _pack_deltas(block["block"][0].as_py(), mean_delta)


def _pack_deltas(block: int, steps: np.ndarray) -> WorkerResults:
    """Encode a block's deltas as nonzero 16-bit values plus a position bitmap. Yield nothing if all are zero."""
    raw_values = steps.view(np.uint16)
    nonzero_mask = raw_values != 0
    if nonzero_mask.any():
        yield [block], [len(steps)], [np.packbits(nonzero_mask).tobytes()], [
            raw_values.compress(nonzero_mask).tobytes()
        ]


def _unpack_deltas(packed: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    for num_rows, bitmap, values in zip(
        packed["rows"], packed["nonzero"], packed["values"]
    ):
        deltas = np.zeros(num_rows.as_py(), _DELTA_DTYPE)
        nonzero_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap.as_buffer(), np.uint8)).view(bool)
        )
        deltas.view(np.uint16)[nonzero_indices] = np.frombuffer(
            values.as_buffer(), np.uint16
        )
        yield deltas
