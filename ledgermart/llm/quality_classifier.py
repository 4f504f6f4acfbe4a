"""Document quality scoring with attention over passages, trained on document-level labels.

Each text is split into passages of up to 64 words, with features for characters, hashed words, word lengths and
repetition. The network learns which passages determine the label, so a clean opening does not mask low-quality
content later on, and a single noisy line does not fail a long document. Scores depend only on the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    row_number,
    struct,
    xxhash64,
)

from ledgermart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_lists,
    flatten_bytes,
    mix64,
    to_list_array,
)
from ledgermart.llm.attention_network import AttentionNetwork
from ledgermart.llm.words import split_words
from ledgermart.llm.workers import (
    RecordBatches,
    WorkerResults,
    map_batches,
    apply_text_udf,
    slice_text_batches,
)

PASSAGE_WORDS = 64

# One bucket per ASCII character, plus 16 shared by all non-ASCII bytes.
_BYTE_BUCKETS = 128 + 16
_WORD_BUCKETS = 64
_LENGTH_BUCKETS = 16
_REPETITION_MEASURES = 3
FEATURE_COUNT = (
    _BYTE_BUCKETS + _WORD_BUCKETS + _LENGTH_BUCKETS + _REPETITION_MEASURES + 1
)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 5000,
    sample_chars: int = 20_000_000,
    steps: int = 800,
) -> AttentionNetwork:
    """Train on documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a deterministic pseudo-random sample of at most ``sample_documents`` full texts and ``sample_chars``
    total characters, excluding texts longer than 1% of ``sample_chars``. Null labels and ids are ignored, multiple
    labels for an id are averaged, and null text is treated as empty. With no labels, every text scores 0.5.
    """
    avg_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        avg_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(sample_documents)
    )
    running_window = Window.orderBy(*hash_order, "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .where(length("text") <= sample_chars // 100)
        .withColumns(
            {
                "number": row_number().over(running_window),
                "chars": F.sum(length("text")).over(running_window),
            }
        )
        .where((col("number") <= sample_documents) & (col("chars") <= sample_chars))
    )

    def extract_features(batches: RecordBatches) -> WorkerResults:
        for batch in slice_text_batches(batches):
            passages, passage_counts = encode_passages(batch["text"])
            features = to_binary_array(
                passages.astype(np.float16).ravel(),
                FEATURE_COUNT * sizes_to_offsets(passage_counts),
            )
            yield passage_counts, batch["quality"], features

    examples = map_batches(
        sample, extract_features, "passages long, quality double, features binary"
    ).toArrow()
    network = AttentionNetwork.untrained(FEATURE_COUNT)
    if examples.num_rows:
        passages = (
            flatten_bytes(examples["features"].combine_chunks())[0]
            .view(np.float16)
            .reshape(-1, FEATURE_COUNT)
        )
        network.fit(
            passages,
            examples["passages"].to_numpy(),
            examples["quality"].to_numpy(),
            steps,
        )
    return network


def with_quality_score(docs: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Add a ``quality`` struct with the document ``score`` (0 to 1) and per-passage ``attention`` weights.

    Null, empty or blank text counts as one empty passage. Rows are scored independently, regardless of ids or duplicates.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        passages, passage_counts = encode_passages(texts)
        output = network.forward(passages, passage_counts)
        attention = to_list_array(
            output.attention.astype(np.float32), sizes_to_offsets(passage_counts)
        )
        return pa.StructArray.from_arrays(
            [pa.array(output.scores), attention], ["score", "attention"]
        )

    return docs.withColumn(
        "quality",
        apply_text_udf(
            docs, score_texts, "struct<score: double, attention: array<float>>"
        ),
    )


def drop_low_quality(
    docs: DataFrame, network: AttentionNetwork, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Requires no shuffle."""
    scored = with_quality_score(docs.select(struct("*").alias("row"), "text"), network)
    return scored.where(col("quality.score") >= threshold).select("row.*")


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (one row per passage) and the number of passages in each text."""
    words = split_words(texts)
    passage_counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    text_idx, positions = enumerate_lists(words.counts)
    # Distribute each text's words evenly to avoid a short trailing passage.
    word_passage_ids = (
        sizes_to_offsets(passage_counts)[text_idx]
        + positions * passage_counts[text_idx] // words.counts[text_idx]
    )
    num_passages = int(passage_counts.sum())
    word_counts = np.bincount(word_passage_ids, minlength=num_passages)

    def compute_histogram(
        passage_ids: np.ndarray, bucket_ids: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_buckets + bucket_ids, minlength=num_passages * num_buckets
        ).reshape(num_passages, num_buckets)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_passage_ids[mask], minlength=num_passages) / np.maximum(
            1, word_counts
        )

    hashes = words.hashes()
    prev_hashes = np.where(positions >= 1, np.roll(hashes, 1), 0)
    trigrams = (
        mix64(mix64(np.where(positions >= 2, np.roll(hashes, 2), 0)) + prev_hashes)
        + hashes
    )
    # A word's byte span includes the whitespace up to the next word in the same text.
    spans = np.where(
        positions + 1 < words.counts[text_idx],
        np.diff(words.starts, append=0),
        words.lengths,
    )
    span_deltas = np.zeros(len(words.data), np.int8)
    span_deltas[words.starts] = 1
    span_deltas[words.starts + spans] -= 1
    content = words.data[np.cumsum(span_deltas, dtype=np.int8).view(bool)]
    byte_passage_ids = np.repeat(word_passage_ids.astype(np.uint32), spans)
    features = [
        compute_histogram(
            byte_passage_ids,
            np.where(content < 128, content, 112 + content // 8),
            _BYTE_BUCKETS,
        ),
        compute_histogram(
            word_passage_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        compute_histogram(
            word_passage_ids,
            np.minimum(words.lengths, _LENGTH_BUCKETS) - 1,
            _LENGTH_BUCKETS,
        ),
        compute_word_ratio(hashes == prev_hashes),
        compute_word_ratio(
            _duplicate_mask(hashes + word_passage_ids.astype(np.uint64))
        ),
        compute_word_ratio(_duplicate_mask(trigrams + text_idx.astype(np.uint64))),
        word_counts / PASSAGE_WORDS,
    ]
    return np.column_stack(features), passage_counts


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Flag values that occurred earlier. Relies on dictionary codes being assigned in order of first occurrence."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
