"""Near-duplicate detection and removal based on the Jaccard similarity of word shingles.

Documents with identical shingle sets are indexed once in an LSH forest, whose most likely pairs connect most of each
duplicate group. In regions that still span several components, every cross-component pair is either pruned by an
exact bound or verified, nearest first, so large duplicate groups cannot mask a match. Every match is verified against
the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    inline,
    struct,
    when,
    xxhash64,
)

from ledgermart.llm.arrays import sizes_to_offsets, to_list_array
from ledgermart.llm.crowds import prune_skewed_regions
from ledgermart.llm.lsh_forest import (
    LSHForest,
    find_skewed_regions,
    likeliest_pairs,
    find_candidate_pairs,
    find_region_members,
    find_split_regions,
    deduplicate_pairs,
)
from ledgermart.llm.shingles import (
    meets_jaccard_threshold,
    compute_minhash_signatures,
    build_parity_sketch,
    compute_shingle_sets,
)
from ledgermart.llm.workers import (
    RecordBatches,
    WorkerResults,
    map_batches,
    slice_text_batches,
)
from ledgermart.operators.components import connected_components
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import Materializer, materialize, scratch_space

# Maximum number of ids (32 MB) to broadcast when filtering documents. Above this, the documents are shuffled.
_BROADCAST_IDS = 4_000_000
_INITIAL_CANDIDATES = 4
_CANDIDATE_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns only ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (whether the
    row has that id).

    Whole texts are compared, with A-Z lowercased. A text shorter than a shingle counts as one shingle; null, empty and
    blank texts have no shingles and never match. Rows that share an id are treated as one document, which can match on
    any of its texts. A row with a null id never matches, has a null component and is kept. Empty input produces empty
    output. For thresholds well below 80%, pass a forest with a lower ``min_depth``.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    with scratch_space(docs.sparkSession) as save:
        signatures = save(_compute_signatures(docs, similarity, forest))
        duplicate_sets = save(
            signatures.dropna(subset=["doc_id", "digest"])
            .groupBy("digest")
            .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
            .where("original < last")
            .drop("last")
        )
        canonical_id = when(col("doc_id").isNotNull(), coalesce("original", "doc_id"))
        # Force a sort-merge join: the duplicate sets grow with the corpus, so they must not be broadcast.
        signatures = lookup(
            signatures, duplicate_sets.hint("merge"), ["digest"]
        ).withColumn("original", canonical_id)
        labels = signatures.where("doc_id = original").select(
            "doc_id", inline(arrays_zip("region", "tail"))
        )
        members = find_region_members(labels, save)
        texts = save(
            _filter_by_ids(
                docs, save(members.select("doc_id").distinct()), "left_semi"
            ).distinct()
        )

        exact_edges = save(
            signatures.where("doc_id != original")
            .selectExpr("original AS a", "doc_id AS b")
            .distinct()
        )
        near_edges = _verify_pairs(likeliest_pairs(members), texts, similarity)
        components = _merge_split_regions(
            members,
            texts,
            connected_components(near_edges.union(exact_edges)),
            similarity,
            save,
        )
        rows = _with_component(signatures.select("doc_id", "n_shingles"), components)
        return materialize(
            rows.selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "component <=> doc_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the original rows that ``find_near_duplicate_groups`` marks as kept, deduplicated by id and text."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity, forest)
        .where("NOT kept")
        .select("doc_id")
    )
    rows = _filter_by_ids(
        docs.select(struct("*").alias("row"), "doc_id"), duplicate_ids, "left_anti"
    )
    return (
        rows.withColumn("digest", xxhash64("row.text"))
        .dropDuplicates(["doc_id", "digest"])
        .select("row.*")
    )


def _compute_signatures(
    docs: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    """Compute each row's shingle count and, for non-empty shingle sets, a 128-bit ``digest`` and a label per tree."""

    def compute_batch_signatures(batches: RecordBatches) -> WorkerResults:
        for batch in slice_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            labels = forest.labels(
                compute_minhash_signatures(
                    [shingles for shingles in sets if len(shingles)],
                    forest.signature_length,
                )
            )
            offsets = sizes_to_offsets((sizes > 0) * forest.trees)
            yield batch["doc_id"], sizes, digests, *(
                to_list_array(part.ravel(), offsets) for part in labels
            )

    return map_batches(
        docs,
        compute_batch_signatures,
        "doc_id long, n_shingles long, digest binary, region array<long>, tail array<long>",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose full shingle sets meet the Jaccard threshold."""

    def verify_batches(batches: RecordBatches) -> WorkerResults:
        for batch in slice_text_batches(batches, ["text_a", "text_b"]):
            encoded_texts = (
                pa.concat_arrays([batch["text_a"], batch["text_b"]])
                .fill_null("")
                .dictionary_encode()
            )
            sets = compute_shingle_sets(
                encoded_texts.dictionary, similarity.shingle_words
            )
            pair_indices = encoded_texts.indices.to_numpy().reshape(2, -1)
            is_match = [
                meets_jaccard_threshold(sets[left], sets[right], similarity.percent)
                for left, right in zip(*pair_indices)
            ]
            yield batch["a"].filter(is_match), batch["b"].filter(is_match)

    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            texts.selectExpr(f"doc_id AS {side}", f"text AS text_{side}"),
            [side],
            "inner",
        )
    return map_batches(pairs, verify_batches, "a long, b long")


def _merge_split_regions(
    members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: Similarity,
    save: Materializer,
) -> DataFrame:
    """Merge components, raising the per-document candidate limit until all cross-component candidates are checked.

    Two large matching components merge on their nearest pairs, so their remaining pairs are never generated.
    Each iteration revisits only regions where a document reached the candidate limit, and prunes skewed regions
    first.
    """

    def build_sketches(batches: RecordBatches) -> WorkerResults:
        for batch in slice_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            yield batch["doc_id"], [len(shingles) for shingles in sets], [
                build_parity_sketch(shingles) for shingles in sets
            ]

    sketches = save(
        map_batches(
            texts, build_sketches, "doc_id long, n_shingles long, sketch binary"
        ).where("n_shingles > 0")
    )
    members = members.select("region", "doc_id")
    candidate_limit = _INITIAL_CANDIDATES
    while True:
        assignments = save(_with_component(members, components))
        split_regions = save(find_split_regions(assignments))
        skewed_regions = find_skewed_regions(split_regions)
        if not skewed_regions.isEmpty():
            assignments = save(
                prune_skewed_regions(
                    assignments,
                    skewed_regions,
                    texts,
                    similarity.shingle_words,
                    similarity.percent,
                    save,
                )
            )
            split_regions = save(find_split_regions(assignments))
        candidates = save(
            find_candidate_pairs(
                assignments,
                split_regions,
                sketches,
                similarity.percent,
                candidate_limit,
            )
        )
        max_rank = candidates.agg(F.max("choice")).first()[0]
        if max_rank is None:
            return components
        edges = save(_verify_pairs(deduplicate_pairs(candidates), texts, similarity))
        if not edges.isEmpty():
            components = connected_components(
                edges.union(components.select("root", "node"))
            )
        if max_rank < candidate_limit:
            return components
        members_at_limit = assignments.join(
            candidates.where(col("choice") == candidate_limit), "doc_id", "left_semi"
        )
        members = assignments.drop("component").join(
            members_at_limit.select("region").distinct(), "region", "left_semi"
        )
        candidate_limit *= _CANDIDATE_GROWTH_FACTOR


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components.withColumnRenamed("node", "doc_id"), ["doc_id"])
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(
        broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, "doc_id", how
    )
