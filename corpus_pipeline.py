"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. Its result is written
to the shared checkpoint directory and read back, so losing an executor never recomputes an earlier stage.

Every stage processes full texts of any length, accepts nulls in any column, and returns empty output for empty
input. Ties between duplicates are broken by the lowest ``doc_id``, nulls last. Duplicate rows pass through the
first two stages and are removed in the third. All stages except the last preserve arbitrary input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ledgermart.llm.line_dedup import remove_repeated_lines
from ledgermart.llm.mixing import mix_sources
from ledgermart.llm.near_dedup import drop_near_duplicates
from ledgermart.llm.packing import pack_pieces, tokenize_into_pieces
from ledgermart.llm.quality_classifier import drop_low_quality
from ledgermart.llm.queries import (
    QUALITY_THRESHOLD,
    read_corpus_table,
    plan_default_mixture,
    train_default_quality_classifier,
)
from ledgermart.llm.words import WHITESPACE_CHARS
from ledgermart.sources.scratch import materialize, scratch_space


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``. Keep all if there are no labels."""
    return drop_low_quality(
        docs, train_default_quality_classifier(docs, sf_dir), QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, keeping the first occurrence, and update ``n_chars``.

    Documents left with no words are dropped. Those that were already blank or null pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    is_unchanged = col("removed_lines") == 0
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        updated_columns.get(name, col("others")[name]).alias(name)
        for name in docs.columns
    )
    return deduped_df.where(
        is_unchanged | col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    ).select(*columns)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each group's lowest ID and all blank texts."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to match the default mixture. Copies keep their ``doc_id``."""
    return mix_sources(docs, plan_default_mixture(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into sequences. Null text is treated as empty."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` and return the packed pieces. Empty input yields empty output."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, last_stage) = STAGES
    with scratch_space(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
