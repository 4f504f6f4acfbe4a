"""Predefined corpus queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from ledgermart.llm.attention_network import AttentionNetwork
from ledgermart.llm.inner_product_search import quantize, top_inner_products
from ledgermart.llm.language_model import score_documents, train_language_model
from ledgermart.llm.line_dedup import remove_repeated_lines
from ledgermart.llm.mixing import plan_mixture, with_copy_counts
from ledgermart.llm.near_dedup import Similarity, find_near_duplicate_groups
from ledgermart.llm.packing import pack_pieces, tokenize_into_pieces
from ledgermart.llm.quality_classifier import (
    train_quality_classifier,
    with_quality_score,
)
from ledgermart.llm.token_store import TokenStore, write_token_store
from ledgermart.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from ledgermart.sources.dataset import table_path
from ledgermart.sources.scratch import create_session_dir

QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from the dataset without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def train_default_quality_classifier(
    docs: DataFrame, data_dir: str
) -> AttentionNetwork:
    """Train a quality classifier, excluding the labels of the 20% holdout set."""
    return train_quality_classifier(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~_is_holdout(5)),
    )


def plan_default_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture with source weights cycling through 5, 2 and 1, a 150% word budget and at most 2x upsampling."""
    return plan_mixture(docs, weights=(5, 2, 1), budget=1.5, max_rate=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of documents, with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.where(~_is_holdout(10)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_holdout(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, return the top 10 other embeddings by inner product after quantization."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.where(col("vec_id") % 100 == 0))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    docs = read_corpus_table(spark, data_dir)
    score = col("quality.score")
    return with_quality_score(
        docs, train_default_quality_classifier(docs, data_dir)
    ).select(
        "doc_id",
        _is_holdout(5).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and number of copies under the default mixture."""
    docs = read_corpus_table(spark, data_dir)
    planned = with_copy_counts(docs, plan_default_mixture(docs))
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block using ``URL_RULES``, falling back to boosted trees trained on weak labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, train_url_model(label_by_host_words(pages)), URL_RULES
    ).drop("url")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each text, and report which lines were removed."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the document to keep in each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), Similarity(shingle_words=4)
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store, read them back by key, and return their offsets and checksums."""
    docs = read_corpus_table(spark, data_dir)
    store = TokenStore.open(write_token_store(docs, create_session_dir(spark)).folder)
    return store.read(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_holdout(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))
