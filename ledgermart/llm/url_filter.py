"""URL-based page filtering that applies explicit rules first and falls back to boosted trees.

The model uses only lexical features, such as lengths, depth, digits, entropy and query parameters, plus host suffix
statistics from the labelled URLs. Everything runs as Spark SQL.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    decode,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgermart.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import materialize, scratch_space

# Words that commonly mark a host as adult, gambling, pharmacy, advertising or piracy spam.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "pills",
    "poker",
    "porn",
    "sex",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_SUFFIX_PRIOR = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Trained trees, the frequency and block rate of each known ``suffix``, and a fallback rate for unseen suffixes."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels for a crawl without reviewed ones: a ``url`` is ``blocked`` if a host word is in ``keywords``."""
    host_words = split(_extract_host(col("url")), "[^a-z]+")
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(keywords))).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame, max_examples: int = 1_000_000, trees: int = 10, depth: int = 3
) -> UrlModel:
    """Train a URL classifier on rows with a ``url`` and a boolean ``blocked`` label.

    Suffix statistics use all rows, while the trees are fitted on a sample of up to roughly ``max_examples``. Rows are
    deduplicated and null labels are dropped. With no labelled rows, every URL scores 0.5.
    """
    labelled = labelled.select("url", col("blocked").cast("int").alias("label")).dropna(
        subset="label"
    )
    downsample_factor = max(1, math.ceil(labelled.count() / max_examples))
    with scratch_space(labelled.sparkSession) as save:
        parsed = _parse_urls(save(labelled.distinct()), col("label"))
        num_rows, block_rate = parsed.agg(
            count("*"), coalesce(avg("label"), lit(0.5))
        ).first()
        suffix_stats = materialize(
            parsed.groupBy("suffix").agg(
                (count("*") / max(1, num_rows)).alias("suffix_share"),
                (
                    (F.sum("label") + _SUFFIX_PRIOR * block_rate)
                    / (count("*") + _SUFFIX_PRIOR)
                ).alias("suffix_rate"),
            )
        )
        sample = parsed.where(pmod(xxhash64("url"), lit(downsample_factor)) == 0)
        examples = save(
            _with_features(sample, suffix_stats, block_rate).select("features", "label")
        )
        return UrlModel(
            fit_boosted_trees(examples, trees, depth), suffix_stats, block_rate
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matched ``rule`` (or null), ``verdict`` and model ``block_score``.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, URLs scoring above
    ``threshold`` are blocked. The host is the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?``
    or ``#``. If the URL is null or has no ``://``, host and path are empty and the model determines the verdict. URLs
    are never truncated, and rows are classified independently.
    """
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    scored = (
        _with_features(
            _parse_urls(pages, struct("*").alias("row")),
            model.suffixes,
            model.block_rate,
        )
        .withColumn("ruling", coalesce(*map(match_rule, rules_by_priority), no_match))
        .withColumn("score", model.trees.probability(col("features")))
    )
    added_cols = {
        "host": host,
        "path": path,
        "rule": col("ruling.rule"),
        "verdict": coalesce(
            "ruling.verdict", when(col("score") > threshold, "block").otherwise("allow")
        ),
        "block_score": col("score"),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return scored.select(
        *passthrough_cols, *(value.alias(name) for name, value in added_cols.items())
    )


def _extract_host(url: Column) -> Column:
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(df: DataFrame, passthrough_col: Column) -> DataFrame:
    url = coalesce("url", lit(""))
    return df.select(
        passthrough_col,
        url.alias("url"),
        _extract_host(url).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1).alias("query"),
    ).withColumn("suffix", substring_index("host", ".", -1))


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    def match_count(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern))

    def match_ratio(col_name: str, pattern: str) -> Column:
        return match_count(col_name, pattern) / greatest(F.length(col_name), lit(1))

    lengths = [
        F.length(col_name) for col_name in ("url", "host", "path", "query", "suffix")
    ]
    depths = [match_count("host", r"\."), match_count("path", "/[^/]")]
    char_features = [
        match_ratio("url", "[0-9]"),
        match_ratio("host", "[0-9]"),
        match_ratio("url", "[^A-Za-z0-9]"),
        match_count("host", "-"),
    ]
    entropies = [_entropy(col("url")), _entropy(col("host"))]
    query_features = [match_count("query", "[^&]+")]
    suffix_features = [
        coalesce("suffix_share", lit(0.0)),
        coalesce("suffix_rate", lit(block_rate)),
    ]
    features = array(
        *lengths, *depths, *char_features, *entropies, *query_features, *suffix_features
    )
    return lookup(parsed, suffix_stats, ["suffix"]).withColumn(
        "features", features.cast("array<double>")
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per UTF-8 byte. Using bytes bounds the alphabet size for text of any length."""

    def compute_entropy(symbols: Column) -> Column:
        length = F.length(symbols)
        alphabet = array_remove(array_distinct(split(symbols, "")), "")
        probabilities = transform(
            alphabet, lambda symbol: 1 - F.length(replace(symbols, symbol)) / length
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return transform(array(decode(text.cast("binary"), "ISO-8859-1")), compute_entropy)[
        0
    ]
