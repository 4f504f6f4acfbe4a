"""Weighted mixing of data sources by upsampling and downsampling their documents.

A source's sampling *rate* is its target word count divided by its actual word count. Each document is emitted
floor(rate) times, plus once more with probability equal to the rate's fractional part. Sampling uses a hash of the
document, so it is deterministic across reruns and task retries. Texts are shuffled only if the plan is too large to
broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgermart.llm.ordering import with_row_index
from ledgermart.llm.words import WHITESPACE_CHARS
from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import create_literal_df
from ledgermart.sources.scratch import Materializer, materialize, scratch_space

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    seeds: Sequence[int] = range(8),
) -> DataFrame:
    """Build a sampling plan with ``source_size`` and ``target`` (in words), ``rate`` and ``seed`` per ``source``.

    A total of ``budget`` times the corpus word count is allocated by weight. Each target is capped at ``max_rate``
    times the source's size, and the excess is redistributed by weight to the other sources. ``weights`` is either a
    mapping from source to weight (default 0), or a sequence cycled over the sources in code-point order, nulls last.

    Sampling error can be large for a source with few documents or skewed document sizes, so each source uses the seed
    in ``seeds`` that gets closest to its target. Ties go to the smaller seed.

    Null is treated as a regular source. Null and empty texts have no words, and a source with no words has rate 0.
    Duplicate rows are counted separately. Empty input produces an empty plan.
    """
    with scratch_space(docs.sparkSession) as save:
        doc_sizes = save(docs.select(*_sampling_columns()))
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = _with_weights(source_sizes, weights, save)
        cap = col("source_size") * float(max_rate)
        target = least(
            col("weight") * _solve_words_per_weight(sources, budget, cap), cap
        )
        rate = (
            when(target < cap, target / col("source_size"))
            .when(cap > 0, float(max_rate))
            .otherwise(0.0)
        )
        rates = save(
            sources.select(
                "source", "source_size", target.alias("target"), rate.alias("rate")
            )
        )

        def compute_sampling_error(seed: int) -> Column:
            sampled_words = F.sum(
                col("size") * _sample_copy_count(col("rate"), col("hash"), lit(seed))
            )
            return struct(
                F.abs(sampled_words - col("target")).alias("words"),
                lit(seed).alias("seed"),
            )

        best_seed = array_min(array(*map(compute_sampling_error, seeds)))["seed"].alias(
            "seed"
        )
        return materialize(
            lookup(doc_sizes, rates, ["source"]).groupBy(*rates.columns).agg(best_seed)
        )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and the ``copies`` to emit."""
    added_columns = ("size", "source_size", "target", "copies")
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return _apply_plan(docs, plan).select(*passthrough_columns, *added_columns)


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` according to ``plan``, emitting each row unchanged zero or more times.

    Rows with the same id and text get the same random draw. Rows whose source is missing from the plan are dropped.
    """
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return _apply_plan(docs, plan).select("row", copies).select("row.*")


def _apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    keyed_docs = docs.select(struct("*").alias("row"), *_sampling_columns())
    copies = _sample_copy_count(col("rate"), col("hash"), col("seed"))
    return lookup(keyed_docs, plan, ["source"]).withColumn(
        "copies", coalesce(copies, lit(0))
    )


def _with_weights(
    source_sizes: DataFrame, weights: Weights, save: Materializer
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            source_sizes.sparkSession,
            list(weights.items()),
            {"source": "string", "weight": "double"},
        )
        return save(lookup(source_sizes, weights_df, ["source"]).fillna(0.0, "weight"))
    weight_array = lit([float(weight) for weight in weights])
    indexed_sources = with_row_index(
        source_sizes, [asc_nulls_last("source")], "position", save
    )
    return indexed_sources.withColumn(
        "weight", get(weight_array, (col("position") % len(weights)).cast("int"))
    )


def _solve_words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Solve for words per unit of weight by water-filling, iterating until no more sources reach their cap."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sample_copy_count(rate: Column, document_hash: Column, seed: Column) -> Column:
    uniform = shiftrightunsigned(
        xxhash64(document_hash, seed.cast("long")), 11
    ) / float(1 << 53)
    return floor(rate) + (uniform < rate - floor(rate)).cast("long")


def _sampling_columns() -> list[Column]:
    """Return columns for a document's ``source``, ``size`` in words, and sampling ``hash``."""
    word_count = zeroifnull(regexp_count("text", lit(f"[^{WHITESPACE_CHARS}]+")))
    return [
        col("source"),
        word_count.cast("long").alias("size"),
        xxhash64("doc_id", "text").alias("hash"),
    ]
