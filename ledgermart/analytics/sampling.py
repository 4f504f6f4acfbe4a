"""A weighted sample of transactions, for reporting tools that cannot import the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number, shiftright, xxhash64

from ledgermart.analytics.volume import COIN_DAY_KEY
from ledgermart.functions.dates import day_of
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import (
    compute_bucket_sizes,
    quantile_bucket,
    with_rank,
)
from ledgermart.sources.scratch import materialize

_HASH_BUCKET_BITS = 10


def stratified_sample(
    raw_transactions: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``downsample_factor``) of the n raw records per coin and day, with weights summing to n.

    Rows with the lowest hash of the seed and ``ingest_seq`` are selected, so the sample does not depend on
    input order or partitioning. A first pass over a narrow projection buckets the hashes by their leading
    bits and finds the cutoff bucket in which each stratum reaches its sample size. Rows in later buckets
    are filtered out before the shuffle, and only rows in the cutoff bucket are selected by rank.
    """
    passthrough_cols = ["ingest_seq", "tx_hash", "fee_usd", "output_total_usd"]
    sample_hash = xxhash64(lit(seed), "ingest_seq")
    bucketed = raw_transactions.select(
        "coin_symbol", day_of("tx_time").alias("tx_date"), *passthrough_cols
    ).withColumn("band", shiftright(sample_hash, 64 - _HASH_BUCKET_BITS))
    cutoffs = materialize(
        compute_bucket_sizes(
            bucketed.select(*COIN_DAY_KEY, "band", "ingest_seq").distinct(),
            COIN_DAY_KEY,
            "band",
        )
        .withColumn(
            "quota",
            expr(f"(group_rows + {downsample_factor - 1}) div {downsample_factor}"),
        )
        .where("quota - rows_before BETWEEN 1 AND band_rows")
        .selectExpr(
            *COIN_DAY_KEY,
            "band AS last_band",
            "quota - rows_before AS places_left",
            "group_rows AS stratum_rows",
            "group_rows / quota AS weight",
        )
    )
    bucket_rank = row_number().over(
        Window.partitionBy(*COIN_DAY_KEY, "band").orderBy(sample_hash, "ingest_seq")
    )
    candidates = (
        lookup(bucketed, cutoffs, COIN_DAY_KEY, "inner")
        .where("band <= last_band")
        .distinct()
    )
    sampled = materialize(
        candidates.withColumn("place", bucket_rank).where(
            "band < last_band OR place <= places_left"
        )
    )
    ranked = with_rank(
        sampled,
        COIN_DAY_KEY,
        ["ingest_seq"],
        quantile_bucket(sampled, "ingest_seq"),
        "draw_no",
    )
    return ranked.select(
        *COIN_DAY_KEY, "draw_no", *passthrough_cols, "stratum_rows", "weight"
    )
