"""Sessionization of loader activity into bursts, with failure and throttling counts.

A session window would send all of a busy coin's responses to one task and would not emit open sessions. Instead,
the stream aggregates into tumbling windows (slots) as long as the session gap. Such a gap cannot fall within one
window, so merging adjacent windows is exact, and each feed and coin has at most 144 windows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lower, unix_seconds, window

from ledgermart.functions.dates import as_instant, seconds_between
from ledgermart.operators.merge import delete_insert_by_key
from ledgermart.operators.rows import union_with_label
from ledgermart.schemas import CHAIN_RESPONSES, MARKET_RESPONSES
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.responses import as_market_feed, is_failed_request
from ledgermart.sources.scratch import scratch_space
from ledgermart.sources.table import Table
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.runs import run_available_now

MAX_GAP_SECONDS = 600
TOO_MANY_REQUESTS = 429

_SOURCE_KEY = ["feed", "coin"]
_COUNT_COLUMNS = ("responses", "failed_calls", "throttled")


def stream_feed_activity(
    chain: LandingZone,
    market: LandingZone,
    warehouse: Warehouse,
    watermark_delay: str = "1 hour",
) -> Table:
    """Count new responses per window and return the activity table. Responses must arrive in ``loaded_at`` order."""
    spark = warehouse.spark
    streams = {
        "chain": chain.stream(spark, CHAIN_RESPONSES),
        "market": as_market_feed(market.stream(spark, MARKET_RESPONSES)),
    }
    # Each provider has its own watermark, so the faster one cannot cause the other's responses to be dropped as late.
    watermarked_streams = {
        name: stream.withColumn("arrived", as_instant("loaded_at")).withWatermark(
            "arrived", watermark_delay
        )
        for name, stream in streams.items()
    }
    window_counts = (
        union_with_label("provider", watermarked_streams)
        .select(
            "provider",
            "response_seq",
            "arrived",
            "feed",
            lower("coin").alias("coin"),
            "status",
            "loaded_at",
        )
        .dropDuplicates(["provider", "response_seq", "arrived"])
        .groupBy(*_SOURCE_KEY, window("arrived", f"{MAX_GAP_SECONDS} seconds"))
        .agg(
            F.min("loaded_at").alias("started_at"),
            F.max("loaded_at").alias("ended_at"),
            count("*").alias("responses"),
            count_if(is_failed_request()).alias("failed_calls"),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("throttled"),
        )
        .withColumn("slot", unix_seconds("window.start"))
        .drop("window")
    )
    table = warehouse.table("feed_activity")
    table.create(dict(window_counts.dtypes))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_space(spark) as materialize:
            delete_insert_by_key(table, materialize(batch_df), [*_SOURCE_KEY, "slot"])

    run_available_now(
        spark,
        window_counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse.checkpoint("feed_activity"),
    )
    return table


def sessionize_bursts(window_counts: DataFrame) -> DataFrame:
    """Merge windowed counts into one row per burst for each feed and coin, including bursts that are still open."""
    window_spec = Window.partitionBy(*_SOURCE_KEY).orderBy("slot")
    gap_seconds = seconds_between(lag("ended_at").over(window_spec), col("started_at"))
    return (
        window_counts.withColumn("starts_burst", gap_seconds > MAX_GAP_SECONDS)
        .withColumn("burst", count_if("starts_burst").over(window_spec))
        .groupBy(*_SOURCE_KEY, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .drop("burst")
    )
