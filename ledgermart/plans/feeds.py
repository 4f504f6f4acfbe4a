"""The chain and market responses processed by a single run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgermart import schemas
from ledgermart.functions.dates import day_of, time_literal
from ledgermart.ingest import loader
from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import union_all, union_with_label
from ledgermart.session import run_concurrently
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.responses import as_market_feed
from ledgermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed load and the delay between attempts."""

    times: int = 1
    delay: timedelta = timedelta(minutes=5)

    def run(self, load_fn: Callable[[], None]) -> None:
        """Run a load, retrying on failure. An exception from the final attempt is propagated."""
        for _ in range(self.times):
            try:
                return load_fn()
            except Exception:
                log.exception("a load failed and is tried again in %s", self.delay)
                time.sleep(self.delay.total_seconds())
        return load_fn()


NO_RETRY = RetryPolicy(times=0)
RETRY_ONCE = RetryPolicy(times=1)


@dataclass(frozen=True)
class Feeds:
    """Responses from the chain and market providers, each with a ``feed`` column."""

    chain: DataFrame
    market: DataFrame

    @classmethod
    def landed(
        cls, spark: SparkSession, chain_zone: LandingZone, market_zone: LandingZone
    ) -> Feeds:
        """Read all block, transaction and market responses from the two landing zones."""
        chain_df = chain_zone.read(spark, schemas.CHAIN_RESPONSES)
        return cls(
            chain_df.where(
                col("feed").isin(schemas.BLOCK_FEED, schemas.TRANSACTION_FEED)
            ),
            as_market_feed(market_zone.read(spark, schemas.MARKET_RESPONSES)),
        )

    def where(self, condition: Column) -> Feeds:
        """Return the responses that match a condition."""
        return Feeds(self.chain.where(condition), self.market.where(condition))

    def load(self, warehouse: Warehouse, retry: RetryPolicy = NO_RETRY) -> None:
        """Load the chain and market responses concurrently. A failure in one load does not stop the other."""
        tasks = [
            partial(loader.load_chain, self.chain, warehouse),
            partial(loader.load_market, self.market, warehouse),
        ]
        run_concurrently(warehouse.spark, [partial(retry.run, task) for task in tasks])

    def identities(self) -> DataFrame:
        """Return the distinct (``feed``, ``response_seq``) keys of these responses."""
        return (
            union_all([self.chain, self.market])
            .select("feed", "response_seq")
            .distinct()
        )

    def landed_before(self, cutoff: datetime) -> Feeds:
        """Return each provider's responses up to, but excluding, the first that landed at or after ``cutoff``."""

        def filter_before_cutoff(responses_df: DataFrame) -> DataFrame:
            cutoff_seq = (
                responses_df.where(col("loaded_at") >= time_literal(cutoff))
                .agg(F.min("response_seq"))
                .first()[0]
            )
            return (
                responses_df
                if cutoff_seq is None
                else responses_df.where(col("response_seq") < cutoff_seq)
            )

        return Feeds(
            filter_before_cutoff(self.chain), filter_before_cutoff(self.market)
        )

    def effect_on(self, keyed_rows_df: DataFrame) -> DataFrame:
        """Count the rows of ``keyed_rows_df``, flagged by whether these responses ``inserted`` or last ``wrote`` them.

        Returns ``rows`` and ``output_usd`` along with ``feed``, ``coin_symbol`` and ``data_date``. The flags are
        derived from the lineage columns, so the result is the same whether or not the load was retried.
        """
        counts_df = keyed_rows_df.groupBy(
            "feed", "coin_symbol", "data_date", *schemas.LINEAGE_COLUMNS
        ).agg(count("*").alias("rows"), F.sum("output_usd").alias("output_usd"))
        for flag_col, lineage_col in (
            ("inserted", "first_response_seq"),
            ("wrote", "response_seq"),
        ):
            response_keys_df = (
                self.identities()
                .toDF("feed", lineage_col)
                .withColumn(flag_col, lit(True))
            )
            counts_df = lookup(
                counts_df, response_keys_df, ["feed", lineage_col]
            ).fillna(False, [flag_col])
        return counts_df


def read_keyed_tables(warehouse: Warehouse) -> DataFrame:
    """Union the block, transaction and quote tables, tagging each row with its ``feed`` and ``data_date``."""
    dfs_by_feed = {
        schemas.BLOCK_FEED: warehouse.blocks.read().withColumn(
            "data_date", day_of("time_utc")
        ),
        schemas.TRANSACTION_FEED: warehouse.transactions.read().withColumn(
            "data_date", day_of("time_utc")
        ),
        schemas.MARKET_FEED: warehouse.quotes.read().withColumnRenamed(
            "price_date", "data_date"
        ),
    }
    return union_with_label("feed", dfs_by_feed)
