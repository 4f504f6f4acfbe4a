"""The star schema: three dimensions and three facts built from a shared set of sources."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.defaults import RUN_DATE
from ledgermart.models import dimensions, facts, staging
from ledgermart.sources.dataset import read_table
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import Warehouse

STAR_MODELS = (
    "dim_date",
    "dim_cryptocurrency",
    "dim_block",
    "fct_transactions_star",
    "fct_daily_market_summary",
    "fct_daily_block_summary",
)

SourceLoader = Callable[[], DataFrame]


@dataclass
class StarSchema:
    """Query plans for the six models. Sources are loaded lazily, when a model needs them.

    ``blocks`` and ``transactions`` return one row per key. ``deliveries`` returns all transaction versions
    without deduplication, which is cheaper to scan when only the coin and block keys are needed.
    """

    spark: SparkSession
    run_date: date
    coins: SourceLoader
    blocks: SourceLoader
    transactions: SourceLoader
    deliveries: SourceLoader
    quotes: SourceLoader

    @classmethod
    def of_dataset(
        cls, spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
    ) -> StarSchema:
        """Create the star schema from a dataset's raw tables, which may hold multiple versions per key."""
        read = partial(read_table, spark, data_dir)
        return cls(
            spark,
            run_date,
            coins=lambda: read("coins"),
            blocks=lambda: staging.get_current_blocks(read("raw_blocks")),
            transactions=lambda: staging.get_current_transactions(
                read("raw_transactions"), keep_null_keys=True
            ),
            deliveries=lambda: read("raw_transactions"),
            quotes=lambda: read("raw_quotes"),
        )

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse, run_date: date) -> StarSchema:
        """Create the star schema from the loader's keyed tables, which need no deduplication."""
        load_transactions = cache(
            lambda: staging.conform_transactions(warehouse.transactions.read())
        )
        return cls(
            warehouse.spark,
            run_date,
            coins=warehouse.coins.read,
            blocks=lambda: staging.conform_blocks(warehouse.blocks.read()),
            transactions=load_transactions,
            deliveries=load_transactions,
            quotes=lambda: staging.conform_quotes(
                warehouse.quotes.read(), warehouse.coins.read()
            ),
        )

    def model(self, name: str) -> DataFrame:
        """Return one of the ``STAR_MODELS`` by name."""
        return getattr(self, name)

    @cached_property
    def dim_date(self) -> DataFrame:
        """Date dimension, with one row per calendar day."""
        return dimensions.build_date_dimension(self.spark, self.run_date)

    @cached_property
    def dim_cryptocurrency(self) -> DataFrame:
        """Coin dimension, with one row per listed coin."""
        return dimensions.to_coin_dimension(self.coins())

    @cached_property
    def dim_block(self) -> DataFrame:
        """Block dimension, with one row per block."""
        return dimensions.build_block_dimension(self.blocks(), self.dim_date)

    @cached_property
    def fct_transactions_star(self) -> DataFrame:
        """Transaction fact, with one row per transaction."""
        unmatched_keys = facts.find_unmatched_keys(
            self.deliveries(), self.dim_cryptocurrency, self.blocks()
        )
        return facts.build_transaction_star_fact(
            self.transactions(), self.dim_date, materialize(unmatched_keys)
        )

    @cached_property
    def fct_daily_market_summary(self) -> DataFrame:
        """Daily market fact, with one row per quote."""
        return facts.build_daily_market_fact(
            self.quotes(), self.dim_date, self.dim_cryptocurrency
        )

    @cached_property
    def fct_daily_block_summary(self) -> DataFrame:
        """Daily block fact, with one row per coin and date that has at least one block."""
        return facts.build_daily_block_fact(
            self.blocks(), self.dim_date, self.dim_cryptocurrency
        )
