"""The warehouse root directory for all output tables, including the loader's tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from ledgermart import schemas
from ledgermart.functions.coins import CHAIN_SYMBOLS
from ledgermart.operators.rows import create_literal_df
from ledgermart.rules import DEFAULT_RULES, LoadRules
from ledgermart.session import run_concurrently
from ledgermart.sources import files
from ledgermart.sources.dataset import require_columns, table_path
from ledgermart.sources.pointer import VersionedPointer
from ledgermart.sources.scratch import create_session_dir
from ledgermart.sources.table import Table

# The dataset tables that seed each type of load.
BLOCK_SEEDS = ("coins", "stored_blocks")
CHAIN_SEEDS = (*BLOCK_SEEDS, "stored_transactions")
MARKET_SEEDS = ("coins", "stored_quotes")
ALL_SEEDS = (*CHAIN_SEEDS, "stored_quotes")

_RULES_FILE = "rules.json"
_HASH_OWNERS_SCHEMA = {
    name: schemas.STORED_BLOCKS[name] for name in ("hash", *schemas.BLOCK_KEY)
}


class Warehouse:
    """Named tables and streaming checkpoints under one root directory.

    ``hash_owners`` records which block first used each block hash, even if that block was rejected or
    later overwritten. This makes validation results independent of how responses are split into batches.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.coins = self.table("coins")
        self.blocks = self.table("blocks", day_column="time_utc")
        self.hash_owners = self.table("block_hash_owners")
        self.transactions = self.table("transactions", day_column="time_utc")
        self.quotes = self.table("quotes", day_column="price_date")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in the shared checkpoint directory that lasts until the application ends."""
        return cls(spark, create_session_dir(spark))

    def table(
        self, name: str, partition_by: Sequence[str] = (), day_column: str | None = None
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", partition_by, day_column)

    def pointer(self, name: str) -> VersionedPointer:
        """Return the named pointer, which stores a small metadata value such as the released build."""
        return VersionedPointer(self.spark, f"{self.root}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    @property
    def rules(self) -> LoadRules:
        """The rules applied to every load into this warehouse: those in its ``rules.json``, or the defaults."""
        path = f"{self.root}/{_RULES_FILE}"
        if not files.exists(self.spark, path):
            return DEFAULT_RULES
        return LoadRules(**json.loads(files.read_text(self.spark, path)))

    def set_rules(self, rules: LoadRules) -> None:
        """Persist the rules before the first load. They can be set only once, since stored amounts depend on them."""
        files.create_text_file(
            self.spark, f"{self.root}/{_RULES_FILE}", json.dumps(asdict(rules))
        )

    def initialize(
        self, data_dir: str | None = None, seeds: Sequence[str] = ALL_SEEDS
    ) -> Warehouse:
        """Seed the loader's tables from a dataset's stored tables, which are treated as read-only.

        The first load that modifies a row rewrites its table, partitioned by day. Without a dataset, the tables start
        empty and the coin registry lists only the three chains. Existing tables are left unchanged.
        """
        if data_dir is None and not self.coins.exists():
            chains = [
                (symbol, name.capitalize(), None)
                for name, symbol in CHAIN_SYMBOLS.items()
            ]
            self.coins.replace(create_literal_df(self.spark, chains, schemas.COINS))
        run_concurrently(
            self.spark, [partial(self._create, data_dir, name) for name in seeds]
        )
        return self

    def _create(self, data_dir: str | None, seed_name: str) -> None:
        columns = schemas.DATASET_TABLES[seed_name]
        tables_by_seed = {
            "coins": {self.coins: columns},
            "stored_blocks": {
                self.blocks: columns | schemas.LINEAGE_COLUMNS,
                self.hash_owners: _HASH_OWNERS_SCHEMA,
            },
            "stored_transactions": {
                self.transactions: columns | schemas.LINEAGE_COLUMNS
            },
            "stored_quotes": {self.quotes: columns | schemas.LINEAGE_COLUMNS},
        }
        seed_path = None
        if data_dir is not None:
            seed_path = files.qualify_path(self.spark, table_path(data_dir, seed_name))
            require_columns(self.spark.read.parquet(seed_path), columns, seed_name)
        for table, table_columns in tables_by_seed[seed_name].items():
            table.create(table_columns, seed_path)
