"""Stream-stream join of transactions and blocks, to detect transactions whose block never arrives."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, unix_micros

from ledgermart.functions.dates import as_instant
from ledgermart.operators.merge import build_range_filter
from ledgermart.operators.rows import union_all
from ledgermart.schemas import BLOCK_KEY, RAW_BLOCKS, RAW_TRANSACTIONS, to_ddl
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.pointer import VersionedPointer
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.runs import run_available_now

_RESULT_COLUMNS = {
    "tx_seq": "bigint",
    "block_seq": "bigint",
    "coin_symbol": "string",
    "tx_hash": "string",
    "block_id": "bigint",
    "block_hash": "string",
    "wait_seconds": "double",
}


@dataclass(frozen=True)
class ConfirmationStreamJoin:
    """A join of the transaction and block streams, each of which must arrive in ``loaded_at`` order.

    A transaction matches every version of its block loaded at most ``max_wait`` before or after it.
    Rows are retained in the state store only for that long. Stateful streams do not support adaptive query execution,
    so the join is salted: each block is replicated ``salts`` times and its transactions are spread across the replicas,
    which keeps a hot key from overloading one task. More salts reduce skew but enlarge every task's state, so the
    default scales with the square root of the shuffle partition count. The salt count is fixed on the first run,
    because buffered rows keep their salt values.
    """

    transactions: LandingZone
    blocks: LandingZone
    warehouse: Warehouse
    max_wait: str = "24 hours"
    allowed_disorder: str = "1 hour"
    salts: int | None = None

    def follow(self) -> None:
        """Join newly landed rows. Each match and each expired unmatched transaction is written exactly once."""
        spark = self.warehouse.spark
        num_salts = self._fixed_salts()
        transactions = self._deliveries(
            self.transactions.stream(spark, RAW_TRANSACTIONS), "tx_hash"
        ).withColumn("salt", pmod(F.hash("ingest_seq"), num_salts))
        keyed_blocks = self.blocks.stream(spark, RAW_BLOCKS).where(
            "coin_symbol IS NOT NULL AND block_id IS NOT NULL"
        )
        blocks = self._deliveries(keyed_blocks, "block_hash").withColumn(
            "salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        join_condition = expr(
            f"""tx.coin_symbol = block.coin_symbol AND tx.block_id = block.block_id AND tx.salt = block.salt
            AND block.arrived >= tx.arrived - INTERVAL {self.max_wait}
            AND block.arrived <= tx.arrived + INTERVAL {self.max_wait}"""
        )
        joined_df = (
            transactions.alias("tx")
            .join(blocks.alias("block"), join_condition, "left")
            .select(
                col("tx.ingest_seq").alias("tx_seq"),
                col("block.ingest_seq").alias("block_seq"),
                "tx.coin_symbol",
                "tx_hash",
                "tx.block_id",
                "block_hash",
                (
                    (unix_micros("block.arrived") - unix_micros("tx.arrived")) / 1e6
                ).alias("wait_seconds"),
            )
        )
        writer = joined_df.writeStream.format("parquet").option(
            "path", self._settled_path
        )
        if watermark := run_available_now(
            spark, writer, self.warehouse.checkpoint("confirmations")
        ):
            self._progress.set(
                {"salts": num_salts, "watermark": watermark.removesuffix("Z")}
            )

    def settled(self) -> DataFrame:
        """Read the finalized join output. Transactions whose block never arrived have null block columns."""
        return self.warehouse.spark.read.schema(to_ddl(_RESULT_COLUMNS)).parquet(
            self._settled_path
        )

    def current(self) -> DataFrame:
        """Return the finalized rows, plus a row with null block columns for each pending transaction.

        Only transactions that had not expired as of the last watermark are reread.
        """
        finalized_df = self.settled()
        landed_df = self.transactions.read(self.warehouse.spark, RAW_TRANSACTIONS)
        if watermark := self._progress.get().get("watermark"):
            expiry_cutoff = f"TIMESTAMP_NTZ '{watermark}' - INTERVAL {self.max_wait} - INTERVAL 1 second"
            landed_df = landed_df.where(f"loaded_at >= {expiry_cutoff}")
        recent_df = landed_df.selectExpr(
            "ingest_seq AS tx_seq", "coin_symbol", "tx_hash", "block_id"
        )
        pending_df = recent_df.join(
            finalized_df.where(build_range_filter(recent_df, "tx_seq")),
            "tx_seq",
            "left_anti",
        )
        return union_all([finalized_df, pending_df.distinct()])

    @property
    def _settled_path(self) -> str:
        return f"{self.warehouse.root}/confirmations"

    @property
    def _progress(self) -> VersionedPointer:
        return VersionedPointer(
            self.warehouse.spark, self.warehouse.checkpoint("confirmation_progress")
        )

    def _fixed_salts(self) -> int:
        if not self._progress.version():
            num_partitions = int(
                self.warehouse.spark.conf.get("spark.sql.shuffle.partitions")
            )
            self._progress.set(
                {"salts": self.salts or math.ceil(2 * math.sqrt(num_partitions))}
            )
        return self._progress.get()["salts"]

    def _deliveries(self, source_df: DataFrame, hash_column: str) -> DataFrame:
        return (
            source_df.select(
                "ingest_seq",
                *BLOCK_KEY,
                hash_column,
                as_instant("loaded_at").alias("arrived"),
            )
            .withWatermark("arrived", self.allowed_disorder)
            .dropDuplicates(["ingest_seq", "arrived"])
        )
