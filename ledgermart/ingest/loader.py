"""Load responses from the landing zone into the keyed tables.

Every feed follows the same steps: select pending responses, parse them once, validate each, quarantine
the invalid ones, upsert the rest and log them as processed. Each step is idempotent, so a load that
fails at any point can be completed by rerunning it. A *replay* applies the same steps to quarantined
responses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgermart import schemas
from ledgermart.ingest import normalize, validate
from ledgermart.ingest.load_log import LoadLog, read_quarantine
from ledgermart.ingest.upsert import insert_new, upsert
from ledgermart.session import run_concurrently
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.responses import ARRIVAL_ORDER, as_market_feed
from ledgermart.sources.scratch import Materializer, scratch_space
from ledgermart.sources.warehouse import Warehouse


def ingest_chain(
    landing: LandingZone, warehouse: Warehouse, insert_only: bool = False
) -> None:
    """Load all new block and transaction responses from a landing zone."""
    load_chain(
        landing.read(warehouse.spark, schemas.CHAIN_RESPONSES), warehouse, insert_only
    )


def ingest_market(landing: LandingZone, warehouse: Warehouse) -> None:
    """Load all new market responses from a landing zone."""
    load_market(landing.read(warehouse.spark, schemas.MARKET_RESPONSES), warehouse)


def load_chain(
    responses: DataFrame, warehouse: Warehouse, insert_only: bool = False
) -> None:
    """Load blocks while parsing transactions concurrently, then load the transactions.

    Blocks are not rolled back if the transaction load fails. The latest record per key is kept. With
    ``insert_only``, the earliest is kept instead and existing rows are never updated.
    """
    with scratch_space(warehouse.spark) as save:
        parse = partial(
            _parse_batch, warehouse, schemas.TRANSACTION_FEED, responses, save
        )
        _, batch = run_concurrently(
            warehouse.spark,
            [partial(load_blocks, responses, warehouse, insert_only), parse],
        )
        if batch:
            _store_transactions(
                batch,
                warehouse,
                warehouse.blocks.read(),
                insert_new if insert_only else upsert,
            )


def load_blocks(
    responses: DataFrame, warehouse: Warehouse, insert_only: bool = False
) -> None:
    """Load only the block feed from the chain responses."""
    with scratch_space(warehouse.spark) as save:
        if batch := _parse_batch(warehouse, schemas.BLOCK_FEED, responses, save):
            _store_blocks(batch, warehouse, insert_new if insert_only else upsert)


def load_market(responses: DataFrame, warehouse: Warehouse) -> None:
    """Load market responses, keeping the highest ``response_seq`` per coin and day regardless of arrival time."""
    with scratch_space(warehouse.spark) as save:
        if batch := _parse_batch(
            warehouse, schemas.MARKET_FEED, as_market_feed(responses), save
        ):
            _store_quotes(batch, warehouse)


def replay_quarantine(
    warehouse: Warehouse, quarantined: DataFrame | None = None, late_blocks: bool = True
) -> None:
    """Revalidate all quarantined responses, or the ``quarantined`` subset, and load those that now pass.

    Loaded responses are removed from quarantine; the rest remain with an updated reason. A replayed record never
    overwrites one from a later response. With ``late_blocks``, a transaction may reference a block that arrived later.
    """
    quarantined = read_quarantine(warehouse) if quarantined is None else quarantined
    with scratch_space(warehouse.spark) as save:
        tasks = [
            partial(_parse_batch, warehouse, feed, quarantined, save, is_replay=True)
            for feed in schemas.FEEDS
        ]
        blocks, transactions, quotes = run_concurrently(warehouse.spark, tasks)

        def store_chain() -> None:
            if blocks:
                _store_blocks(blocks, warehouse, upsert)
            if transactions:
                parent_blocks = warehouse.blocks.read()
                if late_blocks:
                    parent_blocks = parent_blocks.withColumn(
                        "first_response_seq", lit(None).cast("bigint")
                    )
                _store_transactions(transactions, warehouse, parent_blocks, upsert)

        def store_market() -> None:
            if quotes:
                _store_quotes(quotes, warehouse)

        run_concurrently(warehouse.spark, [store_chain, store_market])


@dataclass(frozen=True)
class _ResponseBatch:
    """One feed's responses awaiting validation, along with their parsed rows."""

    log: LoadLog
    responses: DataFrame
    rows: DataFrame
    save: Materializer
    is_replay: bool

    def commit(
        self, verdicts: DataFrame, *writers: Callable[[DataFrame], None]
    ) -> None:
        """Write the accepted rows and quarantine the rejected responses before logging the batch as processed."""
        verdicts = self.save(verdicts)
        rejected = self.save(validate.get_rejected_responses(verdicts))
        writes = [
            partial(writer, validate.filter_accepted_rows(self.rows, rejected))
            for writer in writers
        ]
        if self.is_replay:
            run_concurrently(verdicts.sparkSession, writes)
            self.log.revise(verdicts, self.responses, rejected)
        else:
            run_concurrently(
                verdicts.sparkSession,
                [*writes, partial(self.log.set_aside, self.responses, rejected)],
            )
            self.log.finish(verdicts)


def _parse_batch(
    warehouse: Warehouse,
    feed: str,
    responses: DataFrame,
    save: Materializer,
    is_replay: bool = False,
) -> _ResponseBatch | None:
    log = LoadLog(warehouse, feed)
    pending = (
        responses.where(col("feed") == feed) if is_replay else log.pending(responses)
    )
    if pending.isEmpty():
        return None
    parsers = {
        schemas.BLOCK_FEED: lambda: normalize.parse_block_rows(
            pending, warehouse.rules
        ),
        schemas.TRANSACTION_FEED: lambda: normalize.parse_transaction_rows(
            pending, warehouse.rules
        ),
        schemas.MARKET_FEED: lambda: normalize.normalize_market(
            pending, warehouse.coins.read()
        ),
    }
    return _ResponseBatch(log, pending, save(parsers[feed]()), save, is_replay)


def _store_blocks(batch: _ResponseBatch, warehouse: Warehouse, write: Callable) -> None:
    existing_owners = warehouse.hash_owners.read()
    new_owners = batch.save(
        validate.assign_new_hash_owners(batch.rows, existing_owners)
    )
    owners = existing_owners.unionByName(new_owners)
    coins = warehouse.coins.read()
    batch.commit(
        validate.validate_blocks(
            batch.responses, batch.rows, owners, coins, warehouse.rules
        ),
        lambda rows: write(warehouse.blocks, rows, schemas.BLOCK_KEY, ARRIVAL_ORDER),
        lambda _: warehouse.hash_owners.append(new_owners),
    )


def _store_transactions(
    batch: _ResponseBatch, warehouse: Warehouse, blocks: DataFrame, write: Callable
) -> None:
    batch.commit(
        validate.validate_transactions(
            batch.responses, batch.rows, blocks, warehouse.coins.read(), warehouse.rules
        ),
        lambda rows: write(
            warehouse.transactions, rows, schemas.STORED_TRANSACTION_KEY, ARRIVAL_ORDER
        ),
    )


def _store_quotes(batch: _ResponseBatch, warehouse: Warehouse) -> None:
    batch.commit(
        validate.validate_market(batch.rows),
        lambda rows: upsert(
            warehouse.quotes, rows, schemas.QUOTE_KEY, ["response_seq"]
        ),
    )
