"""Test that streams fed in batches, with a restart after each, match a single batch run.

Each new file is backdated to years before the previous one, to simulate files copied from an archive.
"""

import os
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgermart.schemas import (
    DATASET_TABLES,
    STORED_BLOCKS,
    STORED_QUOTES,
    STORED_TRANSACTIONS,
)
from ledgermart.session import scoped_settings
from ledgermart.sources.landing import LandingZone
from ledgermart.specs import load_spec_sql
from ledgermart.streaming.confirmations import ConfirmationStreamJoin
from ledgermart.streaming.dumps import aggregate_daily_dump_totals, ingest_dump_stream
from ledgermart.streaming.feed_health import sessionize_bursts, stream_feed_activity
from ledgermart.streaming.hourly_volume import follow_hourly_volume
from ledgermart.streaming.ingest import ingest_chain_stream, ingest_market_stream
from ledgermart.streaming.runs import LateRowsError
from tests.builders import DEFAULT_LOADED_AT, raw_block, raw_tx
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    read_table_rows,
    write_parquet,
)


class LandingDirectory:
    """A landing directory that receives one Parquet file per batch."""

    def __init__(self, folder, table):
        self.folder = folder / table
        self.columns = DATASET_TABLES[table]
        self.folder.mkdir()
        self.landing = LandingZone(str(self.folder))

    def land(self, rows):
        file_index = len(list(self.folder.iterdir()))
        write_parquet(self.folder / f"{file_index}.parquet", rows, self.columns)
        backdate_file(self.folder / f"{file_index}.parquet", years=3 * file_index)


def backdate_file(path, years):
    os.utime(
        path, (path.stat().st_mtime - timedelta(days=365 * years).total_seconds(),) * 2
    )


def split_into_batches(data_dir, table, sort_column, parts=3):
    rows = sorted(read_table_rows(data_dir, table), key=lambda row: row[sort_column])
    return [
        rows[i * len(rows) // parts : (i + 1) * len(rows) // parts]
        for i in range(parts)
    ]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_chain_ingest_deduplicates_redelivered_responses(datasets, warehouse, tmp_path):
    data_dir = datasets("sf0.01")
    warehouse.initialize(data_dir)
    feed = LandingDirectory(tmp_path, "chain_responses")
    ids = set()
    redelivered_rows = []
    for batch in split_into_batches(data_dir, "chain_responses", "response_seq"):
        feed.land(batch + redelivered_rows)
        ingest_chain_stream(feed.landing, warehouse)
        ids, previous_ids = (
            set(
                collect_sorted_rows(
                    warehouse.transactions.read(),
                    "id",
                    "coin_symbol",
                    "transaction_hash",
                )
            ),
            ids,
        )
        assert previous_ids <= ids
        redelivered_rows = batch[::2]
    assert_matches_sql(
        warehouse.blocks.read().select(*STORED_BLOCKS),
        data_dir,
        load_spec_sql("ingest_blocks"),
    )
    assert_matches_sql(
        warehouse.transactions.read().select(*STORED_TRANSACTIONS),
        data_dir,
        load_spec_sql("ingest_chain"),
    )


def test_market_ingest_handles_out_of_order_and_replayed_batches(
    datasets, warehouse, tmp_path, fail_writes
):
    data_dir = datasets("sf0.01")
    warehouse.initialize(data_dir)
    feed = LandingDirectory(tmp_path, "market_responses")
    older_batch, newer_batch = split_into_batches(
        data_dir, "market_responses", "response_seq", parts=2
    )
    feed.land(newer_batch)
    fail_writes("load_log/market")
    with pytest.raises(StreamingQueryException, match="planted"):
        ingest_market_stream(feed.landing, warehouse)
    feed.land(older_batch)
    ingest_market_stream(feed.landing, warehouse)
    quotes_df = warehouse.quotes.read().select(*STORED_QUOTES, "response_seq")
    assert_matches_sql(quotes_df, data_dir, load_spec_sql("stream_ingest_market"))


def test_hourly_volume_recovers_from_failure_between_writes(
    datasets, warehouse, tmp_path, fail_writes
):
    data_dir = datasets("awkward")
    feed = LandingDirectory(tmp_path, "raw_transactions")
    oldest_batch, middle_batch, newest_batch = split_into_batches(
        data_dir, "raw_transactions", "loaded_at"
    )
    feed.land(newest_batch)
    follow_hourly_volume(feed.landing, warehouse)
    feed.land(middle_batch + newest_batch[::2])
    fail_writes("hourly_volume")
    with pytest.raises(StreamingQueryException, match="planted"):
        follow_hourly_volume(feed.landing, warehouse)
    feed.land(oldest_batch + newest_batch)
    assert_matches_sql(
        follow_hourly_volume(feed.landing, warehouse).read(),
        data_dir,
        load_spec_sql("stream_hourly_volume"),
    )


def test_confirmations_are_independent_of_batch_boundaries(
    datasets, warehouse, tmp_path
):
    data_dir = datasets("sf0.01")
    tx_feed = LandingDirectory(tmp_path, "raw_transactions")
    block_feed = LandingDirectory(tmp_path, "raw_blocks")
    confirmations = ConfirmationStreamJoin(
        tx_feed.landing, block_feed.landing, warehouse
    )
    lagging_block_batches = [
        [],
        *split_into_batches(data_dir, "raw_blocks", "loaded_at", parts=2),
    ]
    for tx_batch, block_batch in zip(
        split_into_batches(data_dir, "raw_transactions", "loaded_at"),
        lagging_block_batches,
    ):
        tx_feed.land(tx_batch)
        block_feed.land(block_batch)
        confirmations.follow()
    assert_matches_sql(
        confirmations.current(), data_dir, load_spec_sql("stream_confirm_transactions")
    )


def test_confirmation_join_window_is_exactly_one_day(warehouse, tmp_path):
    tx_feed = LandingDirectory(tmp_path, "raw_transactions")
    block_feed = LandingDirectory(tmp_path, "raw_blocks")
    confirmations = ConfirmationStreamJoin(
        tx_feed.landing, block_feed.landing, warehouse
    )
    tx_feed.land([raw_tx(1, "in-time", block_id=1), raw_tx(2, "too-late", block_id=2)])
    confirmations.follow()
    assert confirmations.settled().isEmpty()
    day_later = DEFAULT_LOADED_AT + timedelta(days=1)
    week_later = DEFAULT_LOADED_AT + timedelta(days=7)
    block_feed.land(
        [
            raw_block(11, 1, loaded_at=day_later),
            raw_block(12, 2, loaded_at=day_later + timedelta.resolution),
        ]
    )
    block_feed.land([raw_block(13, 3, loaded_at=week_later)])
    tx_feed.land([raw_tx(3, "waiting", block_id=4, loaded_at=week_later)])
    replace(confirmations, salts=1).follow()
    expected_settled = [(1, 11, 86400.0), (2, None, None)]
    assert (
        collect_sorted_rows(
            confirmations.settled(), "tx_seq", "block_seq", "wait_seconds"
        )
        == expected_settled
    )
    assert collect_sorted_rows(
        confirmations.current(), "tx_seq", "block_seq", "wait_seconds"
    ) == [*expected_settled, (3, None, None)]

    tx_feed.land([raw_tx(4, "a-week-out-of-order")])
    with pytest.raises(LateRowsError, match="1 rows came too far out of order"):
        confirmations.follow()


@pytest.mark.parametrize(("partitions", "salts"), [(16, 8), (10_000, 200)])
def test_salt_count_scales_with_shuffle_partitions(spark, warehouse, partitions, salts):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert (
            ConfirmationStreamJoin(
                LandingZone("unread"), LandingZone("unread"), warehouse
            )._fixed_salts()
            == salts
        )


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_bursts_stay_open_across_restarts_while_one_provider_lags(
    datasets, warehouse, tmp_path, dataset
):
    data_dir = datasets(dataset)
    chain_feed = LandingDirectory(tmp_path, "chain_responses")
    market_feed = LandingDirectory(tmp_path, "market_responses")
    lagging_market_batches = [
        [],
        *split_into_batches(data_dir, "market_responses", "loaded_at", parts=2),
    ]
    for chain_batch, market_batch in zip(
        split_into_batches(data_dir, "chain_responses", "loaded_at"),
        lagging_market_batches,
    ):
        chain_feed.land(chain_batch)
        market_feed.land(market_batch)
        activity_table = stream_feed_activity(
            chain_feed.landing, market_feed.landing, warehouse
        )
    assert_matches_sql(
        sessionize_bursts(activity_table.read()),
        data_dir,
        load_spec_sql("stream_feed_health"),
    )


def test_dump_ingest_is_idempotent_on_batch_replay(warehouse, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    (folder / "bitcoin_2.tsv").write_text("hash\tfee_usd\na\t1\na\t1\nb\tlots\n")
    ingest_dump_stream(str(folder), warehouse)
    # Delete the commit log entry so Spark treats the batch as incomplete and replays it.
    for commit_file in (tmp_path / "warehouse/checkpoints/dumps/commits").iterdir():
        commit_file.unlink()
    (folder / "bitcoin_1.tsv").write_text("fee_usd\thash\n5\tc")
    backdate_file(folder / "bitcoin_1.tsv", years=10)
    staged = ingest_dump_stream(str(folder), warehouse)
    assert collect_sorted_rows(aggregate_daily_dump_totals(staged.rows())) == [
        ("BTC", None, 3, 2, None, 7)
    ]
    assert collect_sorted_rows(staged.quarantine()) == [
        ("bitcoin_2.tsv", 4, {"fee_usd": "lots"})
    ]
