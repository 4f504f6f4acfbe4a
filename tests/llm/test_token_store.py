"""Round-trip tests for the token store, covering key lookups and storage order."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from ledgermart.llm.perfect_hash import buckets_of, find_pilots, slots_of
from ledgermart.llm.queries import stored_token_checksums
from ledgermart.llm.token_store import TokenStore, write_token_store
from ledgermart.session import scoped_settings
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    id_bytes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_shared_dataset_dir, read_table_rows


@pytest.mark.parametrize("size", [*range(1, 12), 1000, 100_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) << 20
    slots = slots_of(keys, find_pilots(keys)[buckets_of(keys, size)], size)
    assert sorted(slots) == list(range(size))


def test_find_pilots_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([1, 2, 1], np.uint64))


def test_query_matches_tokenizer_output(spark):
    data_dir = get_shared_dataset_dir("sf0.001")
    encoded = sorted(
        (row["doc_id"], id_bytes(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    )
    offsets = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert collect_sorted_rows(stored_token_checksums(spark, data_dir)) == expected


def test_edge_case_rows_round_trip_across_shards_and_index_partitions(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (6, "an earlier text under that id"),
        *((100 + n, generate_text(n)) for n in range(40)),
    ]
    store_dir = tmp_path / "störe 100%"
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            with_conflicting_columns(create_documents_df(spark, rows), "shard"),
            str(store_dir),
            part_keys=1,
        )
    store = TokenStore.open(str(store_dir))
    shards = sorted(store_dir.glob("shard-*.bin"))

    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 1 and payload.astype("<u4").tobytes() == b"".join(
        id_bytes(text) for _, text in rows
    )

    offsets = accumulate((len(id_bytes(text)) // 4 for _, text in rows), initial=0)
    entries = [
        (doc_id, (offset, id_bytes(text)))
        for (doc_id, text), offset in zip(rows, offsets)
        if doc_id is not None
    ]
    first_entry_by_id = dict(reversed(entries))
    lookup_df = create_documents_df(
        spark, [*rows, *((missing_id, None) for missing_id in range(1000, 1200))]
    )
    actual = collect_sorted_rows(store.read(lookup_df), "doc_id", "start", "ids")
    assert actual == sorted(
        (doc_id, *entry) for doc_id, entry in first_entry_by_id.items()
    )
    assert all(
        store.get(doc_id).astype("<u4").tobytes() == ids
        for doc_id, (_, ids) in first_entry_by_id.items()
    )
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1200))


@pytest.mark.parametrize("doc_id", [1, None])
def test_skewed_key_is_distributed_across_shards_in_order(spark, tmp_path, doc_id):
    texts = [generate_text(seed) for seed in range(200)]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            create_documents_df(spark, [(doc_id, text) for text in texts]),
            str(tmp_path),
        )
    shards = [
        np.fromfile(shard, "<u2") for shard in sorted(tmp_path.glob("shard-*.bin"))
    ]
    assert max(map(len, shards)) < sum(map(len, shards)) / 4
    assert np.concatenate(shards).astype("<u4").tobytes() == b"".join(
        map(id_bytes, sorted(texts))
    )


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, [(1, None)]), str(tmp_path), end_id=70_000
    )
    assert store.get(1).tolist() == [70_000]


def test_empty_store_returns_no_rows_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(create_documents_df(spark, []), str(tmp_path))
    assert (
        store.get(1) is None
        and store.read(create_documents_df(spark, [(1, "")])).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(create_documents_df(spark, []), str(tmp_path))
