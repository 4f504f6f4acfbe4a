"""Test that table writes are atomic and that keyed writes rewrite only the affected data."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgermart.models.incremental import (
    DAILY_SUMMARY,
    append_after_group_watermarks,
    append_after_watermark,
    update_daily_summary,
)
from ledgermart.operators.merge import insert_if_absent, delete_insert_by_key
from ledgermart.schemas import RAW_TRANSACTIONS
from ledgermart.session import scoped_settings
from ledgermart.sources.table import NULL_DAY_PARTITION, Table, day_of_folder
from tests.builders import raw_tx
from tests.support import create_df, collect_sorted_rows, write_parquet

KEY_VALUE_SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with three rows in three folders, at a path that requires URI escaping."""
    key_value_table = Table(spark, str(tmp_path / "päirs 100%"))
    for key in range(3):
        key_value_table.append(create_df(spark, [(key, "old")], KEY_VALUE_SCHEMA))
    return key_value_table


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id < 7, 'new', raise_error('planted')) AS value"
    )
    for write in (
        table.replace,
        table.append,
        lambda df: delete_insert_by_key(table, df, ["key"]),
    ):
        with pytest.raises(Exception, match="planted"):
            write(failing_df)
    assert table.version() == 3 and collect_sorted_rows(table.read()) == [
        (0, "old"),
        (1, "old"),
        (2, "old"),
    ]


def test_rejects_concurrent_write_and_schema_mismatch(spark, table):
    base_snapshot = table.snapshot()
    table.exchange(base_snapshot, (), table.read())
    with pytest.raises(FileExistsError):
        table.exchange(base_snapshot, (), table.read())
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1))


def test_copied_directory_is_an_independent_table(spark, table, tmp_path):
    backup_df = Table(
        spark, str(shutil.copytree(table.path, tmp_path / "backup"))
    ).read()
    assert collect_sorted_rows(backup_df) == collect_sorted_rows(table.read()) and all(
        "/backup/" in uri for uri in backup_df.inputFiles()
    )


def test_delete_insert_rewrites_only_affected_folders(spark, table):
    original_df = table.read()
    original_snapshot = table.snapshot()
    batch_df = create_df(spark, [(1, "new"), (1, "new"), (5, "new")], KEY_VALUE_SCHEMA)
    for _ in range(2):
        delete_insert_by_key(table, batch_df, ["key"])
        assert collect_sorted_rows(table.read()) == [
            (0, "old"),
            (1, "new"),
            (1, "new"),
            (2, "old"),
            (5, "new"),
        ]
    assert len(set(original_snapshot.folders) & set(table.snapshot().folders)) == 2
    assert collect_sorted_rows(original_df) == [(0, "old"), (1, "old"), (2, "old")]


def test_delete_insert_handles_special_characters_in_seed_name_without_modifying_seed(
    spark, warehouse, tmp_path
):
    seed_file = tmp_path / "seed" / "päirs 100%+1.parquet"
    write_parquet(seed_file, [(1, "old"), (2, "old")], KEY_VALUE_SCHEMA)
    original_bytes = seed_file.read_bytes()
    seeded_table = warehouse.table("seeded")
    seeded_table.create(KEY_VALUE_SCHEMA, str(seed_file))
    delete_insert_by_key(
        seeded_table, create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), ["key"]
    )
    assert collect_sorted_rows(seeded_table.read()) == [(1, "new"), (2, "old")]
    assert seed_file.read_bytes() == original_bytes


def test_insert_if_absent_preserves_existing_rows(spark, table):
    for _ in range(2):
        insert_if_absent(
            table, create_df(spark, [(2, "new"), (3, "new")], KEY_VALUE_SCHEMA), ["key"]
        )
    assert collect_sorted_rows(table.read().where("key >= 2")) == [
        (2, "old"),
        (3, "new"),
    ]


def test_snapshot_lists_one_folder_per_day_partition_regardless_of_file_count(
    spark, warehouse
):
    table = warehouse.table("events", day_column="day")
    events_df = spark.range(90).selectExpr(
        "id", "date_add(DATE '2024-01-01', nullif(int(id % 3), 2)) AS day"
    )
    with scoped_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        table.replace(events_df)
    assert [day_of_folder(folder) for folder in table.snapshot().folders] == [
        "2024-01-01",
        "2024-01-02",
        NULL_DAY_PARTITION,
    ]
    assert len(table.read().inputFiles()) == 45 and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(events_df)


def test_watermark_append_loads_all_rows_into_empty_table_and_is_idempotent(
    spark, warehouse
):
    target = warehouse.table("appended")
    target.create(KEY_VALUE_SCHEMA)
    for keys in ([2], [1, 2, 3], [1, 2, 3]):
        append_after_watermark(
            target,
            create_df(spark, [(key, "x") for key in keys], KEY_VALUE_SCHEMA),
            "key",
        )
    assert collect_sorted_rows(target.read(), "key") == [(2,), (3,)]


def test_group_watermarks_let_lagging_group_catch_up(spark, warehouse):
    target = warehouse.table("appended")
    for rows in (
        [(5, "fast"), (1, "slow")],
        [(4, "fast"), (1, "slow"), (2, "slow"), (0, "new")],
    ):
        append_after_group_watermarks(
            target, create_df(spark, rows, KEY_VALUE_SCHEMA), "key", ["value"]
        )
    assert collect_sorted_rows(target.read()) == [
        (0, "new"),
        (1, "slow"),
        (2, "slow"),
        (5, "fast"),
    ]


def test_correction_removes_stale_daily_summary_on_retry_after_failed_write(
    spark, warehouse, fail_writes
):
    summary = warehouse.table(DAILY_SUMMARY)

    def apply_updates(*tx_versions):
        rows = [
            raw_tx(seq, tx_hash, tx_time=day and datetime(2024, 1, day))
            for seq, tx_hash, day in tx_versions
        ]
        update_daily_summary(warehouse, create_df(spark, rows, RAW_TRANSACTIONS))

    apply_updates((1, "unaffected", 9))
    unaffected_folders = set(summary.snapshot().folders)
    apply_updates((5, "moves", 1), (6, "stays", 2), (7, "loses-its-time", 2))
    corrections = [(8, "moves", 3), (4, "stays", 4), (9, "loses-its-time", None)]
    fail_writes(DAILY_SUMMARY)
    with pytest.raises(OSError, match="planted"):
        apply_updates(*corrections)
    for _ in range(2):
        apply_updates(*corrections)
        assert collect_sorted_rows(summary.read()) == [
            ("BTC", date(2024, 1, day), 1, Decimal(10), Decimal(1)) for day in (2, 3, 9)
        ]
    assert unaffected_folders <= set(summary.snapshot().folders)
