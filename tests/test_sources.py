"""Tests for dump files, the coin list, landing zones, staging views and scratch space."""

import json
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgermart.models import staging
from ledgermart.models.dimensions import rebuild_coin_dimension
from ledgermart.models.queries import stg_blocks
from ledgermart.schemas import CHAIN_RESPONSES, COINS, RAW_BLOCKS
from ledgermart.session import scoped_settings
from ledgermart.sources.coin_list import read_coin_list, write_coin_list
from ledgermart.sources.dataset import read_table, read_tables
from ledgermart.sources.dumps import load_dump_files, parse_dump_lines, read_dump_files
from ledgermart.sources.landing import LandingZone
from ledgermart.sources.scratch import get_checkpoint_root, scratch_space
from tests.builders import block_record, blocks_page, raw_block
from tests.support import create_df, collect_sorted_rows, read_table_rows, write_parquet


@pytest.mark.parametrize("dataset", ["sf0.001", "awkward"])
def test_input_splits_preserve_rows_and_line_numbers(
    spark, datasets, tmp_path, dataset
):
    lines = sorted(
        tuple(line.values())
        for line in read_table_rows(datasets(dataset), "dump_lines")
    )
    for name, file_lines in groupby(lines, key=lambda line: line[0]):
        escaped_name = f"%{ord(name[0]):X}{name[1:]}" if name[0] in "_.%" else name
        (tmp_path / escaped_name).write_text(
            "".join(f"{line[2]}\n" for line in file_lines), encoding="utf-8"
        )
    expected = collect_sorted_rows(
        parse_dump_lines(read_table(spark, datasets(dataset), "dump_lines"))
    )
    with scoped_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "1000" if dataset == "sf0.001" else "40"},
    ):
        assert collect_sorted_rows(read_dump_files(spark, f"{tmp_path}/*")) == expected


def test_each_dump_is_parsed_with_its_own_header(warehouse, tmp_path):
    (tmp_path / "a.tsv").write_bytes(
        '\ufeffhash\tfee\r\n"x\t""y"""\t\r\n\r\nshort\r\n'.encode()
    )
    (tmp_path / "b.tsv").write_text('fee\tfee\tnote\thash\n1\t 2 \t?\t"open\tbeyond')
    table = warehouse.table("dump_rows")
    assert load_dump_files(f"{tmp_path}/*.tsv", table) == 3
    assert collect_sorted_rows(
        table.read(), "file_name", "line_no", "hash", "fee", "size"
    ) == [
        ("a.tsv", 2, 'x\t"y"', "", None),
        ("a.tsv", 4, "short", None, None),
        ("b.tsv", 2, '"open', " 2 ", None),
    ]
    assert load_dump_files(f"{tmp_path}/none*.tsv", table) == 0


def test_hidden_dump_file_is_rejected_unless_name_is_escaped(spark, tmp_path):
    (tmp_path / "_x.tsv").write_bytes(b"hash\tfee\nbare\rreturn\t1\r\n")
    for pattern in (str(tmp_path), f"{tmp_path}/*.tsv"):
        with pytest.raises(ValueError, match="_x.tsv"):
            read_dump_files(spark, pattern)
    (tmp_path / "_x.tsv").rename(tmp_path / "%5Fx.tsv")
    dump_df = read_dump_files(spark, str(tmp_path))
    assert collect_sorted_rows(dump_df, "file_name", "hash", "fee") == [
        ("_x.tsv", "bare\rreturn", "1\r")
    ]
    assert any(uri.endswith(".tsv") for uri in dump_df.inputFiles())


def test_coin_list_round_trips_through_csv(spark, warehouse, tmp_path):
    websites = [
        None,
        "",
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "a\r\nb\r",
        "null",
        '""',
    ]
    coins_df = create_df(
        spark,
        [(f"#{n} ", f" Żółw,{n}", site) for n, site in enumerate(websites)],
        COINS,
    )
    write_coin_list(coins_df, str(tmp_path / "coins"))
    assert collect_sorted_rows(
        read_coin_list(spark, str(tmp_path / "coins"))
    ) == collect_sorted_rows(coins_df)
    for _ in range(2):
        assert rebuild_coin_dimension(
            str(tmp_path / "coins"), warehouse.table("dim")
        ).count() == len(websites)


def test_coin_list_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "coins.csv").write_text(
        "full_name,symbol,project_website\nBitcoin,BTC,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_coin_list(spark, str(tmp_path / "coins.csv")).collect()


def test_landing_zone_reads_json_lines(spark, tmp_path):
    page = blocks_page(1, block_record(1))
    (tmp_path / "page.json").write_text(json.dumps(page, default=str))
    responses_df = LandingZone(str(tmp_path), "json").read(spark, CHAIN_RESPONSES)
    assert [row.asDict() for row in responses_df.collect()] == [page]


def test_staging_view_includes_rows_added_after_creation(spark, tmp_path):
    write_parquet(
        tmp_path / "raw_blocks.parquet/1.parquet", [raw_block(1, 1)], RAW_BLOCKS
    )
    assert stg_blocks(spark, str(tmp_path)).count() == 1
    write_parquet(
        tmp_path / "raw_blocks.parquet/2.parquet", [raw_block(2, 2)], RAW_BLOCKS
    )
    assert spark.table("stg_blocks").count() == 2


def test_registers_stored_tables_as_sources_and_rejects_missing_columns(
    spark, datasets
):
    table_names = ("stored_blocks", "stored_transactions", "stored_quotes", "coins")
    blocks_df, transactions_df, quotes_df, coins_df = read_tables(
        spark, datasets("awkward"), *table_names
    )
    staging.register_stored_sources(
        blocks_df,
        transactions_df,
        quotes_df,
        coins_df.where("coin_symbol IN ('BTC', 'ZZ')"),
    )
    staging.register_staging_views(spark)
    staged_df = spark.table("stg_blocks")
    assert collect_sorted_rows(
        staged_df, "block_hash", "block_timestamp_utc"
    ) == collect_sorted_rows(blocks_df, "hash", "time_utc")
    coin_ids = collect_sorted_rows(spark.table("stg_prices_volumes"), "coin_id")
    assert len(coin_ids) == quotes_df.count() and set(coin_ids) == {
        (None,),
        ("bitcoin",),
        ("żółw",),
    }
    with pytest.raises(
        ValueError, match="the block table lacks the expected columns: difficulty"
    ):
        staging.register_stored_sources(
            blocks_df.drop("difficulty"), transactions_df, quotes_df, coins_df
        )


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_space(spark) as materialize:
        assert str(checkpoint_dir) in materialize(spark.range(3)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
