"""Tests that skew-resistant operators match standard window functions and that physical plans are scalable."""

import re
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    lag,
    lead,
    rank,
    row_number,
    sort_array,
    struct,
)

from ledgermart.analytics.queries import top_transactions, tx_volume_over_time
from ledgermart.defaults import RUN_DATE
from ledgermart.ingest import queries as ingest
from ledgermart.models.star import StarSchema
from ledgermart.operators import ranking
from ledgermart.operators.joins import lookup
from ledgermart.operators.merge import delete_insert_by_key, filter_new_by_sequence
from ledgermart.operators.versions import build_version_history
from ledgermart.session import scoped_settings
from ledgermart.sources.dataset import read_table
from ledgermart.sources.responses import is_requested_on
from ledgermart.sources.scratch import materialize
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one-third null keys, many tied amounts and a sequence spanning many buckets."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS key",
        "(id - 9000) * 997 AS seq",
        "if(id % 5 = 0, 0, pmod(hash(id), 4000)) / 8 AS amount",
    )


def test_bucketed_rank_matches_window_rank(skewed):
    ranked_df = ranking.with_rank(
        skewed, ["key"], [desc("amount")], -ranking.log_scale_bucket("amount"), "rank"
    )
    expected_df = skewed.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy(desc("amount")))
    )
    assert collect_sorted_rows(ranked_df, "seq", "rank") == collect_sorted_rows(
        expected_df, "seq", "rank"
    )


def test_bucketed_quantiles_match_nearest_rank_values(skewed):
    quantiles = {"low": Fraction(1, 10), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = skewed.groupBy("key").agg(sort_array(collect_list("amount"))).collect()
    expected = {
        (key, *(values[-(-len(values) * q // 1) - 1] for q in quantiles.values()))
        for key, values in groups
    }
    assert (
        set(
            collect_sorted_rows(
                ranking.exact_quantiles(skewed, ["key"], "amount", quantiles)
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "values", ["id", "id * 100000000000000", "if(id < 5, id - 9000000000000000000, id)"]
)
def test_quantile_buckets_are_balanced_regardless_of_distribution(spark, values):
    df = spark.range(32_000).selectExpr(f"{values} AS seq")
    buckets = [
        row[1]
        for row in collect_sorted_rows(
            df.withColumn("band", ranking.quantile_bucket(df, "seq"))
        )
    ]
    assert buckets == sorted(buckets) and max(Counter(buckets).values()) < 2000


def test_next_row_matches_window_lead_across_buckets(skewed):
    expected_df = skewed.select(
        "seq", lead("seq").over(Window.partitionBy("key").orderBy("seq"))
    )
    assert collect_sorted_rows(
        ranking.with_next_row(skewed, ["key"], "seq", "next"), "seq", "next.seq"
    ) == collect_sorted_rows(expected_df)


def test_version_history_merges_across_buckets(skewed):
    updates_df = skewed.selectExpr(
        "key", "seq", "if(amount > 498, 1, NULL) AS state", "seq AS time"
    )
    window = Window.partitionBy("key").orderBy("seq")
    flagged_df = updates_df.withColumn(
        "same", struct("state").eqNullSafe(lag(struct("state")).over(window))
    )
    expected_df = flagged_df.where("NOT same").select(
        "key", row_number().over(window), "state", "time", lead("time").over(window)
    )
    assert collect_sorted_rows(
        build_version_history(updates_df, ["key"], "seq", ["state"], "time")
    ) == collect_sorted_rows(expected_df)


def test_generated_ids_strictly_increase_across_partitions(skewed):
    ids = [
        row[1]
        for row in collect_sorted_rows(
            ranking.with_increasing_ids(skewed, ["seq"], "id", after=40), "seq", "id"
        )
    ]
    assert ids == sorted(set(ids)) and ids[0] == 41


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_against_aggregated_table(spark, skewed, how):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    with scoped_settings(spark, skew_join_settings):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
        assert len(joined_df.collect()) == (0 if how == "left_anti" else 30_000)
    assert "skew=true" in get_physical_plan(joined_df)


def test_daily_volume_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, datasets
):
    plan = get_physical_plan(tx_volume_over_time(spark, datasets("sf0.001")))
    assert (
        "struct<coin_symbol:string,tx_time:timestamp_ntz,output_total_usd:decimal(20,2)>"
        in plan
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "query",
    [ingest.normalize_blocks, ingest.normalize_transactions, ingest.normalize_market],
)
def test_response_bodies_are_parsed_once_in_scan_stage_and_never_shuffled(
    spark, datasets, query
):
    plan = get_physical_plan(query(spark, datasets("sf0.001")))
    parse_subplan = plan[plan.index("parseJson") :]
    assert (
        plan.count("parseJson") == 1
        and "Exchange" not in parse_subplan[: parse_subplan.index("FileScan")]
    )
    assert not re.search("Exchange.*body", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, datasets):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(top_transactions(spark, datasets("sf0.001"))),
    )


def test_request_date_filter_is_pushed_down_to_scan(spark, datasets):
    responses_df = read_table(spark, datasets("sf0.001"), "chain_responses")
    plan = get_physical_plan(
        responses_df.where(is_requested_on(date(2024, 1, 30), ["bitcoin"]))
    )
    assert "EqualTo(request_date,2024-01-30)" in plan


def test_transaction_fact_is_built_from_keyed_tables_without_shuffle(
    datasets, warehouse
):
    star = StarSchema.of_warehouse(warehouse.initialize(datasets("sf0.001")), RUN_DATE)
    assert "hashpartitioning" not in get_physical_plan(star.fct_transactions_star)


def test_incremental_filter_scans_only_sequence_range_of_new_rows(spark, warehouse):
    processed_table = warehouse.table("seen")
    processed_table.append(spark.range(100).where("id != 97"))
    new_df = filter_new_by_sequence(
        processed_table, materialize(spark.range(102)), "id"
    )
    assert collect_sorted_rows(new_df) == [(97,), (100,), (101,)]
    assert get_physical_plan(new_df).count("GreaterThanOrEqual(id,97)") == 2


def test_delete_insert_rewrites_only_affected_date_partition(spark, warehouse):
    table = warehouse.table("events", day_column="day")
    events_df = spark.range(1000, numPartitions=4).selectExpr(
        "id", "date_add(DATE '2024-01-01', int(id % 30)) AS day"
    )
    table.replace(events_df)
    partitions_before = set(table.snapshot().folders)
    delete_insert_by_key(table, events_df.where("day = '2024-01-09'"), ["id"])
    assert (
        len(partitions_before) == 30
        and len(partitions_before - set(table.snapshot().folders)) == 1
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(events_df)
