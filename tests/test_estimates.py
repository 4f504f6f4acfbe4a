"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from ledgermart.analytics import queries
from ledgermart.analytics.addresses import find_top_addresses
from ledgermart.analytics.fees import compute_monthly_fee_quantiles
from ledgermart.analytics.sampling import stratified_sample
from ledgermart.quality.monitoring import profile_columns
from ledgermart.quality.queries import profile_transactions
from ledgermart.schemas import RAW_TRANSACTIONS
from ledgermart.sources.dataset import read_table
from tests.builders import payment_legs, raw_tx
from tests.support import create_df, collect_sorted_rows, read_table_rows, write_dataset


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(datasets, request):
    return datasets(request.param)


def test_fee_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    fees = defaultdict(list)
    for tx in read_table_rows(data_dir, "raw_transactions"):
        if None not in (tx["coin_symbol"], tx["tx_time"], tx["fee_usd"]):
            fees[tx["coin_symbol"], tx["tx_time"].date().replace(day=1)].append(
                tx["fee_usd"]
            )
    result = collect_sorted_rows(queries.approx_fee_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*group, len(values)) for group, values in fees.items()
    )
    for coin, month, count, *estimates in result:
        sorted_fees = sorted(fees[coin, month])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert estimate in sorted_fees[max(0, min_rank - 1) : max_rank]


def test_fee_quantiles_preserve_precision_of_large_decimals(spark):
    fees = [
        Decimal("0.10"),
        Decimal("123456789012345678.91"),
        Decimal("999999999999999999.99"),
    ]
    transactions_df = create_df(
        spark, [raw_tx(0, "", fee_usd=fee) for fee in fees], RAW_TRANSACTIONS
    )
    assert collect_sorted_rows(
        compute_monthly_fee_quantiles(transactions_df), "p50_fee_usd", "p99_fee_usd"
    ) == [(fees[1], fees[2])]


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, data_dir):
    transactions = read_table_rows(data_dir, "raw_transactions")
    result = collect_sorted_rows(profile_transactions(spark, data_dir))
    assert [row[0] for row in result] == sorted(transactions[0])
    for column, row_count, null_count, estimate in result:
        values = [tx[column] for tx in transactions if tx[column] is not None]
        assert (row_count, null_count) == (
            len(transactions),
            len(transactions) - len(values),
        )
        assert 0 < estimate <= len(values) and estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )
    assert (
        collect_sorted_rows(
            profile_columns(
                read_table(spark, data_dir, "raw_transactions").repartition(5)
            )
        )
        == result
    )


def test_active_addresses_are_counted_once_per_period(spark, data_dir):
    addresses = defaultdict(set)
    days = defaultdict(set)
    for leg in read_table_rows(data_dir, "raw_legs"):
        if None not in (leg["address"], leg["tx_time"]):
            day = leg["tx_time"].date()
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("month", day.replace(day=1)),
            ):
                addresses[leg["coin_symbol"], *period].add(leg["address"])
                days[leg["coin_symbol"], *period].add(day)
    result = collect_sorted_rows(queries.approx_active_addresses(spark, data_dir))
    assert [row[:4] for row in result] == sorted(
        (*period, len(active_days)) for period, active_days in days.items()
    )
    for row in result:
        assert row[4] >= 1 and row[4] == pytest.approx(
            len(addresses[row[:3]]), rel=0.05, abs=2
        )


def test_top_addresses_are_within_error_bound(spark, data_dir):
    assert_top_addresses_found(
        queries.approx_busiest_addresses(spark, data_dir), data_dir
    )


def test_finds_top_addresses_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rare_addresses = [f"rare{number}" for number in range(40_000)]
    frequent_addresses = [
        f"busy{number}" for number in range(30) for _ in range(10 + 20 * number)
    ]
    legs = payment_legs(
        "many-busy", frequent_addresses[::2], rare_addresses + frequent_addresses[1::2]
    ) + payment_legs("one-busy", ["hub"] * 900, rare_addresses, "ETH")
    data_dir = write_dataset(tmp_path, raw_legs=legs)
    for num_partitions in (1, 5):
        assert_top_addresses_found(
            find_top_addresses(
                read_table(spark, data_dir, "raw_legs").repartition(num_partitions)
            ),
            data_dir,
        )


def assert_top_addresses_found(top_addresses_df, data_dir):
    counts_by_coin = defaultdict(Counter)
    for leg in read_table_rows(data_dir, "raw_legs"):
        if leg["address"] is not None:
            counts_by_coin[leg["coin_symbol"]][leg["address"]] += 1
    result = sorted(
        top_addresses_df.collect(), key=lambda row: (-row.approx_legs, row.address)
    )
    for coin, leg_counts in counts_by_coin.items():
        top_rows = [row for row in result if row.coin_symbol == coin]
        error_bound = leg_counts.total() // 1000
        assert [row.busy_rank for row in top_rows] == list(
            range(1, min(20, len(leg_counts)) + 1)
        )
        assert all(
            row.coin_legs == leg_counts.total()
            and abs(row.approx_legs - leg_counts[row.address]) <= error_bound
            for row in top_rows
        )
        omitted_addresses = leg_counts.keys() - {row.address for row in top_rows}
        assert (
            max(map(leg_counts.get, omitted_addresses), default=0)
            <= min(leg_counts[row.address] for row in top_rows) + 2 * error_bound
        )


def test_samples_ten_percent_of_each_stratum_without_bias(spark, data_dir):
    strata = defaultdict(dict)
    samples = defaultdict(list)
    for tx in read_table_rows(data_dir, "raw_transactions"):
        strata[tx["coin_symbol"], tx["tx_time"] and tx["tx_time"].date()][
            tx["ingest_seq"]
        ] = tx["output_total_usd"]
    for row in (
        queries.sample_for_import(spark, data_dir).orderBy("ingest_seq").collect()
    ):
        samples[row.coin_symbol, row.tx_date].append(row)
    value_percentiles, ingest_percentiles = [], []
    for stratum, values in strata.items():
        stratum_size, sample_size = len(values), -(-len(values) // 10)
        assert [row.draw_no for row in samples[stratum]] == list(
            range(1, sample_size + 1)
        )
        assert {(row.stratum_rows, row.weight) for row in samples[stratum]} == {
            (stratum_size, stratum_size / sample_size)
        }
        assert all(
            row.output_total_usd == values[row.ingest_seq] for row in samples[stratum]
        )
        sampled_seqs = {row.ingest_seq for row in samples[stratum]}
        seqs_by_value = sorted(
            values, key=lambda seq: (values[seq] is not None, values[seq], seq)
        )
        value_percentiles += [
            (rank + 0.5) / stratum_size
            for rank, seq in enumerate(seqs_by_value)
            if seq in sampled_seqs
        ]
        ingest_percentiles += [
            (rank + 0.5) / stratum_size
            for rank, seq in enumerate(sorted(values))
            if seq in sampled_seqs
        ]
    for percentiles in (value_percentiles, ingest_percentiles):
        assert sum(percentiles) / len(percentiles) == pytest.approx(
            0.5, abs=1.5 / math.sqrt(len(percentiles))
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, datasets):
    source_df = read_table(spark, datasets("sf0.001"), "raw_transactions")
    sample = collect_sorted_rows(stratified_sample(source_df, seed=3))
    assert (
        collect_sorted_rows(stratified_sample(source_df.repartition(7), seed=3))
        == sample
    )
    assert collect_sorted_rows(stratified_sample(source_df, seed=4)) != sample
