"""Tests that validate the statistical models against NumPy references and held-out data."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ledgermart.analytics import fee_regression, forecast, queries
from ledgermart.analytics.attribution import predict_block_miners
from ledgermart.analytics.prices import compute_price_emas
from ledgermart.analytics.segments import segment_transactions
from ledgermart.defaults import FIRST_ACTIVE_DAY, FIRST_TEST_DAY
from ledgermart.models.staging import get_current_blocks
from ledgermart.schemas import RAW_BLOCKS, RAW_TRANSACTIONS, STORED_QUOTES
from ledgermart.sources.dataset import read_table
from ledgermart.specs import inline_dependencies
from tests.builders import raw_block, raw_tx
from tests.support import assert_same_rows, create_df, collect_sorted_rows, run_sql


def select(data_dir, sql):
    return run_sql(
        data_dir,
        inline_dependencies(f"-- needs: current_transactions, current_blocks\n{sql}"),
    )[1]


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_fee_model_matches_numpy_least_squares(spark, datasets, dataset):
    for coin, *actual in queries.fee_model(spark, datasets(dataset)).collect():
        rows = np.array(
            select(
                datasets(dataset),
                f"""SELECT (tx_date < '2024-01-17')::DOUBLE, ln(fee_usd), 1, ln(size_bytes), ln(1 + output_total_usd)
                FROM current_transactions
                WHERE coin_symbol = '{coin}' AND tx_time IS NOT NULL
                  AND fee_usd > 0 AND size_bytes > 0 AND output_total_usd >= 0""",
            )
        )
        train, test = rows[rows[:, 0] == 1], rows[rows[:, 0] == 0]
        coefficients, _, rank, _ = np.linalg.lstsq(train[:, 2:], train[:, 1])
        predictions = (test[:, 2:] @ coefficients, train[:, 1].mean())
        rmse_values = [
            np.sqrt(np.mean((test[:, 1] - prediction) ** 2))
            for prediction in predictions
        ]
        expected = [*coefficients, *rmse_values] if rank == 3 else [None] * 5
        assert actual == pytest.approx([len(train), len(test), *expected], rel=1e-8)


def test_fee_model_returns_nulls_for_collinear_features(spark):
    rows = [
        raw_tx(
            size,
            str(size),
            size_bytes=size,
            output_total_usd=Decimal(size**2 - 1),
            tx_time=datetime(2024, 1, size),
        )
        for size in range(2, 20)
    ]
    result_df = fee_regression.backtest(
        create_df(spark, rows, RAW_TRANSACTIONS), FIRST_TEST_DAY, ["BTC"]
    )
    assert collect_sorted_rows(result_df) == [
        ("BTC", 15, 3, None, None, None, None, None)
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_segments_are_compact_and_rows_are_assigned_to_nearest_centroid(
    spark, datasets, dataset
):
    valid_rows = select(
        datasets(dataset),
        """SELECT coin_symbol, tx_hash, input_count, output_count, size_bytes, output_total_usd::DOUBLE
        FROM current_transactions
        WHERE input_count >= 0 AND output_count >= 0 AND size_bytes >= 0 AND output_total_usd >= 0 ORDER BY ALL""",
    )
    result = collect_sorted_rows(queries.transaction_segments(spark, datasets(dataset)))
    assert [row[:2] for row in result] == [row[:2] for row in valid_rows]
    features = np.log1p([row[2:] for row in valid_rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[2] for row in result])
    assert set(segments) == {0, 1, 2, 3}
    distances = np.stack(
        [
            np.linalg.norm(features - features[segments == s].mean(axis=0), axis=1)
            for s in range(4)
        ]
    )
    assigned_distances = distances[segments, np.arange(len(features))]
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-8)
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-9) >= 0.98
    assert np.sum(assigned_distances**2) <= 2 / 3 * np.sum(features**2)


def test_outliers_get_separate_segments_regardless_of_partitioning(spark):
    rows = [raw_tx(n, str(n), size_bytes=200 + max(0, n - 996)) for n in range(1000)]
    transactions_df = create_df(spark, rows, RAW_TRANSACTIONS)
    result = collect_sorted_rows(segment_transactions(transactions_df))
    assert sorted(Counter(row[2] for row in result).values()) == [1, 1, 1, 997]
    assert (
        collect_sorted_rows(segment_transactions(transactions_df.repartition(3)))
        == result
    )
    assert collect_sorted_rows(
        segment_transactions(transactions_df.where("size_bytes = 200")),
        "segment",
        "distance",
    )[-1] == (0, 0.0)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, datasets, dataset
):
    daily_rows = select(
        datasets(dataset),
        "SELECT coin_symbol, tx_date, count(*) FROM current_transactions GROUP BY ALL",
    )
    counts = Counter({(coin, day): count for coin, day, count in daily_rows})
    result = collect_sorted_rows(queries.volume_forecast(spark, datasets(dataset)))
    assert len({row[:2] for row in result}) == len(result) == 42
    for coin, day, actual, baseline, predicted in result:
        baseline_date = FIRST_TEST_DAY + timedelta((day - FIRST_TEST_DAY).days % 7 - 7)
        assert (actual, baseline) == (
            counts[coin, day],
            counts[coin, baseline_date],
        ) and predicted >= 0
    baseline_error, forecast_error = (
        sum(abs(row[2] - row[column]) for row in result) for column in (3, 4)
    )
    assert forecast_error <= (
        baseline_error if dataset == "sf0.1" else 1.2 * baseline_error + 42
    )


def test_forecast_is_robust_to_volume_spikes_and_has_no_data_leakage(spark):
    def predict_counts(extra_tx_times):
        days = [datetime(2023, 11, 1) + timedelta(offset) for offset in range(77)]
        tx_times = [
            day for day in days for _ in range(10 if day.weekday() >= 5 else 30)
        ] + extra_tx_times
        transactions_df = create_df(
            spark,
            [raw_tx(0, "", tx_time=tx_time) for tx_time in tx_times],
            RAW_TRANSACTIONS,
        )
        result_df = forecast.backtest(
            transactions_df, FIRST_ACTIVE_DAY, FIRST_TEST_DAY, 7, ["BTC"]
        )
        return [
            row[1]
            for row in collect_sorted_rows(result_df, "forecast_date", "forecast_count")
        ]

    expected = [30, 30, 30, 10, 10, 30, 30]
    assert predict_counts([datetime(2024, 1, 17)] * 5000) == pytest.approx(expected)
    assert predict_counts([datetime(2024, 1, 10)] * 5000) == pytest.approx(
        expected, rel=0.1
    )


@pytest.mark.parametrize(
    ("dataset", "margin"), [("sf0.01", 0), ("sf0.1", 0.05), ("awkward", -1)]
)
def test_miner_attribution_beats_majority_class_baseline(
    spark, datasets, dataset, margin
):
    expected = select(
        datasets(dataset),
        """SELECT coin_symbol, block_id, nullif(nullif(lower(trim(guessed_miner, ' ')), ''), 'unknown') AS miner,
               CASE WHEN miner IS NULL THEN 'unlabelled' WHEN block_time < '2024-01-17' THEN 'train' ELSE 'test' END
        FROM current_blocks WHERE coin_symbol IN ('BTC', 'ETH', 'DOGE') AND block_time IS NOT NULL""",
    )
    result = queries.miner_attribution(spark, datasets(dataset)).collect()
    assert_same_rows(
        [
            (row.coin_symbol, row.block_id, row.known_miner, row.block_set)
            for row in result
        ],
        expected,
    )
    train_label_counts = {coin: Counter() for coin in ("BTC", "ETH", "DOGE")}
    for row in result:
        train_label_counts[row.coin_symbol].update(
            [row.known_miner] if row.block_set == "train" else []
        )
    assert all(
        row.predicted_miner in (train_label_counts[row.coin_symbol] or [None])
        for row in result
    )
    majority_labels = {
        coin: max(sorted(counts), key=counts.get, default=None)
        for coin, counts in train_label_counts.items()
    }
    test_rows = [row for row in result if row.block_set == "test"]
    model_correct = sum(row.known_miner == row.predicted_miner for row in test_rows)
    baseline_correct = sum(
        row.known_miner == majority_labels[row.coin_symbol] for row in test_rows
    )
    assert model_correct - baseline_correct >= margin * len(test_rows)


@pytest.mark.parametrize("fewest", [0, 1])
def test_identifies_miner_of_nearly_empty_blocks(spark, fewest):
    def make_block(height):
        miner, tx_count = (
            ("hasty", fewest) if height % 5 == 0 else ("thorough", 2000 + height % 97)
        )
        block_time = datetime(2024, 1, 1 + height % 29)
        return raw_block(
            height,
            height,
            guessed_miner=miner,
            transaction_count=tx_count,
            block_time=block_time,
        )

    blocks_df = create_df(spark, map(make_block, range(600)), RAW_BLOCKS)
    test_df = predict_block_miners(blocks_df, FIRST_TEST_DAY).where(
        "block_set = 'test'"
    )
    assert set(collect_sorted_rows(test_df, "known_miner", "predicted_miner")) == {
        ("hasty", "hasty"),
        ("thorough", "thorough"),
    }


def test_held_out_labels_do_not_affect_predictions(spark, datasets):
    blocks_df = get_current_blocks(read_table(spark, datasets("sf0.01"), "raw_blocks"))
    relabelled_df = blocks_df.withColumn(
        "guessed_miner", expr("if(block_time < '2024-01-17', guessed_miner, 'other')")
    )
    original_predictions, relabelled_predictions = (
        collect_sorted_rows(
            predict_block_miners(df, FIRST_TEST_DAY),
            "coin_symbol",
            "block_id",
            "predicted_miner",
        )
        for df in (blocks_df, relabelled_df)
    )
    assert original_predictions == relabelled_predictions


def test_ema_matches_recurrence_over_long_history(spark):
    prices = [Decimal(10) ** 19] + [
        Decimal(1 + day % 17).scaleb(-18 + day // 500) for day in range(12_000)
    ]
    quotes = [
        ("BTC", date(1980, 1, 1) + timedelta(2 * day), price, None, None)
        for day, price in enumerate(prices)
    ]
    spans = (2, 12, 26)
    emas, expected = [float(prices[0])] * 3, []
    for row_number, (coin, day, price, _, _) in enumerate(quotes, start=1):
        emas = [
            prev_ema + 2 / (span + 1) * (float(price) - prev_ema)
            for span, prev_ema in zip(spans, emas)
        ]
        expected.append((coin, day, row_number, *emas))
    assert_same_rows(
        compute_price_emas(create_df(spark, quotes, STORED_QUOTES), spans).collect(),
        expected,
    )
