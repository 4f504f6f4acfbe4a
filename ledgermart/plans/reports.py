"""Standard reports that run against warehouse tables instead of a dataset."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.analytics import fees, mining, prices, volume
from ledgermart.ingest.load_log import read_load_log, summarize_loads
from ledgermart.models.star import StarSchema
from ledgermart.quality.monitoring import find_height_gaps
from ledgermart.quality.reconcile import reconcile_blocks_with_transactions
from ledgermart.sources.warehouse import Warehouse

_STAR_REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "tx_volume_over_time": lambda star: volume.compute_daily_volume(
        star.transactions()
    ),
    "total_transaction_value": lambda star: volume.build_value_cube(
        star.transactions()
    ),
    "volume_time_comparison": lambda star: volume.compute_period_comparisons(
        star.transactions()
    ),
    "top_transactions": lambda star: volume.find_largest_transactions(
        star.transactions()
    ),
    "avg_fee_by_coin": lambda star: fees.compute_mean_fees(star.transactions()),
    "block_fee_rates": lambda star: fees.compute_block_fee_spread(star.transactions()),
    "fee_outliers": lambda star: fees.find_fee_outliers(star.transactions()),
    "blocks_mined_per_day": lambda star: mining.count_daily_blocks(
        star.blocks(), star.dim_date
    ),
    "block_intervals": lambda star: mining.compute_daily_block_intervals(star.blocks()),
    "miner_share": lambda star: mining.compute_monthly_miner_shares(star.blocks()),
    "price_trend": lambda star: prices.compute_daily_mean_prices(
        star.fct_daily_market_summary
    ),
    "block_height_gaps": lambda star: find_height_gaps(star.blocks(), star.coins()),
    "reconcile_blocks": lambda star: reconcile_blocks_with_transactions(
        star.blocks(), star.transactions()
    ),
}
REPORT_NAMES = (*_STAR_REPORTS, "load_row_counts")


def run_report(warehouse: Warehouse, report_name: str, run_date: date) -> DataFrame:
    """Run a report over all loaded data. Its columns match the predefined query of the same name."""
    if report_name == "load_row_counts":
        return summarize_loads(read_load_log(warehouse))
    return _STAR_REPORTS[report_name](StarSchema.of_warehouse(warehouse, run_date))
