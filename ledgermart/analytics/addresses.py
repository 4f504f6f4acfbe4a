"""Per-address activity metrics computed from transaction legs (inputs and outputs).

A single exchange address can account for a large share of all legs. To handle this skew, legs are always
partially aggregated within each task before being shuffled by address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    size,
    trunc,
    when,
    zeroifnull,
)

from ledgermart.functions.dates import day_of
from ledgermart.functions.sketches import build_hll_sketch, merge_group_key
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.sources.scratch import materialize

ADDRESS_KEY = ["coin_symbol", "address"]
TOP_ADDRESS_COUNT = 20

_MAX_ITEMS_TRACKED = 10_000


def compute_balances(legs: DataFrame) -> DataFrame:
    """Compute each address's totals and balance in base units, transaction count, and first and last activity.

    Duplicate legs are counted once. History may be incomplete, so a balance can be negative.
    """

    def sum_amount(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("amount"))))

    received = sum_amount(~col("is_input"))
    spent = sum_amount(col("is_input"))
    return (
        legs.where("address IS NOT NULL")
        .distinct()
        .groupBy(*ADDRESS_KEY)
        .agg(
            received.alias("received"),
            spent.alias("spent"),
            (received - spent).alias("balance"),
            count_distinct("tx_hash").alias("tx_count"),
            F.min("tx_time").alias("first_seen"),
            F.max("tx_time").alias("last_seen"),
        )
    )


def find_top_addresses(legs: DataFrame, top_n: int = TOP_ADDRESS_COUNT) -> DataFrame:
    """Return each coin's top addresses by leg count, accurate to within 0.03% of the coin's total.

    Most addresses are used once or twice, so an exact count would shuffle nearly all of them. A
    frequent-items sketch shuffles a fixed number of counters per task instead. It reports only addresses
    whose counts exceed its error bound, so coins with too few of those fall back to an exact count.
    """
    valid_legs = legs.where("address IS NOT NULL")
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}), {top_n})"
    )
    coin_estimates = materialize(
        valid_legs.withColumn("tasks", merge_group_key())
        .groupBy("coin_symbol", "tasks")
        .agg(
            count("*").alias("legs"),
            expr(f"approx_top_k_accumulate(address, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
        .groupBy("coin_symbol")
        .agg(F.sum("legs").alias("coin_legs"), frequent_items.alias("frequent"))
    )
    has_enough_items = size("frequent") == top_n
    approx_counts = coin_estimates.where(has_enough_items).select(
        "coin_symbol", "coin_legs", inline("frequent").alias("address", "approx_legs")
    )
    exact_counts = (
        valid_legs.join(coin_estimates.where(~has_enough_items), "coin_symbol")
        .groupBy(*ADDRESS_KEY, "coin_legs")
        .agg(count("*").alias("approx_legs"))
    )
    order_by = [desc("approx_legs"), "address"]
    top_addresses = top_n_per_group(
        approx_counts.unionByName(exact_counts),
        ["coin_symbol"],
        order_by,
        top_n,
        "busy_rank",
    )
    return top_addresses.select(
        "coin_symbol", "busy_rank", "address", "approx_legs", "coin_legs"
    )


def build_daily_address_sketches(legs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active addresses per coin and day, to be stored and merged later."""
    return (
        legs.where("address IS NOT NULL AND tx_time IS NOT NULL")
        .groupBy("coin_symbol", day_of("tx_time").alias("day"))
        .agg(build_hll_sketch("address").alias("sketch"))
    )


def estimate_active_addresses(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct addresses per coin without rescanning the legs."""
    periods = map_from_arrays(
        lit(["day", "week", "month"]),
        array("day", trunc("day", "week"), trunc("day", "month")),
    )
    return (
        daily_sketches.select(
            "coin_symbol", "sketch", explode(periods).alias("grain", "period_start")
        )
        .groupBy("coin_symbol", "grain", "period_start")
        .agg(
            count("*").cast("int").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_addresses"),
        )
    )
