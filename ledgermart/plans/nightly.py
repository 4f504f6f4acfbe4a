"""Nightly job: load the landed responses and incrementally update the star schema."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
)

from ledgermart.models.star import STAR_MODELS
from ledgermart.models.star_tables import BUILD, built_models, model_table, update_star
from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import union_with_label
from ledgermart.plans.feeds import Feeds
from ledgermart.schemas import Columns
from ledgermart.sources.table import Table, day_of_folder
from ledgermart.sources.warehouse import Warehouse

# The grouping columns and the measure to sum for each model's summary.
_SUMMARY_COLUMNS = {
    "dim_block": ["coin_symbol", "block_date_key AS date_key"],
    "fct_transactions_star": [
        "crypto_key",
        "transaction_date_key AS date_key",
        "output_total_usd AS cents",
    ],
    "fct_daily_market_summary": [
        "crypto_key",
        "price_date_key AS date_key",
        "price_usd AS price",
    ],
    "fct_daily_block_summary": [
        "crypto_key",
        "summary_date_key AS date_key",
        "total_fees_collected_on_day_usd AS cents",
    ],
}
# A floating-point average may differ in its last digit between two builds of the same rows.
_COLUMN_EXCLUDED_FROM_DIFF = "average_difficulty_on_day"


def run_nightly(feeds: Feeds, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Load both feeds and update the star schema, then summarize the written tables by model, coin and date.

    ``changed_rows`` counts the rows that were not in the previous build. The summary is evaluated lazily.
    """
    previous_build = warehouse.pointer(BUILD).get()
    feeds.load(warehouse)
    update_star(warehouse, run_date)
    current_build = warehouse.pointer(BUILD).get()

    def diff_model(name: str) -> DataFrame:
        previous_folders = previous_build[name]["folders"] if previous_build else ()
        diff_df = _compare_with_previous_build(
            model_table(warehouse, name), previous_folders, **current_build[name]
        )
        return diff_df.selectExpr("as_before", *_SUMMARY_COLUMNS.get(name, []))

    totals_df = (
        union_with_label("model_name", {name: diff_model(name) for name in STAR_MODELS})
        .groupBy("model_name", "coin_symbol", "crypto_key", "date_key")
        .agg(
            count("*").alias("row_count"),
            count_if(~col("as_before")).alias("changed_rows"),
            coalesce(F.sum("cents").cast("decimal(38,18)"), F.sum("price")).alias(
                "usd_total"
            ),
        )
    )
    dates_df, coins_df = built_models(
        warehouse, ["dim_date", "dim_cryptocurrency"]
    ).values()
    return lookup(
        lookup(totals_df, dates_df, ["date_key"]), coins_df, ["crypto_key"]
    ).selectExpr(
        "model_name",
        "coalesce(coin_symbol, symbol) AS symbol",
        "full_date",
        "row_count",
        "changed_rows",
        "usd_total",
    )


def _compare_with_previous_build(
    model: Table,
    previous_folders: Collection[str],
    columns: Columns,
    folders: Collection[str],
) -> DataFrame:
    """Return the rows in a model's ``folders``, flagged ``as_before`` if ``previous_folders`` contain an equal row.

    Equal rows share the same date, so only dates whose folder was replaced are compared. Their old and new rows are
    grouped in a single pass, and each group is then exploded back into its new rows.
    """
    added_folders = set(folders) - set(previous_folders)
    removed_folders = set(previous_folders) - set(folders)
    rewritten_dates = set(map(day_of_folder, added_folders)) & set(
        map(day_of_folder, removed_folders)
    )
    folders_to_diff = {
        folder
        for folder in added_folders | removed_folders
        if day_of_folder(folder) in rewritten_dates
    }
    is_added = col("_folder").isin(added_folders)
    passthrough_df = model.scan(columns, set(folders) - folders_to_diff).withColumn(
        "as_before", ~is_added
    )
    diff_df = (
        model.scan(columns, folders_to_diff)
        .groupBy(*(name for name in columns if name != _COLUMN_EXCLUDED_FROM_DIFF))
        .agg(
            bool_or(~is_added).alias("as_before"),
            count_if(is_added).cast("int").alias("copies"),
        )
        .withColumn("as_before", explode(array_repeat("as_before", col("copies"))))
        .drop("copies")
    )
    return passthrough_df.select(*diff_df.columns).unionByName(diff_df)
