"""Simulate the provider's page limit by selecting one page of records. The loader itself ingests every page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lower

from ledgermart.functions.json_values import string_value
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.sources.responses import (
    ARRIVAL_ORDER,
    parse_chain_records,
    deduplicate_records,
)
from ledgermart.sources.scratch import materialize

PAGE_LIMIT = 100


def limit_records_per_day(responses: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Return the first ``limit`` records per feed, coin and request date, with the group total in ``group_records``."""
    group_keys = ["feed", "coin", "request_date"]
    normalized_columns = {"coin": lower("coin"), "hash": string_value(col("hash"))}
    records = materialize(
        deduplicate_records(
            parse_chain_records(responses, ["hash"]).withColumns(normalized_columns)
        )
    )
    counts = records.groupBy(*group_keys).agg(count("*").alias("group_records"))
    top_n = top_n_per_group(records, group_keys, ARRIVAL_ORDER, limit, "arrival_rank")
    return top_n.join(counts, group_keys).select(
        *ARRIVAL_ORDER, *group_keys, "arrival_rank", "hash", "group_records"
    )
