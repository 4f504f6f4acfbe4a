"""The log of each response's load result, and the quarantine for rejected responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    max_by,
    when,
)

from ledgermart.operators.joins import lookup
from ledgermart.operators.merge import (
    insert_if_absent,
    merge,
    delete_insert_by_key,
    filter_new_by_sequence,
)
from ledgermart.operators.rows import create_empty_df, union_all
from ledgermart.schemas import CHAIN_RESPONSES, FEEDS, MARKET_FEED, Columns
from ledgermart.sources.responses import (
    LOGGED_FIELDS,
    is_failed_request,
    parse_request_date,
)
from ledgermart.sources.scratch import scratch_space
from ledgermart.sources.table import Table
from ledgermart.sources.warehouse import Warehouse

_LOG_COLUMNS = {name: CHAIN_RESPONSES[name] for name in LOGGED_FIELDS} | {
    "failure": "string",
    "row_count": "bigint",
    "verdict": "string",
    "reason": "string",
    "replayed": "boolean",
}
_REQUEST_KEY = ["feed", "coin", "request_day"]


class LoadLog:
    """The log of processed responses and the quarantine table for one feed.

    A response is logged only after its rows are written to the target table. Any response missing from the log
    is therefore still pending, so a restart needs no other state.
    """

    def __init__(self, warehouse: Warehouse, feed: str) -> None:
        self.feed = feed
        self.entries = warehouse.table(f"load_log/{feed}")
        self.quarantine = warehouse.table(f"quarantine/{feed}")

    def read(self) -> DataFrame:
        """Return the load result of every processed response."""
        return _read_or_empty(self.entries, _LOG_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the raw quarantined responses, each with its rejection ``reason``."""
        return _read_or_empty(self.quarantine, CHAIN_RESPONSES | {"reason": "string"})

    def pending(self, responses: DataFrame) -> DataFrame:
        """Return this feed's unprocessed responses."""
        return filter_new_by_sequence(
            self.entries, responses.where(col("feed") == self.feed), "response_seq"
        )

    def set_aside(self, responses: DataFrame, rejected: DataFrame) -> None:
        """Quarantine each rejected response once, with its body and rejection reason."""
        insert_if_absent(
            self.quarantine,
            _with_bodies(rejected, responses).distinct(),
            ["response_seq"],
        )

    def finish(self, load_results: DataFrame) -> None:
        """Append log entries for responses whose rows have been written."""
        self.entries.append(
            load_results.withColumn("replayed", lit(False)).select(*_LOG_COLUMNS)
        )

    def revise(
        self, load_results: DataFrame, responses: DataFrame, rejected: DataFrame
    ) -> None:
        """Update the log for replayed responses whose rows have been written, leaving only rejected ones in quarantine.

        The quarantine is updated last, so an interrupted replay picks up the same responses on retry.
        """
        updated_entries = load_results.withColumn(
            "replayed", col("verdict") == "loaded"
        ).select(*_LOG_COLUMNS)
        previous_rejections = responses.select("response_seq", "reason")
        updated_rejections = _with_bodies(
            rejected.subtract(previous_rejections), responses
        )
        with scratch_space(self.entries.spark) as checkpoint:
            changed = checkpoint(
                updated_entries.join(
                    rejected.intersect(previous_rejections), "response_seq", "left_anti"
                )
            )
            delete_insert_by_key(self.entries, changed, ["response_seq"])
            merge(
                self.quarantine,
                changed.select("response_seq"),
                lambda existing: updated_rejections,
            )


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the load results of processed responses across all feeds."""
    return union_all(LoadLog(warehouse, feed).read() for feed in FEEDS)


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined responses across all feeds.

    ``feed`` is a literal in each union branch, so filtering on it prunes the other feeds' tables from the plan.
    """
    return union_all(
        LoadLog(warehouse, feed).quarantined().withColumn("feed", lit(feed))
        for feed in FEEDS
    )


def summarize_loads(load_results: DataFrame) -> DataFrame:
    """Count responses and loaded rows per feed, coin and request day. Reloaded records are counted again."""
    return (
        _with_request_key(load_results)
        .groupBy(*_REQUEST_KEY)
        .agg(
            count("*").alias("responses"),
            count_if(is_failed_request()).alias("failed_calls"),
            count_if(col("verdict") == "rejected").alias("rejected"),
            F.sum(
                when(col("verdict") == "loaded", col("row_count")).otherwise(0)
            ).alias("rows_loaded"),
        )
    )


def find_requests_to_retry(load_results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the pages for the fetcher to retry: those whose latest response failed, was unparseable or was rejected.

    ``requests`` is the fetcher's log of each chain request's ``page_no``; the market feed has one page per day. A later
    successful response for the same page resolves a failure. If there is a later success for the day, but its page or
    that of the failure is unknown, the ``state`` is ``unconfirmed``; otherwise it is ``open``. Each row has the page's
    latest ``problem`` and its ``response_seq``; failures with an unknown page get one row each.
    """
    pages = requests.groupBy("response_seq").agg(F.max("page_no").alias("page_no"))
    is_market = col("feed") == MARKET_FEED
    responses = (
        _with_request_key(load_results)
        .join(pages, "response_seq", "left")
        .withColumns(
            {
                "page": when(is_market, col("request_date")).otherwise(
                    col("page_no").cast("string")
                ),
                "page_no": when(~is_market, col("page_no")),
                "problem": coalesce("failure", "reason"),
            }
        )
    )
    successful = responses.where("problem IS NULL")
    last_success_by_page = (
        successful.dropna(subset="page")
        .groupBy(*_REQUEST_KEY, "page")
        .agg(F.max("response_seq").alias("page_good"))
    )
    last_success_by_day = successful.groupBy(*_REQUEST_KEY).agg(
        F.max("response_seq").alias("any_good"),
        expr("max(if(page IS NULL, response_seq, NULL)) AS unknown_good"),
    )
    unresolved = (
        lookup(
            responses.where("problem IS NOT NULL"),
            last_success_by_page,
            [*_REQUEST_KEY, "page"],
        )
        .where("page_good IS NULL OR page_good < response_seq")
        .groupBy(
            *_REQUEST_KEY,
            "page",
            "page_no",
            expr("if(page IS NULL, response_seq, NULL)"),
        )
        .agg(
            F.max("response_seq").alias("response_seq"),
            max_by("problem", "response_seq").alias("problem"),
        )
    )
    state_expr = "if(if(page IS NULL, any_good, unknown_good) > response_seq, 'unconfirmed', 'open') AS state"
    retries = lookup(unresolved, last_success_by_day, _REQUEST_KEY)
    return retries.selectExpr(
        *_REQUEST_KEY, "page_no", "response_seq", "problem", state_expr
    )


def _with_request_key(load_results: DataFrame) -> DataFrame:
    return load_results.withColumns(
        {"coin": lower("coin"), "request_day": parse_request_date()}
    )


def _with_bodies(rejected: DataFrame, responses: DataFrame) -> DataFrame:
    return responses.select(*CHAIN_RESPONSES).join(rejected, "response_seq")


def _read_or_empty(table: Table, schema: Columns) -> DataFrame:
    return table.read() if table.exists() else create_empty_df(table.spark, schema)
