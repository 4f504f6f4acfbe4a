"""Parsing of landed provider responses.

Each response is one row containing the request, the HTTP status and the body as a string. Rows with the same
``response_seq`` are duplicates. A malformed body never fails a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    when,
    zeroifnull,
)

from ledgermart.functions import json_values
from ledgermart.functions.dates import parse_date, parse_day_first_date
from ledgermart.schemas import MARKET_FEED

# The request date format that each provider expects.
CHAIN_DATE_FORMAT = "%Y-%m-%d"
MARKET_DATE_FORMAT = "%d-%m-%Y"

REQUEST_COLUMNS = ["response_seq", "feed", "coin", "request_date"]
LOGGED_FIELDS = [*REQUEST_COLUMNS, "status", "loaded_at"]
ARRIVAL_ORDER = ["response_seq", "record_pos"]
# Failure reason for an unparseable body that may have exceeded the parser's size limit.
TOO_LARGE = "too_large"


def as_market_feed(responses: DataFrame) -> DataFrame:
    """Add the ``feed`` column to market responses to match the chain response schema."""
    return responses.withColumn("feed", lit(MARKET_FEED))


def is_failed_request() -> Column:
    """Return whether the request received no response or an HTTP error status."""
    return col("status").isNull() | (col("status") >= 400)


def parse_request_date() -> Column:
    """Parse ``request_date`` using its feed's date format, returning null if it is invalid."""
    request_date = col("request_date")
    return when(
        col("feed") == MARKET_FEED, parse_day_first_date(request_date)
    ).otherwise(parse_date(request_date))


def is_requested_on(day: date, coin_names: Sequence[str]) -> Column:
    """Return whether a response is for the given day and one of the given coins.

    The date is compared as a string so that the predicate can be pushed down to the file scan.
    """
    is_market = col("feed") == MARKET_FEED
    request_date = col("request_date")
    matches_day = (is_market & (request_date == day.strftime(MARKET_DATE_FORMAT))) | (
        ~is_market & (request_date == day.strftime(CHAIN_DATE_FORMAT))
    )
    return matches_day & lower("coin").isin([name.lower() for name in coin_names])


def parse_response_bodies(responses: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse each body into a ``document`` from which ``keys`` can be extracted, or set a ``failure`` reason.

    The reason is ``http_error`` or ``bad_json``; ``may_be_too_large`` flags a ``bad_json`` body that may exceed the
    parser's size limit rather than be malformed. Bodies are parsed in the scan stage and never shuffled, so
    deduplication is deferred to later steps, where rows are narrow.
    """
    # Without this setting, a duplicate key in any object makes the whole document unparseable.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    document = when(~is_failed_request(), json_values.parse_document(col("body"), keys))
    is_large = octet_length("body") > json_values.MAX_SAFE_DOCUMENT_BYTES
    parsed_df = responses.select(
        *LOGGED_FIELDS, document.alias("document"), is_large.alias("is_large")
    )
    failure = when(is_failed_request(), "http_error").when(
        col("document").isNull(), "bad_json"
    )
    return parsed_df.withColumns(
        {
            "failure": failure,
            "may_be_too_large": col("is_large") & (failure == "bad_json"),
        }
    )


def parse_chain_records(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each response's ``data`` array into one row per JSON object, indexed by ``record_pos``.

    Each of the ``fields`` becomes a column of JSON literals. A response without a ``data`` array yields one row
    with its ``failure`` reason and no record. Duplicate responses are retained.
    """
    data = json_values.objects_at(col("document"), "data", fields)
    failure = when(col("may_be_too_large"), TOO_LARGE).otherwise(
        _chain_failure_reason()
    )
    literals = (
        json_values.literal_of(col("record"), field).alias(field) for field in fields
    )
    return (
        parse_response_bodies(responses, fields)
        .withColumn("data", data)
        .select(*REQUEST_COLUMNS, failure.alias("failure"), "data")
        .select(
            *REQUEST_COLUMNS,
            "failure",
            posexplode_outer("data").alias("record_pos", "record"),
        )
        .where("record IS NOT NULL OR failure IS NOT NULL")
        .select(*REQUEST_COLUMNS, "failure", "record_pos", *literals)
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicates and failure rows from records derived from ``parse_chain_records``."""
    return records.where("record_pos IS NOT NULL").drop("failure").distinct()


def summarize_chain_responses(responses: DataFrame) -> DataFrame:
    """Return the parse outcome, element count and record count of each chain response."""
    parsed_df = parse_response_bodies(responses).withColumn(
        "data", json_values.objects_at(col("document"), "data")
    )
    return parsed_df.select(
        *REQUEST_COLUMNS,
        coalesce(_chain_failure_reason(), lit("ok")).alias("outcome"),
        zeroifnull(array_size("data")).alias("element_count"),
        zeroifnull(array_size(array_compact("data"))).alias("record_count"),
    ).distinct()


def summarize_market_responses(responses: DataFrame) -> DataFrame:
    """Report whether each market response contains market data, along with the coin ID declared in its body."""
    document = col("document")
    data_outcome = when(
        json_values.has_object_at(document, "market_data"), "ok"
    ).otherwise("no_market_data")
    summary_df = parse_response_bodies(as_market_feed(responses), ["id"]).select(
        *REQUEST_COLUMNS,
        coalesce("failure", data_outcome).alias("outcome"),
        json_values.string_value(json_values.literal_at(document, "id")).alias(
            "body_coin"
        ),
    )
    return summary_df.distinct()


def _chain_failure_reason() -> Column:
    return coalesce("failure", when(isnull("data"), "no_data"))
