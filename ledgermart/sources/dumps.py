"""Readers for TSV transaction dumps, where each file is parsed using its own header.

Spark's CSV source applies one column order to all files and cannot distinguish an empty field from a missing
one. The files are therefore read as text, split across tasks like any large file, and every line is joined to
the field positions found in its file's header.

Lines end with LF. CRLF is also accepted if the header uses it; any other carriage return is treated as data.
Spark ignores files whose names start with ``_`` or ``.``, so these are rejected. Percent-encode the leading
character as ``%5F`` or ``%2E`` to load such a file; its rows then carry the original file name.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    concat,
    expr,
    first,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)

from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import create_empty_df
from ledgermart.schemas import DUMP_LINES
from ledgermart.sources import files
from ledgermart.sources.scratch import Materializer, materialize
from ledgermart.sources.table import Table

log = logging.getLogger(__name__)

DUMP_SUFFIX = ".tsv"
LINE_END = "\n"

# The standard fields of a transaction dump, in the provider's usual order.
DUMP_FIELDS = (
    "block_id",
    "hash",
    "time",
    "size",
    "weight",
    "version",
    "lock_time",
    "is_coinbase",
    "has_witness",
    "input_count",
    "output_count",
    "input_total",
    "input_total_usd",
    "output_total",
    "output_total_usd",
    "fee",
    "fee_usd",
    "fee_per_kb",
    "fee_per_kb_usd",
    "fee_per_kwu",
    "fee_per_kwu_usd",
    "cdd_total",
)
DUMP_ORDER = ["file_name", "line_no"]

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def read_dump_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all ``.tsv`` files that match a glob pattern. See ``parse_dump_lines`` for the output format."""
    require_no_hidden_dumps(spark, pattern)
    if not files.has_glob_match(spark, pattern):
        return parse_dump_lines(create_empty_df(spark, DUMP_LINES))
    # Keep file splits stable: by default they depend on the core count, which changes as executors are added or removed.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return parse_dump_text(with_file_splits(spark.read.text(pattern, lineSep=LINE_END)))


def require_no_hidden_dumps(spark: SparkSession, pattern: str) -> None:
    """Raise if the pattern matches a dump that Spark would silently skip, or a directory containing one."""
    for search_pattern in (pattern, f"{pattern}/*"):
        if hidden_path := files.find_first_match(
            spark, search_pattern, f"{{[_.]*,}}{DUMP_SUFFIX}"
        ):
            raise ValueError(
                f"Spark cannot read {hidden_path}; write its leading '_' as '%5F', or its '.' as '%2E'"
            )


def load_dump_files(pattern: str, target: Table) -> int:
    """Overwrite ``target`` with all matching dumps, keeping fields as strings, and return the row count."""
    target.replace(read_dump_files(target.spark, pattern))
    row_count = target.read().count()
    log.info("%d dump rows loaded from %s", row_count, pattern)
    return row_count


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into rows of ``file_name``, ``line_no`` and the standard fields as strings.

    A file's first line is its header, and empty lines are skipped. A field that is missing from the header
    or from a short line is null; an empty field is an empty string.
    """
    lines = lines.where(col("file_name").endswith(DUMP_SUFFIX))
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    is_header_candidate = col("line_no") <= first_lines.agg(F.max("line_no")).first()[0]
    positions = _field_positions(min_by("line_text", "line_no")).alias("positions")
    headers = (
        lines.where(is_header_candidate)
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_line"), positions)
    )
    return _extract_fields(
        lookup(lines, materialize(headers), ["file_name"]).where(
            "line_no > header_line"
        )
    )


def with_file_splits(text_df: DataFrame) -> DataFrame:
    """Select the ``.tsv`` lines of a batch or streaming text source, with their file path and split offset."""
    return text_df.where(col("_metadata.file_name").endswith(DUMP_SUFFIX)).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def parse_dump_text(
    text_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Parse unnumbered lines from ``with_file_splits`` into the same format as ``parse_dump_lines``.

    Each task assigns sequential IDs to its lines. A first pass aggregates each split to its line count and first
    line, giving each file's header and each split's starting line number. Only this small table is materialized.
    """
    split_key = ["file_path", "split_start"]
    lines = text_df.withColumn("scan_id", monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    split_metadata = (
        lines.groupBy(*split_key)
        .agg(
            F.min("scan_id").alias("first_id"),
            F.max("scan_id").alias("last_id"),
            min_by("line_text", "scan_id").alias("first_line"),
        )
        .withColumn("header", first("first_line").over(cumulative_window))
        .withColumn("has_returns", col("header").endswith("\r"))
        .select(
            *split_key,
            "first_id",
            "last_id",
            "has_returns",
            _extract_file_name(col("file_path")).alias("file_name"),
            (
                F.sum(expr("last_id - first_id + 1")).over(cumulative_window)
                - col("last_id")
            ).alias("id_to_line_no"),
            _field_positions(_strip_carriage_return(col("header"))).alias("positions"),
        )
    )
    line_no = when(
        expr("scan_id BETWEEN first_id AND last_id"), expr("scan_id + id_to_line_no")
    ).otherwise(
        raise_error(
            "the dump files, or the settings by which they are split, changed while they were read"
        )
    )
    numbered_lines = lookup(lines, materializer(split_metadata), split_key).withColumns(
        {"line_no": line_no, "line_text": _strip_carriage_return(col("line_text"))}
    )
    return _extract_fields(numbered_lines.where("line_no > 1"))


def first_dump_rows(dump_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by file name and line number, with a 1-based ``row_no``."""
    head_df = dump_df.orderBy(*DUMP_ORDER).limit(limit)
    sorted_rows = sort_array(collect_list(struct(*DUMP_ORDER, *DUMP_FIELDS)))
    indexed_df = head_df.agg(sorted_rows.alias("rows")).select(
        posexplode("rows").alias("index", "row")
    )
    return indexed_df.select((col("index") + 1).alias("row_no"), "row.*")


def _extract_file_name(uri: Column) -> Column:
    """Extract the URL-decoded file name from a URI. An escaped leading character is decoded twice."""
    encoded_name = replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    return url_decode(regexp_replace(encoded_name, "^%25(?=5F|2E|25)", "%"))


def _strip_carriage_return(line: Column) -> Column:
    return when(
        col("has_returns") & line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)


def _split_fields(line: Column) -> Column:
    """Split a line into fields. The slower regex parsing is only used for lines that contain a quote."""

    def unquote(text: Column) -> Column:
        unescaped = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(text.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            text
        )

    fields = regexp_extract_all(
        concat(lit("\t"), line), lit(rf"\t({_QUOTED_FIELD_PATTERN}(?=\t|\z)|[^\t]*+)")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, "\t")
    )


def _field_positions(header: Column) -> Column:
    """Return the last index of each standard field in the header, or null if the field is missing."""

    def find_last_index(names: Column, name: Column) -> Column:
        return array_max(
            transform(
                names, lambda header_name, index: when(header_name == name, index)
            )
        )

    def find_positions(names: Column) -> Column:
        return transform(
            lit(list(DUMP_FIELDS)), lambda name: find_last_index(names, name)
        )

    return transform(array(_split_fields(header)), find_positions)[0]


def _extract_fields(lines: DataFrame) -> DataFrame:
    return (
        lines.where(col("line_text") != "")
        .withColumn("fields", _split_fields(col("line_text")))
        .selectExpr(
            *DUMP_ORDER,
            *(
                f"get(fields, positions[{index}]) AS `{name}`"
                for index, name in enumerate(DUMP_FIELDS)
            ),
        )
    )
