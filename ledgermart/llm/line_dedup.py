"""Line-level deduplication of repeated text such as boilerplate, quoted passages and reposted articles.

Each line is identified by a 64-bit hash. A duplicate run cannot contain a unique line, so only spans of repeated
lines are indexed in a suffix array. Suffixes that start with the same run are adjacent and form an LCP interval.
The first occurrence in each interval is kept and the rest are removed. Everything runs as Spark SQL, and the texts
are shuffled only once, to join them with the runs to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermart.llm.ordering import with_row_index
from ledgermart.llm.suffix_array import SuffixArray, build_suffix_array
from ledgermart.llm.words import WHITESPACE_CHARS
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import materialize, scratch_space

_DOCUMENT_KEY = ["doc_id", "digest"]
_RUNS_TYPE = "array<struct<first_line: int, last_line: int>>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, long_line_words: int = 50
) -> DataFrame:
    """Remove runs of lines from ``text`` that also start earlier in the corpus, ordered by ``doc_id`` and line.

    By default every duplicate line is removed, regardless of length. With a higher ``min_lines``, a run must have at
    least that many lines, or be a single line of at least ``long_line_words`` words. The first occurrence of a line is
    always kept. Blank lines are ignored when matching and are dropped only inside a removed run. Adds ``removed_runs``
    (the zero-based first and last line of each maximal removed run) and ``removed_lines``.

    Every row is returned, even if its text becomes empty; null and blank texts are unchanged. Rows with the same id
    and text are treated as one document and get the same result. Different texts with the same id are ordered by
    hash, and null ids sort last.
    """
    with scratch_space(docs.sparkSession) as save:
        spans = _find_repeated_spans(
            save(_explode_lines(docs, long_line_words)), min_lines
        )
        lines = with_row_index(
            spans, [asc_nulls_last("doc_id"), "digest", "line"], "position", save
        )
        suffixes = build_suffix_array(
            lines.select("position", "remaining", "symbol", "is_long"), save
        )
        runs = materialize(
            _merge_overlapping_runs(
                lines.join(
                    _find_duplicate_runs(suffixes, min_lines), "position", "left"
                )
            )
        )

    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("digest")
    )
    text = col("row.text")
    removed_runs = coalesce("runs", array().cast(_RUNS_TYPE))
    updated_columns = {
        "text": when(col("runs").isNull(), text).otherwise(
            _remove_runs(text, col("runs"))
        ),
        "removed_runs": removed_runs,
        "removed_lines": aggregate(
            removed_runs,
            lit(0),
            lambda total, run: total + run.last_line - run.first_line + 1,
        ),
    }
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: value.alias(name) for name, value in updated_columns.items()}
    # Force a sort-merge join: the runs table grows with the corpus, so it must not be broadcast.
    return lookup(keyed_docs, runs.hint("merge"), _DOCUMENT_KEY).select(
        *columns.values()
    )


def _explode_lines(docs: DataFrame, long_line_words: int) -> DataFrame:
    """Return one row per non-blank line, with its ``line`` number, ``symbol`` hash and ``is_long`` flag.

    ``ordinal`` is the line's index among the document's non-blank lines.
    """
    space = f"[{WHITESPACE_CHARS}]"
    non_space = f"[^{WHITESPACE_CHARS}]"

    def build_line_struct(line: Column, line_number: Column) -> Column:
        has_enough_words = line.rlike(
            f"\\A{space}*+(?:{non_space}++{space}*+){{{long_line_words}}}+"
        )
        is_long = (octet_length(line) >= 2 * long_line_words - 1) & has_enough_words
        line_struct = struct(
            line_number.alias("line"),
            xxhash64(line).alias("symbol"),
            is_long.alias("is_long"),
        )
        return when(line.rlike(non_space), line_struct)

    line_structs = array_compact(transform(split("text", "\n"), build_line_struct))
    return (
        docs.select("doc_id", xxhash64("text").alias("digest"), "text")
        .select(*_DOCUMENT_KEY, posexplode(line_structs).alias("ordinal", "described"))
        .select(*_DOCUMENT_KEY, "ordinal", "described.*")
    )


def _find_repeated_spans(lines: DataFrame, min_lines: int) -> DataFrame:
    """Keep spans of repeated lines that could contain a removable run, and add the lines ``remaining`` in each span."""
    repeated_symbols = (
        lines.groupBy("symbol").count().where("count > 1").select("symbol")
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("ordinal")
    span_window = Window.partitionBy(*_DOCUMENT_KEY, "stretch")
    return (
        lookup(lines, repeated_symbols.hint("merge"), ["symbol"], "left_semi")
        .distinct()
        .withColumn("stretch", col("ordinal") - row_number().over(doc_window))
        .withColumns(
            {
                "remaining": F.max("ordinal").over(span_window) - col("ordinal") + 1,
                "could_hold_run": (count("*").over(span_window) >= min_lines)
                | F.max("is_long").over(span_window),
            }
        )
        .where("could_hold_run")
        .select(*_DOCUMENT_KEY, "line", "symbol", "is_long", "remaining")
    )


def _find_duplicate_runs(suffixes: SuffixArray, min_lines: int) -> DataFrame:
    """Return the start ``position`` and line count (``copied``) of each duplicate run, excluding first occurrences."""
    lcp_interval_expr = "struct(false AS is_single_line, interval, if(rank = interval, remaining, lcp) AS shared)"
    # Suffixes with the same first line form an interval keyed by that line's symbol.
    long_line_expr = "if(is_long, struct(true AS is_single_line, symbol AS interval, 1L AS shared), NULL)"
    members = (
        suffixes.with_intervals(min_lines)
        .selectExpr(
            "name", "position", f"inline(array({lcp_interval_expr}, {long_line_expr}))"
        )
        .where(col("is_single_line") | (col("shared") >= min_lines))
    )
    interval_key = ["is_single_line", "interval"]
    intervals = members.groupBy(*interval_key).agg(
        F.min("position").alias("earliest"), F.min("shared").alias("copied")
    )
    runs = lookup(
        members.select("name", *interval_key), intervals, interval_key, "inner"
    )
    duplicates = lookup(suffixes.names, runs, ["name"], "inner").where(
        "position > earliest"
    )
    return duplicates.groupBy("position").agg(F.max("copied").alias("copied"))


def _merge_overlapping_runs(lines: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping duplicate runs into one ``runs`` array per document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("position")
    is_deleted = col("is_deleted")
    span_continues = col("remaining") > 1
    max_run_end = F.max(col("position") + coalesce("copied", lit(0))).over(doc_window)
    boundaries = {
        "first_line": ~lag(is_deleted & span_continues, default=False).over(doc_window),
        "last_line": ~(
            lead(is_deleted, default=False).over(doc_window) & span_continues
        ),
    }
    boundary_arrays = (sort_array(collect_list(name)) for name in boundaries)
    return (
        lines.withColumn("is_deleted", max_run_end > col("position"))
        .withColumns(
            {
                name: when(is_boundary, col("line"))
                for name, is_boundary in boundaries.items()
            }
        )
        .where(is_deleted)
        .groupBy(*_DOCUMENT_KEY)
        .agg(arrays_zip(*boundary_arrays).cast(_RUNS_TYPE).alias("runs"))
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
        stops = array_append(runs.first_line, size(lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return array_join(transform(array(split(text, "\n")), filter_lines)[0], "\n")
