"""Document fingerprints for recovering the paragraph-level diff between two versions.

A *paragraph* is a non-blank line, and a text is represented as the set of its paragraphs' 64-bit digests. Its
fingerprint is an invertible Bloom lookup table (IBLT): three rows of ``width`` cells, with each digest inserted into
one cell per row (Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?", 2011). Subtracting two tables
cancels the shared paragraphs. The result is decoded by *peeling*: a *pure* cell holds a single digest, and removing
that digest can make other cells pure. If decoding fails, it is retried with wider tables.

All operations are row-level Spark SQL expressions. Tables are sparse, storing only non-empty cells, so their cost
scales with the number of paragraphs regardless of width.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    raise_error,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermart.llm.words import WHITESPACE_CHARS

# Table widths for stored fingerprints (enough to decode about 25 differing paragraphs) and for retries.
TABLE_WIDTH = 16
_RETRY_WIDTHS = [TABLE_WIDTH * 4**retry for retry in range(13)]
_HASH_COUNT = 3
_MAX_PEELING_ROUNDS = 40
_EMPTY_DIGESTS_SQL = "CAST(array() AS array<long>)"


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full text, as a string of at most about 2 kB.

    Texts with the same set of paragraphs have the same fingerprint. Null, empty and blank texts get the fingerprint
    of the empty set. Rows are processed independently, so ids and duplicates have no effect.
    """
    return docs_df.withColumn(
        "fingerprint", serialize_sketch(build_sketch(col("text")))
    )


def compare_versions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two corpus versions, returning the fields of ``difference`` per ``doc_id``. Only sketches are shuffled.

    A document missing from one version is treated as empty in that version. Duplicate rows count once; if an id has
    multiple texts, the one with the smallest sketch is used. Null ids match each other.
    """

    def select_sketches(docs_df: DataFrame, col_name: str) -> DataFrame:
        return docs_df.select("doc_id", build_sketch(col("text")).alias(col_name))

    union_df = select_sketches(before_df, "before").unionByName(
        select_sketches(after_df, "after"), allowMissingColumns=True
    )
    paired_df = union_df.groupBy("doc_id").agg(
        F.min("before").alias("before"), F.min("after").alias("after")
    )
    sketches = (
        coalesce(col_name, build_sketch(lit(""))) for col_name in ("before", "after")
    )
    return paired_df.select("doc_id", inline(array(difference(*sketches))))


def build_sketch(text: Column) -> Column:
    """Build a struct of a text's distinct paragraph ``digests`` and its IBLT ``cells`` at ``TABLE_WIDTH``."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"))
    return _let(
        array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph))),
        lambda digests: struct(
            digests.alias("digests"),
            _merge_entries(_build_cell_entries(digests, 1, lit(TABLE_WIDTH))).alias(
                "cells"
            ),
        ),
    )


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch's table as ``iblt`` followed by hex ``place:count:digests:checks`` for each non-empty cell."""
    field_names = ("place", "count", "digests", "checks")
    cells = transform(
        sketch["cells"],
        lambda cell: concat_ws(":", *(F.hex(cell[name]) for name in field_names)),
    )
    return concat_ws(" ", lit("iblt"), cells)


def diff_fingerprints(before: Column, after: Column) -> Column:
    """Return the digests ``removed`` and ``added`` between stored fingerprints, and whether decoding is ``complete``.

    The original texts are not required. If too many paragraphs differ to decode, use ``difference``.
    """
    return _peel(
        _subtract_tables(_parse_fingerprint(before), _parse_fingerprint(after)),
        lit(TABLE_WIDTH),
    )


def difference(before: Column, after: Column) -> Column:
    """Diff two sketches, retrying with four times the table width whenever decoding fails.

    Returns the digests ``removed`` and ``added``, the ``width`` at which decoding succeeded, and ``likeness``: the
    Dice similarity of the two paragraph sets, or 1 if both are empty.
    """

    def diff_pair(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]

        def try_decode(state: Column, width: Column) -> Column:
            resized_table = _merge_entries(
                concat(
                    _build_cell_entries(old["digests"], 1, width),
                    _build_cell_entries(new["digests"], -1, width),
                )
            )
            table = when(
                width == TABLE_WIDTH, _subtract_tables(old["cells"], new["cells"])
            ).otherwise(resized_table)
            return when(state["peeled"]["complete"], state).otherwise(
                struct(_peel(table, width).alias("peeled"), width.alias("width"))
            )

        def build_result(state: Column) -> Column:
            removed = state["peeled"]["removed"]
            added = state["peeled"]["added"]
            num_paragraphs = greatest(
                F.size(old["digests"]) + F.size(new["digests"]), lit(1)
            )
            similarity = 1 - (F.size(removed) + F.size(added)) / num_paragraphs
            fields = {
                "removed": removed,
                "added": added,
                "width": state["width"],
                "likeness": similarity,
            }
            return when(state["peeled"]["complete"], _named_struct(**fields)).otherwise(
                raise_error("the paragraphs could not be told apart at any width")
            )

        empty_digests = expr(_EMPTY_DIGESTS_SQL)
        initial_state = _named_struct(
            peeled=_named_struct(
                removed=empty_digests, added=empty_digests, complete=lit(False)
            ),
            width=lit(0),
        )
        return aggregate(lit(_RETRY_WIDTHS), initial_state, try_decode, build_result)

    return _let(_named_struct(old=before, new=after), diff_pair)


def _peel(table: Column, width: Column) -> Column:
    """Decode an IBLT by removing the digests of pure cells until none remain or the round limit is reached."""

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == xxhash64(cell["digests"])),
        )
        return array_distinct(pure_cells["digests"])

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            inverse_entries = concat(
                _build_cell_entries(decoded["removed"], -1, width),
                _build_cell_entries(decoded["added"], 1, width),
            )
            made_progress = F.size(decoded["removed"]) + F.size(decoded["added"]) > 0
            return _named_struct(
                cells=when(
                    made_progress,
                    _merge_entries(concat(state["cells"], inverse_entries)),
                ).otherwise(state["cells"]),
                removed=concat(state["removed"], decoded["removed"]),
                added=concat(state["added"], decoded["added"]),
                moving=made_progress,
            )

        decoded = _named_struct(
            removed=find_pure_digests(state["cells"], 1),
            added=find_pure_digests(state["cells"], -1),
        )
        return when(state["moving"], _let(decoded, remove_digests)).otherwise(state)

    def build_result(state: Column) -> Column:
        return _named_struct(
            removed=state["removed"],
            added=state["added"],
            complete=F.size(state["cells"]) == 0,
        )

    initial_state = _named_struct(
        cells=table,
        removed=expr(_EMPTY_DIGESTS_SQL),
        added=expr(_EMPTY_DIGESTS_SQL),
        moving=lit(True),
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_PEELING_ROUNDS)),
        initial_state,
        peel_round,
        build_result,
    )


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build the three cell entries that insert each digest with the given ``count``."""

    def build_entry(digest: Column, row: Column) -> Column:
        cell_index = row * width + pmod(xxhash64(digest, row, width), width)
        return _named_struct(
            place=cell_index,
            count=lit(count).cast("long"),
            digests=digest,
            checks=xxhash64(digest),
        )

    rows = sequence(lit(0), lit(_HASH_COUNT - 1))
    return flatten(
        transform(
            rows,
            lambda row: transform(digests, lambda digest: build_entry(digest, row)),
        )
    )


def _merge_entries(entries: Column) -> Column:
    """Merge entries by cell index, summing counts and XOR-ing digests and checksums, then drop all-zero cells."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xor_fields = {
            name: acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        }
        return _named_struct(
            place=acc["place"], count=acc["count"] + entry["count"], **xor_fields
        )

    def merge_runs(sorted_entries: Column) -> Column:
        size = F.size(sorted_entries)
        run_offsets = F.filter(
            sequence(lit(0), size),
            lambda i: (i == 0)
            | (i == size)
            | (get(sorted_entries, i)["place"] != get(sorted_entries, i - 1)["place"]),
        )

        def merge_run(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, stop - start - 1),
                get(sorted_entries, start),
                add_entry,
            )

        return _let(
            run_offsets,
            lambda offsets: transform(
                F.slice(offsets, 2, size),
                lambda stop, i: merge_run(get(offsets, i), stop),
            ),
        )

    cells = _let(sort_array(entries), merge_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _subtract_tables(left: Column, right: Column) -> Column:
    return _merge_entries(
        concat(
            left, transform(right, lambda cell: cell.withField("count", -cell["count"]))
        )
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(text: Column) -> Column:
        field_names = ("place", "count", "digests", "checks")
        values = (
            conv(split_part(text, lit(":"), lit(i + 1)), 16, -10).cast("long")
            for i in range(4)
        )
        return _named_struct(**dict(zip(field_names, values)))

    return transform(regexp_extract_all(serialized, lit(" ([^ ]+)")), parse_cell)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, body)
