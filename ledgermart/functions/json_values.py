"""Strict, lossless JSON parsing.

A document is parsed once into a variant, and values are extracted as *literals*: their JSON text,
such as ``12.7``, ``"12.7"``, ``true`` or ``null``, or SQL null if they are missing. A literal preserves both
type and precision. This module works around three limitations of Spark's JSON parsing:

- It ignores trailing content after the first value.
- It converts numbers with an exponent or more than 38 digits to doubles.
- It decodes a variant's strings in the JVM's default charset, which may not be UTF-8 before Java 18.
  Literals are therefore pure ASCII: other characters and ``%`` stay percent-encoded until ``string_value``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
)

from ledgermart.functions.numbers import real_text, whole_text

# These markers cannot occur in percent-encoded text.
_NUMBER_MARKER = "%N"
_END_MARKER = "%END"

# Matches the backslash of a JSON Unicode escape for a percent sign or a non-ASCII character.
_UNICODE_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\(?=u(?:0025|(?!00[0-7])\p{XDigit}{4}))"

# Matches a numeric field that would be parsed as a double, so it can be quoted and marked first. A quote that
# follows a word character and precedes a colon can only be the end of a key, so no string is altered.
_INEXACT_NUMBER_PATTERN = (
    r'"(?<=\w")\s*+:\s*+(?=[-\d.]{1,38}+[\d.eE])'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
)

# Spark's parser accepts strings of up to 20 million characters, and percent-encoding at most triples each byte.
# Only documents above this size can exceed that limit.
MAX_SAFE_DOCUMENT_BYTES = 6_000_000
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'


def parse_document(text: Column, keys: Sequence[str]) -> Column:
    """Parse a document for the ``*_at`` functions. Return null unless the text is exactly one complete JSON value.

    ``keys`` lists the fields that will be read. Long strings elsewhere may be replaced with empty strings.
    """
    pruned = when(
        octet_length(text) > MAX_SAFE_DOCUMENT_BYTES, _blank_unused_strings(text, keys)
    ).otherwise(text)
    encoded = transform(array(pruned), _percent_encode)[0]
    marked = regexp_replace(encoded, _INEXACT_NUMBER_PATTERN, f'":"{_NUMBER_MARKER}$1"')
    # The end marker is the array's second element only if the preceding text is a single value.
    wrapped = try_parse_json(concat(lit("["), marked, lit(f',"{_END_MARKER}"]')))
    return get(
        F.filter(
            array(wrapped),
            lambda pair: try_variant_get(pair, "$[1]", "string") == _END_MARKER,
        ),
        0,
    )


def literal_at(document: Column, path: str) -> Column:
    """Return the JSON literal at a dot-separated path."""
    return to_json(_get_at_path(document, path, "variant"))


def has_object_at(document: Column, path: str) -> Column:
    """Check whether the value at a path is a JSON object."""
    return _get_at_path(document, path, "struct<>").isNotNull()


def objects_at(document: Column, path: str, keys: Sequence[str] = ()) -> Column:
    """Return the array at a path, or null if there is none. Non-object elements become null."""
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    return _get_at_path(document, path, f"array<struct<{fields_ddl}>>")


def literal_of(json_object: Column, key: str) -> Column:
    """Return the JSON literal for one of the keys passed to ``objects_at``."""
    return to_json(json_object[key])


def has_value(literal: Column) -> Column:
    """Check that the value is neither missing nor JSON null."""
    return literal.isNotNull() & (literal != "null")


def string_value(literal: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    decoded = url_decode(replace(literal, lit("+"), lit("%2B")))
    unescaped = from_json(concat(lit("["), decoded, lit("]")), "array<string>")[0]
    has_no_escapes = ~literal.contains("%") & ~literal.contains("\\")
    return when(
        _is_string(literal),
        when(has_no_escapes, _unquote(literal)).otherwise(unescaped),
    )


def boolean_value(literal: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(literal == "true", True).when(literal == "false", False)


def number_text(literal: Column) -> Column:
    """Return the text of a JSON number or numeric string, otherwise null."""
    return when(_is_plain_number(literal), literal).otherwise(
        real_text(_unquote(literal))
    )


def lenient_real_text(literal: Column) -> Column:
    """Like ``number_text``, but coerce true and false to 1 and 0."""
    return (
        when(literal == "true", "1")
        .when(literal == "false", "0")
        .otherwise(number_text(literal))
    )


def lenient_whole_text(literal: Column) -> Column:
    """Like ``lenient_real_text``, but strings must be integers: 12.7 is truncated to 12, while "12.7" is invalid."""
    return (
        when(_is_plain_number(literal), substring_index(literal, ".", 1))
        .when(_is_string(literal), whole_text(_unquote(literal)))
        .otherwise(lenient_real_text(literal))
    )


def _blank_unused_strings(text: Column, keys: Sequence[str]) -> Column:
    """Replace long strings with empty ones, except for the values of ``keys``. Stop at the first invalid string."""
    required_field_pattern = (
        rf'(?:{"|".join(map(re.escape, keys))})"\s*+:\s*+"{_STRING_CHAR_PATTERN}*+'
    )
    next_string_pattern = rf'\G([^"]*+)"(?:({required_field_pattern}|{_STRING_CHAR_PATTERN}{{0,1000}}+)|{_STRING_CHAR_PATTERN}*+)"'
    return regexp_replace(text, next_string_pattern, '$1"$2"')


def _percent_encode(text: Column) -> Column:
    """Percent-encode only ``%`` and non-ASCII bytes, by URL-encoding the text and decoding everything else."""
    encoded = url_decode(regexp_replace(url_encode(text), "%(?=25|[89A-F])", "%25"))
    is_plain_ascii = (
        (length(text) == octet_length(text))
        & ~text.contains("%")
        & ~text.contains("\\u")
    )
    return when(is_plain_ascii, text).otherwise(
        regexp_replace(encoded, _UNICODE_ESCAPE_PATTERN, "$1%5C")
    )


def _get_at_path(document: Column, path: str, target_type: str) -> Column:
    return try_variant_get(document, f"$[0].{path}", target_type)


def _is_plain_number(literal: Column) -> Column:
    """Check for an unquoted number, the only literal that starts with a character in the range ``-`` to ``9``."""
    return (literal >= "-") & (literal < ":")


def _is_string(literal: Column) -> Column:
    return literal.startswith('"') & ~literal.startswith(f'"{_NUMBER_MARKER}')


def _unquote(literal: Column) -> Column:
    return btrim(replace(literal, lit(_NUMBER_MARKER)), lit('"'))
