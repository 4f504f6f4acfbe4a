"""Exact parsing of numbers and boolean flags from strings.

Parsing takes two steps, to distinguish malformed input from overflow. ``whole_text`` and ``real_text`` return a
numeric string, or null for malformed input. The ``to_*`` functions cast that string and return null on
overflow. No value passes through a double, so amounts above 2^53 keep full precision.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_substr,
    substring_index,
    trim,
    when,
)

BYTES_PER_KIB = 1024

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_SCIENTIFIC_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++ *\z"


def whole_text(text: Column) -> Column:
    """Return the trimmed text if it is an optionally signed integer, otherwise null."""
    return regexp_substr(trim(text), lit(_INTEGER_PATTERN))


def real_text(text: Column) -> Column:
    """Like ``whole_text``, but also accept decimals (including ``.5`` and ``5.``) and scientific notation."""
    # A cast would process every zero of a value like 1e-99999999, so values that underflow are replaced with 0.
    scientific = when(text.try_cast("double") == 0, "0").otherwise(trim(text))
    return coalesce(
        regexp_substr(trim(text), lit(_DECIMAL_PATTERN)),
        when(text.rlike(_SCIENTIFIC_PATTERN), scientific),
    )


def to_integer(number: Column, integer_type: str) -> Column:
    """Cast a numeric string to ``integer_type``, truncating toward zero."""
    has_exponent = number.contains("e") | number.contains("E")
    scientific = number.try_cast("decimal(38,18)").try_cast(integer_type)
    integer_part = substring_index(number, ".", 1)
    return (
        when(has_exponent, scientific)
        .when(integer_part.isin("", "+", "-"), 0)
        .otherwise(integer_part.try_cast(integer_type))
    )


def to_decimal(number: Column, decimal_type: str) -> Column:
    """Cast a numeric string to ``decimal_type``, rounding half away from zero."""
    return number.try_cast(decimal_type)


def to_coins(base_units: Column, decimals: Column, decimal_type: str) -> Column:
    """Convert base units to coins by shifting the decimal point, since decimal division would lose precision."""
    units_text = base_units.try_cast("decimal(38,0)").cast("string")
    return concat(units_text, lit("e-"), decimals.cast("string")).try_cast(decimal_type)


def to_kib(size_bytes: Column, decimal_type: str) -> Column:
    """Convert bytes to KiB."""
    return (
        size_bytes.try_cast("decimal(27,16)") * (Decimal(1) / BYTES_PER_KIB)
    ).try_cast(decimal_type)


def parse_flag(text: Column) -> Column:
    """Parse ``1``/``true`` as true and ``0``/``false`` as false, ignoring case. Return null for anything else."""
    normalized = lower(text)
    return when(normalized.isin("1", "true"), True).when(
        normalized.isin("0", "false"), False
    )
