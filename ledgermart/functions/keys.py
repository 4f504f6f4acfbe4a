"""Surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

# Changing the separator or the null placeholder would invalidate keys already used by downstream reports.
KEY_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the concatenated columns. No sequence is needed, so keys are stable across rebuilds."""
    parts = (
        coalesce(col(name).cast("string"), lit(NULL_PLACEHOLDER)) for name in columns
    )
    return md5(concat_ws(KEY_SEPARATOR, *parts))
