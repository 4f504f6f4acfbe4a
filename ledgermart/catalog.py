"""Registry of built-in queries by name. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import queries as analytics
from ledgermart.ingest import queries as ingest
from ledgermart.models import queries as models
from ledgermart.plans import queries as plans
from ledgermart.quality import queries as quality
from ledgermart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, models, quality, analytics, plans, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
