"""Coin registry updates that enforce referential integrity and unique, length-limited symbols and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from ledgermart.operators.joins import lookup
from ledgermart.operators.rows import union_all
from ledgermart.schemas import COINS
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import Warehouse

# Maximum symbol and name lengths allowed in the registry, in characters.
COIN_MAX_LENGTHS = {"coin_symbol": 10, "coin_name": 50}


def apply_coin_changes(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply changes, each an ``action`` (``add`` or ``remove``) plus the coin columns, and return each ``outcome``.

    Changes are deduplicated, validated against the current registry and applied in a single write. An addition is
    ``incomplete``, ``too_long``, ``exists`` (symbol already registered), ``name_taken``, in ``conflict``
    with another addition, or ``added``. A removal is ``not_listed``, ``in_use`` by a stored row, or ``removed``.
    """
    coins = warehouse.coins.read()
    is_addition = col("action") == "add"
    requested = changes.groupBy("action", *COIN_MAX_LENGTHS).agg(
        F.max("project_website").alias("project_website")
    )
    for flag, lookup_keys in {
        "symbol_listed": coins.select("coin_symbol"),
        "name_listed": coins.select("coin_name"),
        "pair_listed": coins.select(*COIN_MAX_LENGTHS),
        "in_use": _get_referenced_symbols(warehouse),
    }.items():
        requested = lookup(
            requested,
            lookup_keys.distinct().withColumn(flag, lit(True)),
            lookup_keys.columns,
        )
    removal_outcome = (
        when(isnull("pair_listed"), "not_listed")
        .when(col("in_use"), "in_use")
        .otherwise("removed")
    )
    initial_outcome = (
        when(col("action") == "remove", removal_outcome)
        .when(~is_addition.eqNullSafe(True), "unknown_action")
        .when(isnull("coin_symbol") | isnull("coin_name"), "incomplete")
        .when(_exceeds_max_length(), "too_long")
        .when(col("symbol_listed"), "exists")
        .when(col("name_listed"), "name_taken")
    )
    validated = materialize(
        requested.select("action", *COINS, initial_outcome.alias("outcome"))
    )
    outcome = coalesce("outcome", when(col("is_shared"), "conflict").otherwise("added"))
    validated = materialize(
        _flag_duplicates(validated, validated.where("outcome IS NULL")).withColumn(
            "outcome", outcome
        )
    )

    added, removed = (
        validated.where(col("outcome") == name) for name in ("added", "removed")
    )
    if not added.union(removed).isEmpty():
        warehouse.coins.replace(
            coins.join(removed, "coin_symbol", "left_anti").unionByName(
                added.select(*COINS)
            )
        )
    return validated.select("action", *COIN_MAX_LENGTHS, "outcome")


def load_coins(coins: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the registry with a full coin list, rejecting the entire list if any change violates a constraint.

    Loading an unchanged list is a no-op.
    """
    incoming = coins.select(*COINS)
    existing = warehouse.coins.read()
    if incoming.exceptAll(existing).union(existing.exceptAll(incoming)).isEmpty():
        return
    added = _flag_duplicates(
        incoming.select(*COIN_MAX_LENGTHS).exceptAll(
            existing.select(*COIN_MAX_LENGTHS)
        ),
        incoming,
    )
    removed = existing.join(incoming, "coin_symbol", "left_anti")
    referenced_symbols = _get_referenced_symbols(warehouse)
    violations = {
        "needs a name and a symbol of its own": added.where(
            "coin_symbol IS NULL OR coin_name IS NULL OR is_shared"
        ),
        "has too long a symbol or name": added.where(_exceeds_max_length()),
        "cannot be removed while stored rows use it": removed.join(
            referenced_symbols, "coin_symbol"
        ),
    }
    for message, invalid_rows in violations.items():
        if violation := invalid_rows.first():
            raise ValueError(f"the coin {violation.coin_symbol!r} {message}")
    warehouse.coins.replace(incoming)


def _exceeds_max_length() -> Column:
    return expr(
        " OR ".join(
            f"length({name}) > {limit}" for name, limit in COIN_MAX_LENGTHS.items()
        )
    )


def _flag_duplicates(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Add ``is_shared``, which flags rows whose symbol or name occurs more than once in ``coins``."""
    for name in COIN_MAX_LENGTHS:
        df = lookup(
            df, coins.groupBy(name).agg(count("*").alias(f"{name}_uses")), [name]
        )
    return df.withColumn(
        "is_shared", expr("coin_symbol_uses > 1 OR coin_name_uses > 1")
    )


def _get_referenced_symbols(warehouse: Warehouse) -> DataFrame:
    tables = (warehouse.blocks, warehouse.transactions, warehouse.quotes)
    return union_all(table.read().select("coin_symbol") for table in tables).distinct()
