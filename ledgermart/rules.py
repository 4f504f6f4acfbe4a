"""Chain-specific load rules: text length limits and coin decimals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, when

# Maximum length of each stored text column, in characters.
TEXT_LIMITS = {"hash": 300, "guessed_miner": 255, "transaction_hash": 64}
# One coin is 10^8 base units.
COIN_DECIMALS = 8


@dataclass(frozen=True)
class LoadRules:
    """Overrides for the default text length limits (by column) and coin decimals (by coin symbol).

    For example, a provider that reports Ether in wei and prefixes hashes with ``0x`` needs
    ``LoadRules({"transaction_hash": 66}, {"ETH": 18})``.
    """

    text_limits: Mapping[str, int] = field(default_factory=dict)
    coin_decimals: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_columns = self.text_limits.keys() - TEXT_LIMITS.keys()
        if unknown_columns:
            raise ValueError(
                f"no stored text column is called {', '.join(sorted(unknown_columns))}"
            )

    def too_long(self, column_name: str, text: Column) -> Column:
        """Return whether ``text`` exceeds the column's maximum length."""
        return length(text) > self.text_limits.get(
            column_name, TEXT_LIMITS[column_name]
        )

    def decimals_of(self, symbol: Column) -> Column:
        """Return the coin's decimals, where one coin is 10^decimals base units."""
        overrides = (
            when(symbol == override_symbol, decimals)
            for override_symbol, decimals in self.coin_decimals.items()
        )
        return coalesce(*overrides, lit(COIN_DECIMALS))


DEFAULT_RULES = LoadRules()
