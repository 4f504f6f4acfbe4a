"""Default parameters for the built-in queries. The underlying jobs accept each as an argument."""

from datetime import date, datetime

RUN_DATE = date(2024, 1, 31)

# Date range over which the sources are expected to be complete.
FIRST_ACTIVE_DAY = date(2023, 11, 1)
LAST_ACTIVE_DAY = date(2024, 1, 30)

LAST_BACKFILL_DAY = date(2024, 1, 27)

# Load timestamps at which the second and third runs of an incremental model begin.
SECOND_LOAD_TIME = datetime(2024, 1, 16)
THIRD_LOAD_TIME = datetime(2024, 1, 30)

# Train/test split: statistical models are trained on earlier dates and evaluated on the rest.
FIRST_TEST_DAY = date(2024, 1, 17)

FRESHNESS_CHECK_TIMES = (
    datetime(2024, 1, 31, 12),
    datetime(2024, 2, 1, 12),
    datetime(2024, 2, 2, 12),
)
WAREHOUSE_CHECK_TIME = datetime(2024, 2, 1, 12)

# Coins to register before replaying the quarantine, keyed by symbol.
LATE_COINS = {
    "QUORVATH": "Quorvath",
    "ETHL": "Ethereum-legacy",
    "DOGEL": "Dogecoin-legacy",
}
