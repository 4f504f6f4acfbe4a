"""A small, atomically updated JSON value on a shared file system."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from ledgermart.sources import files


@dataclass(frozen=True)
class VersionedPointer:
    """A versioned value stored in a directory. Few file systems can replace a file atomically, but all can add one,
    so each update writes a new sequentially numbered file, and the highest version is the current value.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the latest version, or 0 if unset. Versions are contiguous, so a binary search avoids a listing."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda version: not self._has(version),
            )
            - 1
        )

    def get(self) -> dict[str, Any]:
        """Return the current value, or an empty dict if it was never set."""
        version = self.version()
        return (
            json.loads(files.read_text(self.spark, f"{self.path}/{version}.json"))
            if version
            else {}
        )

    def set(self, value: dict[str, Any], version: int | None = None) -> None:
        """Write the value as a new version. Fails if another writer has already committed that version."""
        files.create_text_file(
            self.spark,
            f"{self.path}/{version or self.version() + 1}.json",
            json.dumps(value),
        )

    def _has(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.path}/{version}.json")
