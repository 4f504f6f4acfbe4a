"""Parquet tables with atomic commits through a versioned snapshot pointer.

Overwriting Parquet in place loses the table if the job fails. Instead, each write goes to new directories,
``<table>/data/_write=<random>/_day=<day>/``, and then commits a snapshot listing the directories in the table.
Until the commit, readers see the previous snapshot. Data is never deleted, and concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from ledgermart.operators.rows import create_empty_df, union_all
from ledgermart.schemas import Columns, to_ddl
from ledgermart.sources import files
from ledgermart.sources.pointer import VersionedPointer

ProgressMarkers = Mapping[str, Any]
# Progress markers to commit, or a function that computes them from the newly written rows.
ProgressMarkersUpdate = ProgressMarkers | Callable[[DataFrame], ProgressMarkers] | None

NULL_DAY_PARTITION = "none"
_WRITE, _DAY = "_write=", "/_day="


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. ``marks`` are a job's progress markers, committed atomically with its data."""

    version: int = 0
    columns: Columns = dataclasses.field(default_factory=dict)
    folders: Sequence[str] = ()
    marks: ProgressMarkers = dataclasses.field(default_factory=dict)


def day_partition_value(column_name: str) -> Column:
    """Return the day partition value for a date or timestamp column."""
    return coalesce(
        col(column_name).cast("date").cast("string"), lit(NULL_DAY_PARTITION)
    )


def day_of_folder(folder: str) -> str | None:
    """Return a directory's day partition value, or None if it is not a day partition."""
    return folder.partition(_DAY)[2] or None


class Table:
    """A versioned Parquet table stored under one directory.

    With a ``day_column``, each write is partitioned by day, so a correction replaces only the affected partition.
    ``partition_by`` lists additional partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        day_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._day_column = day_column
        self._pointer = VersionedPointer(spark, f"{self.path}/pointer")

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._pointer.version()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def snapshot(self) -> Snapshot:
        """Return the current snapshot."""
        return Snapshot(**self._pointer.get())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self.snapshot()
        if not snapshot.version:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self.read_folders(snapshot.columns, snapshot.folders)

    def read_folders(self, columns: Columns, folders: Collection[str]) -> DataFrame:
        """Read the given data directories of this table."""
        return self.scan(columns, folders).drop("_folder")

    def scan(self, columns: Columns, folders: Collection[str]) -> DataFrame:
        """Read the given data directories, adding each row's source directory as ``_folder``."""
        managed_paths = [
            f"{self.path}/data/{folder}"
            for folder in folders
            if folder.startswith(_WRITE)
        ]
        dfs = [
            self.spark.read.schema(to_ddl(columns))
            .parquet(seed_path)
            .select(*columns, lit(seed_path).alias("_folder"))
            for seed_path in folders
            if not seed_path.startswith(_WRITE)
        ]
        if managed_paths:
            reader = self.spark.read.schema(
                f"{to_ddl(columns)}, _write string, _day string"
            )
            folder = expr(f"concat_ws('{_DAY}', '{_WRITE}' || _write, _day) AS _folder")
            dfs.append(
                reader.option("basePath", f"{self.path}/data")
                .parquet(*managed_paths)
                .select(*columns, folder)
            )
        return union_all(
            dfs or [create_empty_df(self.spark, {**columns, "_folder": "string"})]
        )

    def create(self, columns: Columns, seed_path: str | None = None) -> None:
        """Create the table if it does not exist, either empty or referencing read-only Parquet at ``seed_path``."""
        if not self.exists():
            self._commit(Snapshot(1, columns, [seed_path] if seed_path else []))

    def replace(self, df: DataFrame, marks: ProgressMarkersUpdate = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.exchange(Snapshot(self.version()), (), df, marks)

    def append(self, df: DataFrame, marks: ProgressMarkersUpdate = None) -> None:
        """Append ``df``, creating the table if it does not exist."""
        self.exchange(self.snapshot(), (), df, marks)

    def exchange(
        self,
        base_snapshot: Snapshot,
        replaced_folders: Collection[str],
        df: DataFrame,
        marks: ProgressMarkersUpdate = None,
    ) -> None:
        """Replace ``replaced_folders`` in ``base_snapshot`` with ``df``, partitioned by ``_day`` if present."""
        if self._day_column:
            df = df.withColumn("_day", day_partition_value(self._day_column))
        input_columns = {name: dtype for name, dtype in df.dtypes if name != "_day"}
        columns = base_snapshot.columns or input_columns
        day_columns = ["_day"] if "_day" in df.columns else []
        if input_columns != columns:
            raise ValueError(
                f"{self.path} has the columns {to_ddl(columns)}, not {to_ddl(input_columns)}"
            )
        folder = f"{_WRITE}w{uuid4().hex}"
        path, df = f"{self.path}/data/{folder}", df.select(*columns, *day_columns)
        # Rebalance to write evenly sized files for each day and to split skewed days across tasks.
        (df.hint("rebalance", "_day") if day_columns else df).write.partitionBy(
            *day_columns, *self._partition_by
        ).parquet(path)
        new_folders = (
            [
                f"{folder}/{day}"
                for day in files.list_entry_names(self.spark, path, "_day=*")
            ]
            if day_columns
            else [folder]
        )
        if callable(marks):
            marks = marks(self.read_folders(columns, new_folders))
        folders = sorted(
            set(base_snapshot.folders).difference(replaced_folders).union(new_folders)
        )
        self._commit(
            Snapshot(
                base_snapshot.version + 1,
                columns,
                folders,
                marks or base_snapshot.marks,
            )
        )

    def _commit(self, snapshot: Snapshot) -> None:
        self._pointer.set(dataclasses.asdict(snapshot), snapshot.version)
