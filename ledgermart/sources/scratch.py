"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, is not recomputed on each read, and has known size statistics,
so Spark broadcasts it in a join exactly when it is small enough.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgermart.session import is_local
from ledgermart.sources.files import resolve_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermart-"))
    return context.getCheckpointDir()


def create_session_dir(spark: SparkSession) -> str:
    """Create a uniquely named shared directory that is deleted when the application exits."""
    session_dir = f"{get_checkpoint_root(spark).rstrip('/')}/ledgermart-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, session_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return session_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back. The files are kept until the application exits."""
    return ScratchMaterializer(rows.sparkSession)(rows)


class ScratchMaterializer:
    """A callable like ``materialize`` that can also clean up the results it has written."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_session_dir(spark)
        self._paths: dict[DataFrame, str] = {}

    def __call__(
        self, rows: DataFrame, replacing: Iterable[DataFrame] = ()
    ) -> DataFrame:
        """Materialize ``rows``, then delete any results in ``replacing`` that this instance wrote."""
        path = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(path)
        for superseded_df in replacing:
            if superseded_df in self._paths:
                self._remove(self._paths.pop(superseded_df))
        materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df

    def close(self) -> None:
        """Delete all results that this instance wrote."""
        self._remove(self._folder)

    def _remove(self, scratch_path: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, scratch_path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def scratch_space(spark: SparkSession) -> closing[ScratchMaterializer]:
    """Return a context manager for a ``ScratchMaterializer`` whose results are deleted on exit."""
    return closing(ScratchMaterializer(spark))
