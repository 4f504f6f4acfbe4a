"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart.sources.files import resolve_hadoop_path
from ledgermart.sources.scratch import create_session_dir

RecordBatches = Iterator[pa.RecordBatch]
# Task output: zero or more batches, each with one array per result column.
WorkerResults = Iterable[Sequence[object]]

_SLICE_BYTES = 2 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame, func: Callable[[RecordBatches], WorkerResults], schema: str
) -> DataFrame:
    """Call ``func`` once per partition, with that partition's Arrow batches."""
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: RecordBatches) -> RecordBatches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], WorkerResults],
    schema: str,
    num_groups: int,
) -> DataFrame:
    """Call ``func`` once per group. The keys must be integers and must keep each group small.

    Many groups share an Arrow batch, so tiny groups are cheap. The task count is based on the ``num_groups``
    estimate rather than data size, since a few narrow rows can be expensive to process.
    """

    def split_by_key(batches: RecordBatches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries, batch.num_rows]):
                yield tuple(key_values[start]), batch[start:stop]

    def process_groups(batches: RecordBatches) -> WorkerResults:
        for _, slices in groupby(split_by_key(batches), key=lambda item: item[0]):
            yield from func(pa.concat_batches([batch for _, batch in slices]))

    num_partitions = max(1, min(num_groups, get_shuffle_partitions(df.sparkSession)))
    return map_batches(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
        process_groups,
        schema,
    )


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF. The other columns stay in the JVM."""
    _distribute_package(docs.sparkSession)

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(run, result_type)("text")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str] = ("text",)
) -> RecordBatches:
    """Split batches on row boundaries so each slice has at most 2 MiB of text, excluding its last row."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        boundaries = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES)) + 1
        )
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield batch[start:stop]


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive that Spark already distributes."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    fs, zip_path = resolve_hadoop_path(
        spark, f"{create_session_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    )
    stream = fs.create(zip_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toUri().toString())
