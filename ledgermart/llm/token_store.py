"""Storage for a corpus as raw token ids, with constant-time lookup by document id.

A store is a directory with the following layout (binary files are little-endian):

- ``shard-N.bin``: the token ids of consecutive documents with no metadata, so it can be memory-mapped. Documents
  are sorted by ascending ``doc_id`` across shards.
- ``index-N.bin``: a minimal perfect hash over the keys whose fingerprint is N modulo the number of index partitions.
  It contains the key count, the pilots, and one slot per key with its fingerprint, shard, offset and length.
- ``shards/``: a Parquet table with the token count of each shard.
- ``manifest.json``: the token id dtype and the number of index partitions. It is written last as a commit marker.

Each task writes to a unique temporary file and renames it on completion, so task failures and retries are safe.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from ledgermart.llm.arrays import to_binary_array, sizes_to_offsets
from ledgermart.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    buckets_of,
    find_pilots,
    slots_of,
)
from ledgermart.llm.tokens import (
    TOKEN_ID_DTYPE,
    task_encoder,
    read_tokenizer_definition,
)
from ledgermart.llm.workers import (
    RecordBatches,
    WorkerResults,
    map_batches,
    map_groups,
    slice_text_batches,
)
from ledgermart.sources.files import (
    create_text_file,
    resolve_hadoop_path,
    has_glob_match,
    qualify_path,
)
from ledgermart.sources.scratch import scratch_space

_COUNT_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
_DOC_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
# The seed used by Spark's xxhash64. The hash is bijective on 64-bit integers, so fingerprints never collide.
_FINGERPRINT_SEED = 42
_TOKENS_PER_READ = 1 << 20
_SHARD_BOUND_CHARS = 64


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing store. ``folder`` is an absolute path or URI accessible to both Spark and Arrow."""

    folder: str
    id_type: str
    index_parts: int
    n_tokens: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open a store from its manifest. Does not require a SparkSession."""
        with _open_file(folder, "manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Uses four small reads at any store size, without Spark."""
        key = xxhash.xxh64_intdigest(
            int(doc_id).to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
        )
        keys = np.array([key], np.uint64)
        with _open_file(
            self.folder, _index_file_name(keys.view(np.int64)[0] % self.index_parts)
        ) as index_file:
            num_keys = int(_read_values(index_file, _COUNT_DTYPE, 0, 1)[0])
            if not num_keys:
                return None
            pilots = _read_values(
                index_file,
                PILOT_TYPE,
                buckets_of(keys, num_keys)[0],
                1,
                _COUNT_DTYPE.itemsize,
            )
            slot = _read_values(
                index_file,
                _SLOT_DTYPE,
                slots_of(keys, pilots, num_keys)[0],
                1,
                _slot_table_offset(num_keys),
            )[0]
        if slot["fingerprint"] != key:
            return None
        return self._read_ids(slot["shard"], slot["offset"], slot["n_tokens"])

    def read(self, keys: DataFrame) -> DataFrame:
        """Return ``start`` (global token offset), ``n_tokens`` and ``ids`` for each distinct ``doc_id`` found in the store.

        Keys are shuffled by index partition and then by shard block, so each partition and block is read only once.
        """
        lookup_keys = _with_index_partition(
            keys.select("doc_id").dropna().distinct(), self.index_parts
        )
        locations = map_groups(
            lookup_keys, ["part"], self._look_up, _DOC_LOCATION_SCHEMA, self.index_parts
        )
        shards = keys.sparkSession.read.parquet(f"{self.folder}/shards")
        shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        # Small enough to broadcast: one row per task that wrote the store.
        shard_starts = broadcast(
            shards.select("shard", shard_offset.alias("shard_start"))
        )
        blocks = locations.join(shard_starts, "shard").withColumn(
            "stretch", expr(f"offset div {_TOKENS_PER_READ}")
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        num_blocks = math.ceil(self.n_tokens / _TOKENS_PER_READ)
        return map_groups(
            blocks, ["shard", "stretch"], self._read_stretch, schema, num_blocks
        )

    def _look_up(self, keys: pa.RecordBatch) -> WorkerResults:
        with _open_file(
            self.folder, _index_file_name(keys["part"][0].as_py())
        ) as index_file:
            num_keys = int(_read_values(index_file, _COUNT_DTYPE, 0, 1)[0])
            if not num_keys:
                return
            pilots = _read_values(
                index_file, PILOT_TYPE, 0, bucket_count(num_keys), _COUNT_DTYPE.itemsize
            )
            slots = _read_values(
                index_file, _SLOT_DTYPE, 0, num_keys, _slot_table_offset(num_keys)
            )
        fingerprints = keys["fingerprint"].to_numpy().view(np.uint64)
        candidates = slots[
            slots_of(fingerprints, pilots[buckets_of(fingerprints, num_keys)], num_keys)
        ]
        is_stored = candidates["fingerprint"] == fingerprints
        yield keys["doc_id"].filter(is_stored), *(
            candidates[name][is_stored] for name in ("shard", "offset", "n_tokens")
        )

    def _read_stretch(self, locations: pa.RecordBatch) -> WorkerResults:
        offsets = locations["offset"].to_numpy()
        lengths = locations["n_tokens"].to_numpy()
        min_offset = offsets.min()
        block = self._read_ids(
            locations["shard"][0].as_py(),
            min_offset,
            (offsets + lengths).max() - min_offset,
        )
        ids = np.concatenate(
            [
                block[start : start + length]
                for start, length in zip(offsets - min_offset, lengths)
            ]
        )
        starts = locations["shard_start"].to_numpy() + offsets
        yield locations["doc_id"], starts, lengths, to_binary_array(
            ids.astype(TOKEN_ID_DTYPE), sizes_to_offsets(lengths)
        )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        with _open_file(self.folder, _shard_file_name(shard)) as shard_file:
            return _read_values(shard_file, np.dtype(self.id_type), offset, count)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    part_keys: int = 100_000,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write a store to a new or empty directory on shared storage.

    Token ids use two bytes if the vocabulary fits, otherwise four. Each index partition holds about ``part_keys`` keys.

    Null or empty text is encoded as just ``end_id``. All rows are written: rows with the same ``doc_id`` are sorted
    by text and the index points to the first, while rows with a null ``doc_id`` come last and are not indexed. Empty
    input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = _create_directory(spark, folder)
    definition = read_tokenizer_definition(tokenizer_path)
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    write_shard = partial(
        _write_shard,
        folder=folder,
        definition=broadcast_definition,
        end_id=end_id,
        id_type=id_type,
    )

    id_order = asc_nulls_last("doc_id")
    # Partitioning on a text prefix preserves the sort order and lets a skewed or null id span multiple shards.
    shards = docs.select("doc_id", "text").repartitionByRange(
        id_order, substring("text", 1, _SHARD_BOUND_CHARS)
    )
    sorted_docs = shards.sortWithinPartitions(id_order, "text")
    with scratch_space(spark) as save:
        locations = save(map_batches(sorted_docs, write_shard, _DOC_LOCATION_SCHEMA))
        locations.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).coalesce(
            1
        ).write.parquet(f"{folder}/shards")
        num_keyed_rows, n_tokens = locations.agg(
            F.count("doc_id"), F.sum("n_tokens")
        ).first()
        index_parts = max(1, math.ceil(num_keyed_rows / part_keys))
        _write_index(locations, folder, index_parts)
    manifest = {
        "id_type": id_type,
        "index_parts": index_parts,
        "n_tokens": n_tokens or 0,
    }
    create_text_file(spark, f"{folder}/manifest.json", json.dumps(manifest))
    return TokenStore(folder, **manifest)


def _write_shard(
    batches: RecordBatches,
    folder: str,
    definition: Broadcast,
    end_id: int,
    id_type: str,
) -> WorkerResults:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _create_file(folder, _shard_file_name(shard)) as shard_file:
        for batch in slice_text_batches(chain([first_batch], batches)):
            ids, offsets = task_encoder(definition.value).encode(batch["text"], end_id)
            shard_file.write(ids.astype(id_type).tobytes())
            yield batch["doc_id"], np.full(
                batch.num_rows, shard
            ), tokens_written + offsets[:-1], np.diff(offsets)
            tokens_written += len(ids)


def _write_index(locations: DataFrame, folder: str, num_partitions: int) -> None:
    def write_partition(entries: pa.RecordBatch) -> WorkerResults:
        partition_id = entries["part"][0].as_py()
        entries = entries.drop_null()
        keys = entries["fingerprint"].to_numpy().view(np.uint64)
        num_keys = entries.num_rows
        pilots = find_pilots(keys)
        slots = np.zeros(num_keys, _SLOT_DTYPE)
        slot_indices = slots_of(keys, pilots[buckets_of(keys, num_keys)], num_keys)
        for name in _SLOT_DTYPE.names:
            slots[name][slot_indices] = entries[name].to_numpy()
        with _create_file(folder, _index_file_name(partition_id)) as index_file:
            index_file.write(
                np.array(num_keys, _COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        yield ([partition_id],)

    first_location = F.min(struct("shard", "offset", "n_tokens")).alias("place")
    entries = (
        locations.dropna()
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "place.*")
    )
    # Add a null placeholder row per partition so that empty partitions still get an index file.
    placeholders = locations.sparkSession.range(num_partitions, numPartitions=1).toDF(
        "part"
    )
    index_rows = _with_index_partition(entries, num_partitions).unionByName(
        placeholders, allowMissingColumns=True
    )
    map_groups(
        index_rows, ["part"], write_partition, "part long", num_partitions
    ).write.format("noop").mode("append").save()


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    fingerprint = xxhash64(col("doc_id").cast("long"))
    return keys.withColumns(
        {"fingerprint": fingerprint, "part": pmod(fingerprint, lit(num_partitions))}
    )


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _index_file_name(partition_id: int) -> str:
    return f"index-{partition_id:07d}.bin"


def _slot_table_offset(num_keys: int) -> int:
    return _COUNT_DTYPE.itemsize + PILOT_TYPE.itemsize * bucket_count(num_keys)


def _read_values(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
        ),
        dtype,
    )


def _create_directory(spark: SparkSession, folder: str) -> str:
    """Create the directory and return its fully qualified path, which resolves identically on every node."""
    if has_glob_match(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def _resolve_arrow_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(
        f"{folder}/{name}".removeprefix("file:").replace("s3a://", "s3://", 1)
    )


def _open_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_arrow_path(folder, name)
    return file_system.open_input_file(path)


@contextmanager
def _create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_arrow_path(folder, name)
    temp_path = f"{path}.{uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)
