"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

In a DataFrame, ``ids`` is a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgermart.llm.arrays import to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_CHARS = 32
_CHUNKS_PER_CALL = 2048
# Possible leading bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a local tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class CachingEncoder:
    """A tokenizer wrapper that caches repeated words and produces the same ids as encoding each full text.

    A byte-level tokenizer never merges across the start of a space-prefixed word, or from a letter into punctuation.
    Texts are split into chunks at these boundaries, and the ids of short chunks are kept in a bounded cache. For any
    other tokenizer type, texts are not split.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._remembered: dict[str, bytes] = {}
        self._cut_between, self._cut_before = _build_safe_split_tables(
            json.loads(definition)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text. Nulls count as empty."""
        data, text_offsets = flatten_bytes(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = self._cut_between[byte_pairs]
        is_boundary[: len(byte_pairs)] |= self._cut_before[byte_pairs]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = (
            to_binary_array(data, boundaries)
            .cast(pa.large_string())
            .dictionary_encode()
        )
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        id_bytes, chunk_offsets = flatten_bytes(
            pa.array(self._ids_of(unique_chunks), pa.large_binary()).take(
                chunks.indices
            )
        )
        offsets = (
            chunk_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, chunks: list[str]) -> list[bytes]:
        encoded_chunks = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded_chunks) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            if len(self._remembered) > _REMEMBERED_CHUNKS:
                self._remembered.clear()
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [chunks[i] for i in indices], add_special_tokens=False
            )
            for i, encoding in zip(indices, encodings):
                encoded_chunks[i] = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                if len(chunks[i]) <= _MAX_CACHED_CHUNK_CHARS:
                    self._remembered[chunks[i]] = encoded_chunks[i]
        return encoded_chunks


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> CachingEncoder:
    """Return the Python worker's encoder, cached across tasks. Single-threaded by default, as each task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _build_safe_split_tables(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables marking whether a split between, or before, each byte pair preserves the token ids."""
    split_between, split_before = np.zeros((2, 256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    ):
        split_between[
            np.ix_(
                list(string.ascii_letters.encode()),
                list(f"{string.punctuation}\n".encode()),
            )
        ] = True
        split_before[ord(" ")] = True
        split_before[ord(" "), _WHITESPACE_LEAD_BYTES] = False
        for token_bytes in (list(token["content"].encode()) for token in added_tokens):
            split_between[token_bytes[:-1], token_bytes[1:]] = False
            split_before[ord(" "), token_bytes[0]] = False
    return split_between.ravel(), split_before.ravel()
