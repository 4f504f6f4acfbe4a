"""Vectorized word tokenization and hashing for batches of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgermart.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    flatten_bytes,
    mix64,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SPACE = ord(" ")
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word ``starts`` and ``lengths`` in the UTF-8 ``data`` buffer; ``counts`` holds the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(mix64(self.prefixes(8)) + self.lengths.astype(np.uint64))
        long_words = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_words] - 1) // 8
        parent_indices, block_indices = enumerate_lists(extra_block_counts)
        word_ids = long_words[parent_indices]
        offsets = 8 * (block_indices + 1)
        blocks = self._read(
            self.starts[word_ids] + offsets,
            np.minimum(self.lengths[word_ids] - offsets, 8),
        )
        block_hashes = mix64(mix64(blocks) - offsets.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
        )
        return hashes

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[offsets] & _BYTE_MASKS[sizes]


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on whitespace and return the word spans in order. Null texts produce no words."""
    content, offsets = flatten_bytes(texts)
    data = np.insert(content, np.append(offsets, [len(content)] * 8), _SPACE)
    is_space = (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return WordSpans(
        data,
        starts,
        ends - starts,
        np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))),
    )
