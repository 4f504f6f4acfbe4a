"""Word shingle sets, MinHash signatures and parity sketches for a batch of texts. Shingles are stored as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermart.llm.arrays import sizes_to_offsets, mix64
from ledgermart.llm.words import split_words

_SKETCH_BITS_PER_SHINGLE = 4
_SKETCH_BITS_RANGE = 1 << 9, 1 << 17


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.counts), shingle_size), 0
    )
    shingles = np.zeros(max(0, len(padded) - shingle_size), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    starts = sizes_to_offsets(words.counts + shingle_size)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def compute_minhash_signatures(
    shingle_sets: Sequence[np.ndarray], num_perm: int
) -> np.ndarray:
    """Return one MinHash row per set, using ``num_perm`` permutations of the odd 32-bit integers. Sets must be non-empty."""
    signatures = np.empty((num_perm, len(shingle_sets)), np.uint32)
    if shingle_sets:
        elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = sizes_to_offsets([len(s) for s in shingle_sets])[:-1]
        multipliers = (
            mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(elements)
        for multiplier, row in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts, out=row
            )
    return signatures.T


def meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Return whether two sets' Jaccard similarity, as a percentage, is at least ``percent``. Empty sets never match."""
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def build_parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit. Its length is a power of two that grows with the set size.

    Shared shingles flip the same bits, so Hamming distance is a lower bound on the size of the symmetric difference
    (Sandes, Teodoro and Melo, "Bitmap filter", 2020). This prunes dissimilar pairs with no false negatives.
    """
    num_bits = int(
        np.clip(
            1 << (_SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length(),
            *_SKETCH_BITS_RANGE,
        )
    )
    flip_counts = np.bincount(
        (shingles >> 32).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flip_counts % 2 == 1).tobytes()


def fold_sketch(sketch: bytes, num_bytes: int) -> np.ndarray:
    """XOR-fold a sketch to ``num_bytes`` bytes, returned as 64-bit words. Equivalent to building it at that size."""
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, num_bytes // 8)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
