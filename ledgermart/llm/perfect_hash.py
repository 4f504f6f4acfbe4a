"""A minimal perfect hash function that maps n distinct 64-bit keys to slots 0 to n - 1 without collisions.

Keys are hashed into buckets with an average size of two. In descending order of size, each bucket is assigned the
first *pilot* that hashes all its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and
compress", 2009). Single-key buckets are assigned the remaining slots, which are encoded as negative pilots.
"""

from __future__ import annotations

import numpy as np

from ledgermart.llm.arrays import sizes_to_offsets, mix64

PILOT_TYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets (one pilot each) for ``num_keys`` keys."""
    return num_keys // 2 + 1


def buckets_of(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket, which is also its index into the pilot array."""
    return (mix64(keys) % bucket_count(num_keys)).astype(np.int64)


def slots_of(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to another key's slot."""
    hashed = mix64(keys + mix64(pilots.astype(np.uint64) + 1)) % num_keys
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket. The search is vectorized across buckets of the same size."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = buckets_of(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_TYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            slots = slots_of(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_keys,
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
