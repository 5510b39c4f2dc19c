"""Minimal perfect hashing of 64-bit keys using hash-and-displace (Belazzougui et al., 2009).

Keys are hashed into small buckets. Each bucket has a pilot, a seed that maps its keys to slots
without collisions, so ``n`` keys fill exactly ``n`` slots and a lookup reads a single pilot.
"""

from __future__ import annotations

import numpy as np

from reelkeep.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

PILOT_TYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (mix64(keys.view(np.uint64)) % bucket_count(key_count)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot. A negative pilot directly encodes a single-key bucket's slot."""
    hashed = (
        mix64(keys.view(np.uint64) + (pilots.astype(np.uint64) + 1) * GOLDEN_GAMMA)
        % key_count
    )
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys, processing buckets in batches of equal size, largest first."""
    key_count = len(keys)
    if not np.diff(np.sort(keys)).all():
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, key_count)
    sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    grouped_keys = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(key_count, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            bucket_keys = grouped_keys[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], key_count)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = ((slot_counts[inverse] == 1) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
