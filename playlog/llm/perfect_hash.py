"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa

from playlog.llm.arrays import salt_hashes, hash_strings


def _hash_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n distinct strings to slots 0 to n - 1 without collisions. Unknown strings map to an arbitrary slot.

    Keys are hashed into n buckets. A bucket with multiple keys stores a salt that maps them all to free slots.
    A bucket with a single key stores the bitwise complement of its slot.
    """

    def __init__(self, keys: pa.Array):
        hashes, size = hash_strings(keys), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("a perfect hash needs at least one key, and distinct ones")
        buckets = _hash_to_range(hashes, size)
        bucket_sizes = np.bincount(buckets)[buckets]
        self._salts = np.zeros(size, np.int32)
        occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            for salt in count(1):
                slots = _hash_to_range(salt_hashes(hashes[pending], salt), size)
                collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
                retry = np.isin(buckets[pending], buckets[pending[collisions]])
                self._salts[buckets[pending]] = salt
                occupied[slots[~retry]] = True
                pending = pending[retry]
                if not len(pending):
                    break
        self._salts[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot index of each string."""
        hashes = hash_strings(strings)
        size = len(self._salts)
        salts = self._salts[_hash_to_range(hashes, size)]
        return np.where(
            salts < 0, ~salts, _hash_to_range(salt_hashes(hashes, salts), size)
        )
