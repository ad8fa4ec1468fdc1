"""A cuckoo filter over 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each digest is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived
from the other and the fingerprint, so a fingerprint can be relocated or removed without its digest.
All operations are vectorized over arrays of digests.
"""

from __future__ import annotations

import numpy as np

from tickloom.llm.words import splitmix64

BUCKET_SLOTS = 4
_MAX_EVICTIONS = 200


class CuckooFilter:
    """Approximate membership filter with no false negatives and about 1 false positive in 8,000."""

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots.reshape(-1, BUCKET_SLOTS)

    @classmethod
    def holding(cls, digests: np.ndarray, n_buckets: int = 1) -> CuckooFilter:
        """Build a filter from digests, doubling ``n_buckets`` (a power of two) until they fit."""
        while True:
            cuckoo_filter = cls(np.zeros(n_buckets * BUCKET_SLOTS, "<u2"))
            if cuckoo_filter.insert(digests):
                return cuckoo_filter
            n_buckets *= 2

    def _bucket(self, values: np.ndarray) -> np.ndarray:
        return (splitmix64(values, 1) % len(self.slots)).astype(np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = (splitmix64(digests, 2) % 0xFFFF + 1).astype(np.uint16)
        primary = self._bucket(digests)
        return fingerprints, primary, primary ^ self._bucket(fingerprints)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return self.slots[buckets] == fingerprints[:, None]

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the digests that may be present."""
        fingerprints, primary, alternate = self._places(digests)
        return (
            self._holds(primary, fingerprints) | self._holds(alternate, fingerprints)
        ).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Insert digests. Return False on overflow, which loses entries and requires a rebuild."""
        if len(digests) > np.count_nonzero(self.slots == 0):
            return False
        fingerprints, buckets, _ = self._places(digests)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket per iteration, evicting another if no slot is free.
            targets, insert_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            eviction_slots = rng.integers(BUCKET_SLOTS, size=len(targets))
            slot_idx = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            evicted = self.slots[targets, slot_idx]
            self.slots[targets, slot_idx] = fingerprints[insert_idx]
            fingerprints[insert_idx], buckets[insert_idx] = (
                evicted,
                targets ^ self._bucket(evicted),
            )
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                buckets[fingerprints > 0],
            )
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Delete inserted digests, preserving others with the same fingerprint and buckets."""
        fingerprints, primary, alternate = self._places(digests)
        while len(fingerprints):
            buckets = np.where(
                self._holds(primary, fingerprints).any(axis=1), primary, alternate
            )
            matches = self._holds(buckets, fingerprints)
            if not matches.any(axis=1).all():
                raise KeyError("a digest that was never inserted can't be deleted")
            _, delete_idx = np.unique(buckets, return_index=True)
            self.slots[buckets[delete_idx], matches[delete_idx].argmax(axis=1)] = 0
            fingerprints, primary, alternate = (
                np.delete(arr, delete_idx) for arr in (fingerprints, primary, alternate)
            )
