"""A cuckoo filter: a compact set of 64-bit keys that also supports deletion.

Each key leaves a 32-bit mark in one of two buckets of four slots. A lookup of a stored key always
succeeds; another key is taken for a stored one about once in 500 million lookups.
"""

from __future__ import annotations

import numpy as np

from mendtab.llm.columns import scramble

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Marks of keys in ``table``, an array of buckets by slots; 0 is a free slot."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct ``keys``, grown until all of them fit."""
        buckets = 1 << max(1, int(len(keys) / (0.8 * SLOTS)).bit_length())
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint32))
            if made.insert(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marks of keys and their two buckets; either bucket follows from the other and the mark."""
        mixed = scramble(keys.astype(np.uint64))
        mark = np.maximum(mixed >> np.uint64(32), np.uint64(1)).astype(np.uint32)
        one = (mixed & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, one, self._other(one, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (scramble(mark.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(keys)
        return ((self.table[one] == mark[:, None]) | (self.table[two] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys that aren't stored yet; False if one finds no room, after which the filter is void."""
        mark, one, two = self._places(keys)
        for m, places in zip(mark, zip(one.tolist(), two.tolist(), strict=True), strict=True):
            if not self._put(m, places):
                return False
        return True

    def _put(self, mark: np.uint32, places: tuple[int, int]) -> bool:
        for place in places:
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        place = places[1]
        for move in range(MAX_MOVES):  # push out a mark, which goes to its other bucket
            slot = move % SLOTS
            self.table[place, slot], mark = mark, self.table[place, slot]
            place = int(self._other(np.array([place]), np.array([mark]))[0])
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that are stored."""
        mark, one, two = self._places(keys)
        for m, places in zip(mark, zip(one.tolist(), two.tolist(), strict=True), strict=True):
            for place in places:
                held = np.flatnonzero(self.table[place] == m)
                if len(held):
                    self.table[place, held[0]] = 0
                    break
