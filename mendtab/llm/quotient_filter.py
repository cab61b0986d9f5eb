"""Counting quotient filters for runs of up to three 64-bit word ids.

A run (a, b, c) is permuted so that its first number looks random, and can be permuted back. The high
bits of that number, the quotient, are the slot of an entry; all other bits, the remainder, are stored.
No two runs share an entry, so counts are exact. Entries lie in the order of their slots: filters merge
in one pass, and a filter is cut into shards by ranges of slots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mendtab.llm.columns import scramble

#: Counts from here on are kept apart from the one-byte counters.
_LARGE = 255


def permute(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The first number of permuted runs; with b and c it gives a back. Applied twice, it changes nothing."""
    return a ^ scramble(b ^ scramble(c))


@dataclass
class QuotientFilter:
    """Permuted runs in ascending order of their first number, with their counts."""

    first: np.ndarray
    b: np.ndarray
    c: np.ndarray
    count: np.ndarray

    @classmethod
    def of_runs(cls, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> QuotientFilter:
        return cls(permute(a, b, c), b, c, np.ones(len(a), np.int64)).merged()

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls(*(np.concatenate([getattr(f, x) for f in filters]) for x in ("first", "b", "c", "count"))).merged()

    def merged(self) -> QuotientFilter:
        """Entries in order, with the counts of equal runs added up."""
        order = np.argsort(self.first, kind="stable")
        first, b, c = self.first[order], self.b[order], self.c[order]
        same_slot = first[1:] == first[:-1]
        if (same_slot & ((b[1:] != b[:-1]) | (c[1:] != c[:-1]))).any():  # different runs, equal first numbers
            order = np.lexsort((self.c, self.b, self.first))
            first, b, c = self.first[order], self.b[order], self.c[order]
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])
        begin = np.flatnonzero(new)
        count = np.add.reduceat(self.count[order], begin) if len(begin) else self.count[:0]
        return QuotientFilter(first[begin], b[begin], c[begin], count)

    def __len__(self) -> int:
        return len(self.first)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return permute(self.first, self.b, self.c), self.b, self.c

    def where(self, chosen: np.ndarray | slice) -> QuotientFilter:
        return QuotientFilter(self.first[chosen], self.b[chosen], self.c[chosen], self.count[chosen])

    def shards(self, n: int) -> list[QuotientFilter]:
        """``n`` filters of consecutive slots."""
        limits = np.array([(k << 64) // n for k in range(1, n)], np.uint64)
        cuts = [0, *np.searchsorted(self.first, limits).tolist(), len(self)]
        return [self.where(slice(a, b)) for a, b in zip(cuts, cuts[1:])]

    def to_bytes(self) -> bytes:
        """Slots as one bit for each entry and each slot, then remainders and counters.

        The number of slots follows that of entries, in whole bytes of the quotient.
        """
        size = 1 + sum(len(self) >= 1 << k for k in (12, 20))
        quotient = (self.first >> np.uint64(64 - 8 * size)).astype(np.int64)
        filled = np.zeros(len(self) + (1 << 8 * size), bool)
        filled[quotient + np.arange(len(self))] = True
        triples = bool(self.c.any())
        large = np.flatnonzero(self.count >= _LARGE)
        parts = [np.array([len(self), size, triples, len(large)], np.int64), np.packbits(filled),
                 self.first.view(np.uint8).reshape(-1, 8)[:, :8 - size], self.b, *[self.c] * triples,
                 np.minimum(self.count, _LARGE).astype(np.uint8), large, self.count[large]]
        return b"".join(x.tobytes() for x in parts)

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> QuotientFilter:
        n, size, triples, n_large = np.frombuffer(data, np.int64, 4).tolist()
        at = 32

        def take(count: int, dtype: type) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, dtype, count, at)
            at += out.nbytes
            return out

        slots = n + (1 << 8 * size)
        filled = np.flatnonzero(np.unpackbits(take(-(-slots // 8), np.uint8), count=slots))
        first = np.zeros((n, 8), np.uint8)
        first[:, :8 - size] = take(n * (8 - size), np.uint8).reshape(n, 8 - size)
        first = first.view(np.uint64).ravel() | (filled - np.arange(n)).astype(np.uint64) << np.uint64(64 - 8 * size)
        b = take(n, np.uint64)
        c = take(n, np.uint64) if triples else np.zeros(n, np.uint64)
        count = take(n, np.uint8).astype(np.int64)
        large = take(n_large, np.int64)
        count[large] = take(n_large, np.int64)
        return cls(first, b, c, count)
