"""A minimal perfect hash function over a set of integers, held in flat arrays.

Each level hashes the keys that are left into twice as many places. Keys that get a place of
their own keep it, and the others go on to the next level. A key's number is the count of
taken places before its own, so n keys get the numbers 0 to n - 1 at about four bits each.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = 0x9E3779B97F4A7C15
_MOST_LEVELS = 64


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where ``level`` puts the keys, among ``size`` places."""
    mixed = keys.astype(np.uint64) + np.uint64(_GOLDEN * (level + 1) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers 0 to n - 1 for the n distinct keys it was built from; any number or -1 for others."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes = sizes
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct unsigned integers."""
        sizes, words, left = [], [], keys
        while len(left):
            if len(sizes) == _MOST_LEVELS:
                raise ValueError("keys must be distinct")
            size = -(-2 * len(left) // 64) * 64
            places = _places(left, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[places]]
        return cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(0, "<u8"))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, waiting, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = _places(keys[waiting], level, size) + start
            word, bit = self.words[places >> 6], (places & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[waiting[taken]] = (self.before[places >> 6] + lower)[taken]
            waiting, start = waiting[~taken], start + size
        return found

    def to_bytes(self) -> bytes:
        return np.array([len(self.sizes), *self.sizes], "<i8").tobytes() + self.words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        levels = int(np.frombuffer(data, "<i8", 1)[0])
        return cls(np.frombuffer(data, "<i8", levels, 8), np.frombuffer(data, "<u8", offset=8 * (levels + 1)))
