"""A minimal perfect hash over a fixed set of distinct 128-bit keys."""

from __future__ import annotations

import numpy as np

SLOTS_PER_KEY = 2


def slots_of(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot below ``size`` for each key, mixed anew for each level."""
    with np.errstate(over="ignore"):
        x = high + low * np.uint64(2 * level + 1) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return ((x ^ x >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of ``n`` distinct keys its own number from 0 to ``n`` - 1.

    Level by level, keys that fall alone on a slot keep it and the others move
    on; a key's number is how many taken slots come before its own.  About three
    bits per key are stored.  A foreign key gets -1 or the number of some key,
    so callers compare a fingerprint stored under that number.
    """

    def __init__(self, levels: list[bytes]):
        self.levels = levels
        self.taken = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in levels]
        first = np.cumsum([0] + [int(taken.sum()) for taken in self.taken])
        self.numbers = [np.cumsum(taken) - 1 + start for taken, start in zip(self.taken, first)]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while len(high):
            size = 8 * (SLOTS_PER_KEY * len(high) // 8 + 1)
            slots = slots_of(high, low, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            high, low = high[~alone[slots]], low[~alone[slots]]
        return cls(levels)

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, (taken, numbers) in enumerate(zip(self.taken, self.numbers)):
            slots = slots_of(high[left], low[left], level, len(taken))
            hit = taken[slots]
            found[left[hit]] = numbers[slots[hit]]
            left = left[~hit]
        return found
