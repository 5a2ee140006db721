"""A minimal perfect hash over 128-bit keys: n keys, n places, a few bits a key.

Level by level, the keys left are dealt to twice as many slots. A key that is
alone in its slot sets the slot's bit; all others go on to the next level. A
key's place is the number of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = first ^ second * np.uint64(2 * level + 1)
    for _ in range(2):
        mixed = (mixed ^ mixed >> np.uint64(32)) * _MULTIPLIER
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Bits of all levels in 64-bit words, and how many slots each level has."""

    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        """The hash of distinct keys, each given as two unsigned 64-bit halves."""
        levels, sizes = [np.zeros(0, bool)], []
        while len(first):
            sizes.append(2 * len(first))
            slots = _slots(first, second, len(sizes) - 1, sizes[-1])
            alone = np.bincount(slots, minlength=sizes[-1]) == 1
            levels.append(alone)
            first, second = first[~alone[slots]], second[~alone[slots]]
        bits = np.concatenate(levels)
        packed = np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little")
        return cls(packed.view("<u8"), np.array(sizes, np.int64))

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of every key; a key that wasn't given has any place, or -1."""
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        places, left, start = np.full(len(first), -1), np.arange(len(first)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + _slots(first[left], second[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            places[left[hit]] = (before[at >> 6] + np.bitwise_count(lower))[hit]
            left, start = left[~hit], start + size
        return places
