"""A read-only map from 64-bit keys to numbers that numpy looks up in bulk."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray) -> np.ndarray:
    h = keys * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


class HashTable:
    """Open addressing with linear probing, at most half full."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys = keys.astype(np.uint64)
        size = 1 << max(4, int(2 * len(keys)).bit_length())
        self.mask = np.uint64(size - 1)
        self.keys, self.values = np.zeros(size, np.uint64), np.zeros(size, values.dtype)
        self.used = np.zeros(size, bool)
        left, at = np.arange(len(keys)), _mixed(keys) & self.mask
        while len(left):
            slots, first = np.unique(at[left], return_index=True)
            free = ~self.used[slots]
            slots, placed = slots[free], left[first[free]]
            self.keys[slots], self.values[slots], self.used[slots] = keys[placed], values[placed], True
            waits = np.ones(len(keys), bool)
            waits[placed] = False
            left = left[waits[left]]
            at[left] = (at[left] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the keys, and which keys there are; an absent key has value 0."""
        at = _mixed(keys) & self.mask
        found = (self.keys[at] == keys) & self.used[at]
        values = self.values[at]
        open_ = np.flatnonzero(~found & self.used[at])
        values[~found] = 0
        slot = at[open_]
        while len(open_):
            slot = (slot + np.uint64(1)) & self.mask
            used, same = self.used[slot], self.keys[slot] == keys[open_]
            hit = used & same
            values[open_[hit]], found[open_[hit]] = self.values[slot[hit]], True
            more = used & ~same
            open_, slot = open_[more], slot[more]
        return values, found
