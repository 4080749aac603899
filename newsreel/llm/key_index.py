"""A minimal perfect hash index from document keys to places in a file.

Keys are 64-bit hashes.  Each level hashes the keys that are left into a bit
array; a key that is alone in its place gets that bit, the others go on to
the next level.  The number of bits before a key's bit is its slot, so n keys
fill exactly n slots and a look-up touches one bit per level.  A second hash
per document, its fingerprint, tells keys that were never stored.
"""

from __future__ import annotations

import io

import numpy as np


def spread(keys: np.ndarray, level: int) -> np.ndarray:
    """Another 64-bit hash of each key for each level."""
    x = keys.view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """``keys`` and ``prints`` (int64) belong to documents 0, 1, 2, ...

    Several documents may share a key; a look-up finds them all.
    """

    def __init__(self, levels: list[np.ndarray], members: np.ndarray, first: np.ndarray, prints: np.ndarray):
        self.levels, self.members, self.first, self.prints = levels, members, first, prints
        self.sizes = [len(bits) * 64 for bits in levels]
        self.before = []  # slots before each word of each level
        total = 0
        for bits in levels:
            ones = np.cumsum(np.bitwise_count(bits).astype(np.int64))
            self.before.append(total + np.append(0, ones)[:-1])
            total += int(ones[-1])

    @classmethod
    def build(cls, keys: np.ndarray, prints: np.ndarray) -> KeyIndex:
        distinct = np.unique(keys)
        levels, left = [], distinct
        while len(left):
            words = len(left) * 2 // 64 + 1
            at = spread(left, len(levels)) % np.uint64(words * 64)
            alone = np.bincount(at.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at.astype(np.int64)]]
        index = cls(levels, np.zeros(0, np.int64), np.zeros(0, np.int64), prints)
        slots = index.slots(keys)
        index.members = np.argsort(slots, kind="stable")
        index.first = np.searchsorted(slots[index.members], np.arange(len(distinct) + 1))
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or the slot of another key for unknown ones."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = spread(keys[left], level) % np.uint64(self.sizes[level])
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (bits[word] >> bit & np.uint64(1)).astype(bool)
            below = bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[left[hit]] = before[word[hit]] + np.bitwise_count(below)
            left = left[~hit]
        return out

    def find(self, keys: np.ndarray, prints: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """The document with each key and fingerprint, or -1.

        ``copies`` says which one, from 0 on, where several documents have both.
        """
        slots = self.slots(keys)
        known = slots >= 0
        out = np.full(len(keys), -1, np.int64)
        start = self.first[slots[known]]
        size = self.first[slots[known] + 1] - start
        single = (size == 1) & (copies[known] == 0)
        rows = np.flatnonzero(known)
        found = self.members[start]
        right = single & (self.prints[found] == prints[rows])
        out[rows[right]] = found[right]
        for i in np.flatnonzero(size > 1):  # repeated keys, or keys whose hashes are equal
            own = self.members[start[i]:start[i] + size[i]]
            own = own[self.prints[own] == prints[rows[i]]]
            if copies[rows[i]] < len(own):
                out[rows[i]] = own[copies[rows[i]]]
        return out

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, members=self.members, first=self.first, prints=self.prints,
                 **{f"level{i}": bits for i, bits in enumerate(self.levels)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        stored = np.load(io.BytesIO(data))
        levels = [stored[f"level{i}"] for i in range(len(stored.files) - 3)]
        return cls(levels, stored["members"], stored["first"], stored["prints"])
