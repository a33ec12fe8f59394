"""A minimal perfect hash of a set of 64-bit keys, about three bits a key.

Keys that are alone in a cell of a level's bit table get that bit; the others go
on to the next, smaller level. A key's slot is the number of set bits before its
own, so slots run from 0 to the number of keys less one.
"""

from __future__ import annotations

import numpy as np

from lendlake.llm.words import mix


def _cell(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots for the distinct keys it was built from."""

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes, self.bits = [int(s) for s in sizes], bits
        self._set = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(self.sizes)).astype(bool)
        self._before = np.cumsum(self._set) - self._set

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, levels, rest = [], [], keys.astype(np.uint64)
        while len(rest):
            size = max(8, 2 * len(rest))
            at = _cell(rest, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[at]]
        return cls(sizes, np.packbits(np.concatenate(levels)).tobytes() if levels else b"")

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. Another key gets some slot or -1."""
        keys = keys.astype(np.uint64)
        found, start, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = start + _cell(keys[open_], level, size)
            hit = self._set[at]
            found[open_[hit]] = self._before[at[hit]]
            open_, start = open_[~hit], start + size
        return found
