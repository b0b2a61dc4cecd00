"""A minimal perfect hash function using about three bits per key (Limasset et al., SEA 2017).

Keys are hashed into a bit array. Keys that do not collide set their cell's bit, and colliding keys
are rehashed into the next, smaller level. A key's slot is its rank: the number of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leafline.llm.batches import mix64

_CELLS_PER_KEY = 1.5


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys, each a row of unsigned 64-bit words, one-to-one onto slots 0 to n - 1."""

    bits: bytes
    level_sizes: list[int]

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = int(len(keys) * _CELLS_PER_KEY) + 8
            cells = _hash_to_cells(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        return cls(
            np.packbits(np.concatenate([np.zeros(0, bool), *levels])).tobytes(),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set maps to -1 or to another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = bits.cumsum() - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            cells = offset + _hash_to_cells(keys[pending], level, size)
            is_set = bits[cells]
            slots[pending[is_set]] = ranks[cells[is_set]]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = mix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        state = mix64(state ^ word)
    return (state % size).astype(np.int64)
