"""Minimal perfect hashing of 64-bit keys: each key of a fixed set gets its own place from 0 to n - 1."""

from __future__ import annotations

import numpy as np

from shopfloor.llm.words import mix

#: Bits of a level for each key that it is offered.
SLOTS_PER_KEY = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit maps, one a level, for distinct keys.

    A key takes its slot in the first level where no other key wants that slot;
    the others go on to the next level.
    """
    levels, level = [], 0
    while len(keys):
        size = -(-SLOTS_PER_KEY * len(keys) // 8) * 8
        slots = _slots(keys, level, size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(np.packbits(alone))
        keys, level = keys[~alone[slots]], level + 1
    return levels


def places(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's place; a key outside the set gets some place or -1, so compare a fingerprint."""
    out = np.full(len(keys), -1, dtype=np.int64)
    left, before = np.arange(len(keys)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(packed)
        slots = _slots(keys[left], level, len(bits))
        found = bits[slots] == 1
        out[left[found]] = before + np.cumsum(bits, dtype=np.int64)[slots[found]] - 1
        before += int(bits.sum())
        left = left[~found]
    return out
