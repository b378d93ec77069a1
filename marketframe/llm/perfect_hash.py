"""A minimal perfect hash: it gives each of n known keys its own number from 0 to n - 1, in some 4 bits a key.

Keys go through a series of bit tables. At each level the keys that land on a
bit alone own it, and the others move on to the next, smaller one. A key's number
is the count of owned bits before its own. Keys that are not among the known ones
get any number or -1, so whoever stores something by number must be able to tell.
"""

from __future__ import annotations

import numpy as np


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], bytes]:
    """The size of each level's table and all their bits, for distinct 64-bit keys."""
    sizes, tables = [], []
    while len(keys):
        size = 8 * -(-2 * len(keys) // 8)
        places = _places(keys, len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        sizes.append(size)
        tables.append(np.packbits(alone))
        keys = keys[~alone[places]]
    return sizes, b"".join(table.tobytes() for table in tables)


def numbers(keys: np.ndarray, sizes: list[int], tables: bytes) -> np.ndarray:
    """The number of each key, or -1."""
    owned = np.unpackbits(np.frombuffer(tables, np.uint8)).astype(bool)
    before = np.cumsum(owned) - 1
    found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        places = start + _places(keys[left], level, size)
        hit = owned[places]
        found[left[hit]] = before[places[hit]]
        left, start = left[~hit], start + size
    return found
