"""A hash table from 64-bit keys to integers that looks up whole arrays at once."""

from __future__ import annotations

import numpy as np

_EMPTY = np.uint64(2**64 - 1)  # also not allowed as a key


class Lookup:
    """Open addressing with linear probing; ``get`` gives -1 for unknown keys."""

    def __init__(self, slots: int = 1 << 12):
        self._clear(slots)

    def _clear(self, slots: int) -> None:
        self._shift = np.uint64(64 - int(slots).bit_length() + 1)
        self._last = slots - 1
        self._keys = np.full(slots, _EMPTY, np.uint64)
        self._values = np.full(slots, -1, np.int32)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are distinct and not yet there."""
        if (self._size + len(keys)) * 3 > self._last * 2:
            held = self._keys != _EMPTY
            keys, values = np.concatenate([self._keys[held], keys]), np.concatenate([self._values[held], values])
            self._clear(1 << (len(keys) * 2).bit_length())
        self._size += len(keys)
        at = self._slot(keys)
        while len(keys):
            free = self._keys[at] == _EMPTY
            self._keys[at[free]] = keys[free]  # of several for one slot, one stays
            placed = self._keys[at] == keys
            self._values[at[placed]] = values[placed]
            rest = ~placed
            keys, values, at = keys[rest], values[rest], (at[rest] + 1) & self._last

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = self._slot(keys)
        held = self._keys[at]
        out = np.where(held == keys, self._values[at], np.int32(-1))
        rest = np.flatnonzero((held != keys) & (held != _EMPTY))
        while len(rest):
            at_rest = (at[rest] + 1) & self._last
            at[rest] = at_rest
            held, wanted = self._keys[at_rest], keys[rest]
            found = held == wanted
            out[rest[found]] = self._values[at_rest[found]]
            rest = rest[~found & (held != _EMPTY)]
        return out
