"""NumPy building blocks for work inside tasks: ragged arrays, hashing and a vectorised hash map."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 over the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins, and where the last one ends."""
    boundary = np.ones(len(values) + 1, bool)
    boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(boundary)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the bytes of ``values`` from one offset to the next."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], content]
    )


class IntHashMap:
    """An open-addressing hash map from 64-bit keys to non-negative integers, read and written an array at a time."""

    ABSENT = -1

    def __init__(self) -> None:
        self._clear(bits=16)

    def __len__(self) -> int:
        return self._size

    def _clear(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._entries = np.full((1 << bits, 2), self.ABSENT, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - self._bits)).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``ABSENT``."""
        slots = self._home(keys)
        found = self._entries.take(slots, axis=0)
        values = found[:, 1].copy()
        probing = np.flatnonzero(found[:, 0] != keys)
        distance = 0
        while len(probing := probing[values[probing] != self.ABSENT]):
            distance += 1
            found = self._entries.take(slots[probing] + distance, axis=0, mode="wrap")
            values[probing] = found[:, 1]
            probing = probing[found[:, 0] != keys[probing]]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that the map does not hold yet."""
        if 2 * (self._size + len(keys)) > len(self._entries):
            held = self._entries[self._entries[:, 1] != self.ABSENT]
            self._clear(bits=(2 * (self._size + len(keys))).bit_length())
            self.add(held[:, 0], held[:, 1])
        self._size += len(keys)
        slots = self._home(keys)
        while len(keys):
            free = self._entries[slots, 1] == self.ABSENT
            self._entries[slots[free], 0] = keys[free]
            won = free & (self._entries[slots, 0] == keys)
            self._entries[slots[won], 1] = values[won]
            keys = keys[~won]
            values = values[~won]
            slots = (slots[~won] + 1) % len(self._entries)
