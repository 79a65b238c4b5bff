"""Lookup, sorting and grouping by 64-bit keys within a task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from tallylake.llm.arrays import GOLDEN_RATIO_64


class KeyIndex:
    """Vectorized hash index of distinct keys. Most lookups take one probe; on collision, earlier keys come first."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._first = np.full(1 << bits, -1, np.int32)
        self._next = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys), dtype=np.int32)
        slots = self._slots(self._keys[:-1])
        while len(pending):
            self._next[pending] = self._first[slots]
            self._first[slots] = pending
            collisions = np.flatnonzero(self._first[slots] != pending)
            pending = pending[collisions]
            slots = slots[collisions]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        keys = keys.view(np.uint64)
        indices = self._first[self._slots(keys)].astype(np.int64)
        pending = np.flatnonzero((self._keys[indices] != keys) & (indices >= 0))
        while len(pending):
            indices[pending] = next_indices = self._next[indices[pending]].astype(
                np.int64
            )
            pending = pending[
                (self._keys[next_indices] != keys[pending]) & (next_indices >= 0)
            ]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * GOLDEN_RATIO_64
        slots >>= self._shift
        return slots.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of unsigned hashes, along with the sorted hashes.

    Sorts with each index packed into its hash's low bits, then again if hashes differing only there are out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    sorted_hashes = hashes[order := order.view(np.int64)]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order[fixup_order], sorted_hashes[fixup_order]
    return order, sorted_hashes


def argsort_small_keys(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of small non-negative keys, downcasting them so that NumPy can use radix sort."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into one view per pair of consecutive offsets."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def concat_by_key(chunks: Iterable[tuple]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Group ``(key, *arrays)`` tuples by key and yield each key with its columns concatenated in input order."""
    chunks_by_key = defaultdict(list)
    for key, *arrays in chunks:
        chunks_by_key[key].append(arrays)
    for key, group in chunks_by_key.items():
        yield key, [np.concatenate(column) for column in zip(*group)]
