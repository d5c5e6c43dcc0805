"""NumPy utilities for vectorised processing of row batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier whose multiples are well distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def random_odd(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers from the seed and position alone, stable across NumPy versions."""
    positions = np.arange(1, np.prod(shape) + 1, dtype=np.uint64)
    return (
        mix64(mix64(positions * GOLDEN_GAMMA) + np.uint64(seed % (1 << 64))) | 1
    ).reshape(shape)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class Lists(NamedTuple):
    """A ragged array in which row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Convert an `array<bigint>` column without nulls, reinterpreting its values as unsigned to match hashes."""
        lists = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls(
            lists.flatten().to_numpy().view(np.uint64),
            sizes_to_bounds(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an `array<bigint>` column."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def each(self) -> Iterator[list[int]]:
        return (
            self.values[start:end].tolist()
            for start, end in pairwise(self.bounds.tolist())
        )

    def where(self, mask: np.ndarray) -> "Lists":
        return Lists(self.values[mask], sizes_to_bounds(mask)[self.bounds])

    def sums(self) -> np.ndarray:
        """Return the sum of each row's hashes, modulo 2^64."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.bounds]
        )

    def ascending(self) -> "Lists":
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return Lists(values, self.bounds)

    def as_sets(self) -> "Lists":
        """Sort and deduplicate the values in each row."""
        sorted_lists = self.ascending()
        is_first = run_starts(sorted_lists.values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_lists.where(is_first)


class HashIndex:
    """A sorted index of hash keys. A prefilter on the low bits rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._taken = np.zeros(1 << max(len(keys).bit_length() + 4, 16), bool)
        self._taken[self._cells(keys)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test membership with no false negatives and a false positive rate of at most about 1/16."""
        return self._taken[self._cells(hashes)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in `hashes` and the key index of every match, in ascending order."""
        candidates = np.flatnonzero(self.may_hold(hashes))
        starts, ends = (
            np.searchsorted(self._keys, hashes[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, ends - starts),
            self._order[concat_ranges(starts, ends - starts)],
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._taken) - 1
