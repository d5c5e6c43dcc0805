"""Set similarity join within a single tile, using signature trees.

Each leaf represents one set by its size and a bitmap of its hashed elements. Each internal node stores the
bitwise OR of its children's bitmaps and their size range. Two trees are traversed together, and a node pair
is pruned as soon as no pair of sets below it can reach the required overlap. The upper bound is
conservative, so the candidate pairs at the leaf level include every similar pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

from issuerbook.llm.arrays import Lists, sizes_to_bounds, concat_ranges, run_starts

Pairs = tuple[np.ndarray, np.ndarray]

_BITS_PER_MEMBER = 4
_FAN_OUT = 4
# Batch sizes, in node pairs and in 64-bit bitmap words respectively.
_PAIR_BATCH_SIZE = 1 << 14
_STEP_WORDS = 1 << 17


class Level(NamedTuple):
    """The nodes of one tree level. `hidden` is the maximum number of bit collisions in any set below a node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )


def build_bitmaps(sets: Lists) -> Lists:
    """Build a bitmap of 64-bit words per set. Widths are powers of two, so bitmaps can be folded to a smaller width."""
    widths = np.maximum(
        1 << np.frexp(sets.sizes * _BITS_PER_MEMBER)[1].astype(np.int64), 64
    )
    bounds, rows = sizes_to_bounds(widths), sets.rows
    bits = np.zeros(bounds[-1], bool)
    bits[bounds[rows] + (sets.values.view(np.int64) & widths[rows] - 1)] = True
    return Lists(np.packbits(bits).view(np.uint64), bounds // 64)


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def candidate_pairs(
    bitmaps: Lists, sizes: np.ndarray, sides: Pairs, threshold: Fraction
) -> Pairs:
    """Return the (left, right) row pairs that may be similar. In a self-join, each pair is returned once."""
    widths = bitmaps.sizes
    # Build one tree per bitmap width, so that a tiny set does not force large sets down to its width.
    left, right = (
        [rows[widths[rows] == width] for width in set(widths[rows].tolist())]
        for rows in sides
    )
    tree_pairs = (
        combinations_with_replacement(left, 2)
        if np.array_equal(*sides)
        else product(left, right)
    )
    candidates = [
        pairs
        for rows in tree_pairs
        for pairs in _traverse_tree(bitmaps, sizes, rows, threshold)
    ]
    return tuple(np.concatenate([np.zeros((2, 0), int), *candidates], axis=1))


def _traverse_tree(
    bitmaps: Lists, sizes: np.ndarray, sides: Pairs, threshold: Fraction
) -> Iterator[np.ndarray]:
    is_self_join = sides[0] is sides[1]
    width = min(bitmaps.sizes[rows[0]] for rows in sides)
    (left_rows, left_leaves), (right_rows, right_leaves) = (
        _build_leaves(bitmaps, sizes, rows, width) for rows in sides
    )
    levels = [(left_leaves, right_leaves)]
    while max(len(level.bitmaps) for level in levels[-1]) > _FAN_OUT:
        levels.append(tuple(level.parents() for level in levels[-1]))

    child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(levels), np.zeros((2, 1), int))]
    while stack:
        height, parents = stack.pop()
        left, right = levels[height - 1]
        pairs = (parents[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
        is_valid = (pairs[0] < len(left.bitmaps)) & (pairs[1] < len(right.bitmaps))
        if is_self_join:
            is_valid &= pairs[0] < pairs[1] if height == 1 else pairs[0] <= pairs[1]
        pairs = _promising(left, right, pairs[:, is_valid], threshold)
        if height == 1:
            yield np.stack([left_rows[pairs[0]], right_rows[pairs[1]]])
        else:
            stack += [
                (height - 1, pairs[:, i : i + _PAIR_BATCH_SIZE])
                for i in range(0, pairs.shape[1], _PAIR_BATCH_SIZE)
            ]


def _build_leaves(
    bitmaps: Lists, sizes: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, Level]:
    """Return the rows sorted by size, which clusters near-duplicates, and their leaves with bitmaps folded to `width`."""
    words = bitmaps.values[concat_ranges(bitmaps.bounds[rows], bitmaps.sizes[rows])]
    folded = np.bitwise_or.reduce(words.reshape(len(rows), -1, width), axis=1)
    order = np.lexsort((folded[:, 0], sizes[rows]))
    folded, sizes = folded[order], sizes[rows[order]]
    return rows[order], Level(
        folded,
        sizes,
        sizes,
        sizes - np.bitwise_count(folded).sum(axis=1, dtype=np.int64),
    )


def _promising(
    left: Level, right: Level, pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Prune node pairs by an overlap upper bound: shared bits plus collisions, capped at the smaller set's size."""
    left_idx, right_idx = pairs
    bitmap_bound = _count_shared_bits(left.bitmaps, right.bitmaps, pairs) + np.minimum(
        left.hidden[left_idx], right.hidden[right_idx]
    )
    max_overlap = np.minimum(
        bitmap_bound, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    return pairs[
        :,
        is_similar(
            max_overlap, left.smallest[left_idx] + right.smallest[right_idx], threshold
        ),
    ]


def intersection_sizes(sets: Lists, pairs: Pairs) -> np.ndarray:
    """Return the exact intersection size of each pair. Each element found in multiple sets gets a unique bit."""
    order = np.argsort(sets.values)
    is_run_start = run_starts(sets.values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = sets.rows[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros(len(pairs[0]), np.int64)
    n_rows = len(sets.sizes)
    n_columns = columns.max(initial=-1) + 1
    width = 64 * min(_STEP_WORDS // n_rows + 1, n_columns // 64 + 1)
    for start in range(0, n_columns, width):
        batch = slice(*np.searchsorted(columns, [start, start + width]))
        bits = np.zeros((n_rows, width), bool)
        bits[rows[batch], columns[batch] - start] = True
        matrix = np.packbits(bits, axis=1).view(np.uint64)
        counts += _count_shared_bits(matrix, matrix, pairs)
    return counts


def _count_shared_bits(left: np.ndarray, right: np.ndarray, pairs: Pairs) -> np.ndarray:
    counts = np.zeros(len(pairs[0]), np.int64)
    batch_size = _STEP_WORDS // left.shape[1] + 1
    for start in range(0, len(counts), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left[pairs[0][batch]] & right[pairs[1][batch]]
        ).sum(axis=1)
    return counts
