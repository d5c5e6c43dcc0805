"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them without re-sorting their suffixes.

A shard's BWT lists the byte preceding each suffix, in sorted suffix order. Merging BWTs means computing
their interleave: the shard that supplies each suffix in the merged order. Given an interleave that is
correct for the first h bytes of all suffixes, one stable pass makes it correct for h + 1 (Holt and
McMillan, 2014). The pass in which adjacent suffixes first differ gives their longest common prefix, or LCP
(Egidi and Manzini, 2017). The merge reads neither the texts nor their suffix arrays. Repeated LF mapping
recovers earlier bytes too, so each pass here refines the order by about five bytes.

Shards are treated as cyclic, so they need no terminator. Suffixes are sorted by their first `depth` bytes
only, which is sufficient for a merge to that depth.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from issuerbook.llm.arrays import sizes_to_bounds, run_starts


class MergedSuffixOrder(NamedTuple):
    """The merged sort order of all shards' suffixes.

    `rows` maps each sorted position to a row of the concatenated BWTs. `common` holds the LCP length
    in bytes with the previous suffix, capped at the merge depth.
    """

    rows: np.ndarray
    common: np.ndarray


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a shard's suffix offsets, sorted by the first `depth` bytes of each suffix.

    Each round packs as many ranks as fit into one 64-bit key, so 50 bytes take three sorts.
    """
    size, sorted_bytes = len(data), 8
    keys = np.ndarray(size, ">u8", np.resize(data, size + 7), strides=(1,)).astype(
        np.uint64
    )
    order = np.argsort(keys)
    while sorted_bytes < depth:
        ranks = np.empty(size, np.uint64)
        ranks[order] = np.cumsum(run_starts(keys[order]))
        keys = ranks
        ranks_per_key = 64 // size.bit_length()
        for i in range(1, ranks_per_key):
            keys = keys << size.bit_length() | np.roll(ranks, -i * sorted_bytes)
        order = np.argsort(keys)
        sorted_bytes = ranks_per_key * sorted_bytes
    return order


def transform(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the BWT: the byte preceding each suffix."""
    return data[suffixes - 1]


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixOrder:
    """Merge BWTs by refining their interleave, initially in shard order, until it is sorted to `depth` bytes."""
    bwt = np.concatenate(transforms)
    lf = _lf_mapping(transforms)
    size = len(bwt)
    # Each 64-bit key packs `step` bytes in the high bits and a position in the low bits.
    step = (64 - size.bit_length()) // 8
    positions = np.arange(size, dtype=np.uint64)
    position_bits = 64 - 8 * step
    # For each row, find the `step` bytes preceding its suffix and the row of the suffix that starts there.
    prefixes = np.zeros(size, np.uint64)
    lf_jumps = np.arange(size)
    for shift in range(position_bits, 64, 8):
        prefixes |= bwt.take(lf_jumps).astype(np.uint64) << shift
        lf_jumps = lf.take(lf_jumps)

    # Pack both for a single lookup. Passes run in place because allocating arrays this large costs as much as the work.
    packed = prefixes | lf_jumps.view(np.uint64)
    position_mask = np.uint64((1 << position_bits) - 1)
    is_new_prefix = run_starts(np.sort(prefixes))
    differs = np.zeros(size, bool)
    rows = np.arange(size)
    matched_passes = np.zeros(size, np.min_scalar_type(depth))
    gathered, keys, reordered = np.empty((3, size), np.uint64)
    # The buffers before and after each sort store a (row, interval id) pair of int32s per position.
    (_, intervals), (new_rows, prev_intervals) = (
        pairs.view(np.int32).reshape(-1, 2).T for pairs in (gathered, reordered)
    )
    for _ in range(0, depth, step):
        packed.take(rows, out=gathered, mode="clip")
        np.bitwise_and(gathered, ~position_mask, out=keys)
        # Sort suffixes by their preceding bytes, breaking ties by position to keep the sort stable.
        keys |= positions
        keys.sort()
        keys &= position_mask
        gathered &= position_mask
        np.cumsum(differs.astype(np.int32), dtype=np.int32, out=intervals)
        gathered.take(keys.view(np.int64), out=reordered, mode="clip")
        rows[:] = new_rows
        np.not_equal(prev_intervals[1:], prev_intervals[:-1], out=differs[1:])
        differs |= is_new_prefix
        matched_passes += ~differs

    lcp = step * matched_passes.astype(np.int32)
    boundaries = np.flatnonzero(differs)[1:]
    mismatch_bits = _first_mismatch_bits(
        prefixes, lf_jumps, rows[boundaries - 1], rows[boundaries]
    )
    lcp[boundaries] += sum(
        (mismatch_bits < 1 << shift).view(np.uint8)
        for shift in range(position_bits + 8, 64, 8)
    )
    return MergedSuffixOrder(rows, np.minimum(lcp, depth))


def _first_mismatch_bits(
    prefixes: np.ndarray, lf_jumps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the XOR of the first mismatching byte blocks for each pair of rows. Each pair must differ in some pass."""
    inverse_jumps = np.empty_like(lf_jumps)
    inverse_jumps[lf_jumps] = np.arange(len(lf_jumps))
    mismatch_bits = np.empty(len(left), np.uint64)
    pending = np.arange(len(left))
    while len(pending):
        left = inverse_jumps.take(left)
        right = inverse_jumps.take(right)
        mismatch_bits[pending] = bits = prefixes.take(left) ^ prefixes.take(right)
        tied = np.flatnonzero(bits == 0)
        pending = pending.take(tied)
        left = left.take(tied)
        right = right.take(tied)
    return mismatch_bits


def _lf_mapping(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Map each BWT row to the row of the suffix that starts one byte earlier in the same shard."""
    offsets = sizes_to_bounds(np.array([len(bwt) for bwt in transforms]))
    lf = np.empty(offsets[-1], np.int64)
    for offset, bwt in zip(offsets, transforms):
        lf[offset + np.argsort(bwt, kind="stable")] = offset + np.arange(len(bwt))
    return lf
