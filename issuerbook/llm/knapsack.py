"""Fit documents of given lengths to a budget: proportional allocation, corrected by a bounded knapsack.

The dynamic programme stores reachable sums in an integer bitset. It can both add documents and remove selected
ones, so it finds the global optimum. It exits early once the budget is met, which takes a few dozen steps for
typical lengths. The bitset width depends on the lots processed so far, not on the size of the source.
A budget close to zero or to the total may be unreachable, in which case every lot is processed. The bitset still
stays small, because partial sums that cannot lead to an optimal solution are pruned.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from issuerbook.llm.arrays import GOLDEN_GAMMA, mix64


class _Lot(NamedTuple):
    """A knapsack item: `number` documents of one length to add (or remove, if negative), totalling `words` words."""

    index: int
    number: int
    words: int


class _Sums(NamedTuple):
    """A bitset of reachable sums, where bit i represents `lowest + i`."""

    bits: int = 1
    lowest: int = 0

    def with_option(self, words: int) -> "_Sums":
        return _Sums(self.bits | self.bits << abs(words), self.lowest + min(words, 0))

    def within(self, sum_range: range) -> "_Sums":
        lowest = max(self.lowest, sum_range.start)
        bits = self.bits >> lowest - self.lowest
        width = sum_range.stop - lowest
        return _Sums(
            bits & (1 << width) - 1 if bits.bit_length() > width else bits, lowest
        )

    def holds(self, total: int) -> bool:
        return total >= self.lowest and bool(self.bits >> total - self.lowest & 1)

    def nearest(self, target: int) -> int:
        """Return the reachable sum closest to `target`, preferring the smaller on a tie."""
        offset = max(target - self.lowest, 0)
        below = self.lowest + (self.bits & (2 << offset) - 1).bit_length() - 1
        upper_bits = self.bits >> offset
        above = self.lowest + offset + (upper_bits & -upper_bits).bit_length() - 1
        return above if upper_bits and above - target < target - below else below


def fit_budget(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int = 0
) -> list[int]:
    """Return document quotas per length (longest first) totalling closest to `budget` words; ties go to the smaller."""
    total = _total_words(lengths, counts)
    if budget >= total:
        return list(counts)
    # Near the total, other lengths cannot compensate for omitting a very long document, so allocate exclusions instead.
    if 2 * budget > total:
        quotas = [
            count - excluded
            for count, excluded in zip(
                counts, _allocate_proportionally(lengths, counts, total - budget)
            )
        ]
    else:
        quotas = _allocate_proportionally(lengths, counts, budget)

    gap = budget - _total_words(lengths, quotas)
    gcd = math.gcd(*lengths)
    # Selecting nothing is closer than selecting more than twice the budget. The same bound applies to exclusions.
    sum_range = range(2 * (budget - total), 2 * budget + 1)
    ideal_sum = (gap + (gcd - 1) // 2) // gcd * gcd
    for lot in _find_closest_subset(
        _split_into_lots(lengths, counts, quotas, seed), gap, ideal_sum, sum_range
    ):
        quotas[lot.index] += lot.number
    return quotas


def _total_words(lengths: Sequence[int], counts: Sequence[int]) -> int:
    return sum(length * count for length, count in zip(lengths, counts))


def _allocate_proportionally(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Allocate quotas pro rata. Unused budget carries over to the next shorter length, so rare ones are sampled too."""
    total = _total_words(lengths, counts)
    quotas = []
    cumulative_words = 0
    allocated_words = 0
    for length, count in zip(lengths, counts):
        cumulative_words += length * count
        quotas.append(
            min(count, (budget * cumulative_words // total - allocated_words) // length)
        )
        allocated_words += length * quotas[-1]
    return quotas


def _split_into_lots(
    lengths: Sequence[int], counts: Sequence[int], quotas: Sequence[int], seed: int
) -> Iterator[_Lot]:
    """Split unselected and selected documents into lots of 1, 2, 4, ... that can form any count (binary splitting).

    Small lots come first, in seeded random order, so the correction is small and not biased towards any length.
    """
    sizes = np.array(lengths, np.int64)
    available = {1: np.array(counts) - quotas, -1: np.array(quotas)}

    @cache
    def get_max_adjustment(index: int, sign: int) -> int:
        # A minimal correction never swaps documents of one length for documents of another with the same word total.
        max_swaps = np.minimum(
            available[-sign], sizes[index] // np.gcd(sizes, sizes[index])
        )
        return int(
            min(
                available[sign][index],
                (max_swaps @ sizes + 2 * sizes.max()) // sizes[index],
            )
        )

    order = np.argsort(
        mix64(sizes.view(np.uint64) * GOLDEN_GAMMA + np.uint64(seed % (1 << 64)))
    ).tolist()
    for exponent in range(max(counts).bit_length()):
        for index in order:
            for sign in available:
                lot_size = min(
                    1 << exponent, get_max_adjustment(index, sign) + 1 - (1 << exponent)
                )
                if lot_size > 0:
                    yield _Lot(index, sign * lot_size, sign * lot_size * lengths[index])


def _find_closest_subset(
    lots: Iterable[_Lot], target: int, ideal_sum: int, sum_range: range
) -> list[_Lot]:
    """Return the lots summing closest to `target`, backtracking via the lot that first makes each sum reachable."""
    processed, sums = _expand_reachable_sums(lots, ideal_sum, sum_range)
    remaining, selected = sums.nearest(target), []
    while remaining:
        processed, _ = _expand_reachable_sums(processed, remaining, sum_range)
        selected.append(processed.pop())
        remaining -= selected[-1].words
    return selected


def _expand_reachable_sums(
    lots: Iterable[_Lot], target: int, sum_range: range
) -> tuple[list[_Lot], _Sums]:
    """Return the shortest prefix of `lots` that can reach `target` (or all lots) and its subset sums in `sum_range`."""
    processed, sums = [], _Sums()
    for lot in lots:
        if sums.holds(target):
            break
        processed.append(lot)
        sums = sums.with_option(lot.words).within(sum_range)
    return processed, sums
