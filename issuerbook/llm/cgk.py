"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the current symbol, then advances or stays according to a random bit for that step and symbol. Walks over
similar sequences diverge at an edit and soon resynchronise, so a small edit distance maps to a small
Hamming distance. Each key samples a few positions of one walk's output, and multiple independent walks
improve recall (Zhang and Zhang, 2017). Here the symbols are word hashes, and sequences are padded with 0.
"""

from typing import NamedTuple, Self

import numpy as np

from issuerbook.llm.arrays import mix64, random_odd

_SAMPLED_POSITIONS = 4
_TRIALS_PER_PATTERN = 300
# (symbols deleted, symbols inserted) for a substitution, an insertion and a deletion.
_EDIT_OPERATIONS = ((1, 1), (0, 1), (1, 0))
_WALKS_PER_TRY = 8
_MAX_WALKS = 4096
_KEY_BATCH_SIZE = 1 << 14


class Walks(NamedTuple):
    """CGK walks, one per column: `coins` holds each step's random multiplier, and `weights` is 0 at unsampled steps."""

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def drawn(
        cls, size: int, n_walks: int, seed: int, samples: int = _SAMPLED_POSITIONS
    ) -> Self:
        """Generate walks over `size` symbols, with stratified sampling of the `2 * size` steps they take on average."""
        coins, weights, random_values = random_odd(
            seed, n_walks, 3, 2 * size
        ).transpose(1, 2, 0)
        stride = 2 * size // samples
        offsets = (random_values[:samples] >> 32).view(np.int64) % stride
        is_sampled = np.zeros(coins.shape, bool)
        is_sampled[
            stride * np.arange(samples)[:, None] + offsets, np.arange(n_walks)
        ] = True
        return cls(coins.copy(), weights * is_sampled)

    @classmethod
    def for_recall(cls, size: int, edits: int, recall: float, seed: int) -> Self:
        """Generate enough walks for sequences `edits` edits apart to share a key with probability `recall`.

        The theoretical bounds are far too loose to size an index, so the walk count is calibrated by simulation.
        The worst edit pattern must stay within half the allowed miss rate, leaving a margin for sampling error.
        """
        if not edits:
            return cls.drawn(size, 1, seed, samples=2 * size)
        originals, edited, pattern_ids = _generate_edited_pairs(size, edits, seed)
        for n_walks in range(_WALKS_PER_TRY, _MAX_WALKS + 1, _WALKS_PER_TRY):
            walks = cls.drawn(size, n_walks, seed)
            new_walks = cls(*(table[:, -_WALKS_PER_TRY:] for table in walks))
            missed = (new_walks.keys(originals) != new_walks.keys(edited)).all(axis=1)
            originals = originals[missed]
            edited = edited[missed]
            pattern_ids = pattern_ids[missed]
            if (
                np.bincount(pattern_ids, minlength=1).max()
                <= (1 - recall) / 2 * _TRIALS_PER_PATTERN
            ):
                return walks
        raise ValueError(
            f"a recall of {recall} is out of reach for {edits} edits in {size} words"
        )

    @property
    def n_walks(self) -> int:
        return self.coins.shape[1]

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one LSH key per sequence and walk. Duplicate sequences, common in repetitive text, are embedded once."""
        hashes = (sequences * random_odd(0, sequences.shape[1])).sum(axis=1)
        _, unique_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        batches = np.array_split(
            unique_indices, len(unique_indices) * self.n_walks // _KEY_BATCH_SIZE + 1
        )
        return np.concatenate([self._walked(sequences[batch]) for batch in batches])[
            inverse
        ]

    def _walked(self, sequences: np.ndarray) -> np.ndarray:
        symbols = np.pad(sequences, [(0, 0), (0, 1)])
        positions = np.repeat(
            np.arange(len(symbols))[:, None] * symbols.shape[1], self.n_walks, axis=1
        )
        keys = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            emitted = symbols.take(positions)
            keys += emitted * weights
            # The product's top bit decides whether to advance. It is 0 for padding, so walks stop at the end.
            positions += (emitted * coins).view(np.int64) < 0
        return mix64(keys + self.coins[0])


def _generate_edited_pairs(
    size: int, edits: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return random sequences, edited copies of the same length, and each pair's edit pattern id.

    Each pattern repeats one operation so that shifts accumulate. Edits are contiguous at any offset, or evenly spaced.
    """
    contiguous = [
        range(start, start + edits) for start in range(max(size - edits, 0) + 1)
    ]
    evenly_spaced = [[(2 * edit + 1) * size // (2 * edits) for edit in range(edits)]]
    evenly_spaced += [[(edit + 1) * size // (edits + 1) for edit in range(edits)]]
    # Each trial's symbols are the sequence, then its trailing context, then the symbols that edits insert.
    insert_offset, index_maps = size + edits, []
    for positions in contiguous + evenly_spaced:
        for n_deleted, n_inserted in _EDIT_OPERATIONS:
            indices = list(range(insert_offset))
            for edit, position in enumerate(reversed(positions)):
                indices[position : position + n_deleted] = [
                    insert_offset + edit
                ] * n_inserted
            index_maps.append(indices[:size])
    pattern_ids = np.repeat(np.arange(len(index_maps)), _TRIALS_PER_PATTERN)
    symbols = random_odd(seed + 1, len(pattern_ids), insert_offset + edits)
    return (
        symbols[:, :size],
        np.take_along_axis(symbols, np.array(index_maps)[pattern_ids], axis=1),
        pattern_ids,
    )


def closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first best match's end.

    Uses exact bit-parallel dynamic programming, storing each column as two bit vectors of deltas (Myers, 1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        matches = symbol_masks.get(symbol, 0)
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best
