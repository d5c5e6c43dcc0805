"""A Bloom filter built with Spark and queried from vectorized UDFs."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftrightunsigned

_BITS_PER_HASH = 32
_MIN_CELLS = 1 << 12
# Each hash sets two bits in one 64-bit cell. Its low bits select the cell; 6-bit fields at these offsets select the bits.
_BIT_FIELDS = (52, 58)


class BloomFilter(NamedTuple):
    """Bloom filter over uniformly distributed 64-bit hashes, with a false positive rate of about 0.5%."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, max_bytes: int) -> Self:
        """Build a filter sized for the number of hashes. Hitting the `max_bytes` cap raises the false positive rate."""
        hashes_df = df.select(hash_col.alias("hash"))
        target_cells = max(hashes_df.count() * _BITS_PER_HASH // 64, _MIN_CELLS)
        n_cells = 1 << min(
            (target_cells - 1).bit_length(), max(max_bytes // 8, 1).bit_length() - 1
        )
        first_mask, second_mask = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                (shiftrightunsigned("hash", offset) % 64).cast("int"),
            )
            for offset in _BIT_FIELDS
        )
        by_cell = hashes_df.groupBy(pmod("hash", lit(n_cells)).alias("cell"))
        cell_bits = by_cell.agg(
            bit_or(first_mask.bitwiseOR(second_mask)).alias("bits")
        ).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells.take(hashes.view(np.int64) & len(self.cells) - 1)
        first, second = (cells >> (hashes >> offset & 63) for offset in _BIT_FIELDS)
        return (first & second & 1).astype(bool)
