"""A learned index from line number to start offset, with stored residuals for exact lookups.

The offsets of a text's line boundaries grow almost linearly with their rank. The index is a piecewise linear
approximation of them, with error bounded by `max_error` (Galakatos et al., 2019; Ferragina and
Vinciguerra, 2020), and stores each boundary's residual in one byte. A lookup finds the rank's segment, predicts
the offset and adds the residual. Only integer arithmetic is used, so the NumPy fit and the Spark lookup agree.

An index is a struct of the segment endpoints (`ranks` and `offsets`) and the `residuals`. It can be stored
alongside its text and used to locate any line with built-in expressions, without rescanning the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, element_at, get, size, zeroifnull

from issuerbook.functions.control import let
from issuerbook.llm.arrays import Lists, sizes_to_bounds, concat_ranges
from issuerbook.llm.spans import to_byte_lists
from issuerbook.llm.words import make_text_udf

_INDEX_SCHEMA = (
    "struct<ranks: array<int>, offsets: array<int>, residuals: array<tinyint>>"
)
_MAX_RESIDUAL = 127


def line_index(text: Column | str, max_error: int = _MAX_RESIDUAL) -> Column:
    """Build the index of a text's n + 1 line boundaries, in code points. A null or empty text has only boundary 0."""
    if not 0 <= max_error <= _MAX_RESIDUAL:
        raise ValueError(f"max_error must lie between 0 and {_MAX_RESIDUAL}")
    return make_text_udf(partial(_build_indexes, max_error), _INDEX_SCHEMA)(text)


def line_count(index: Column) -> Column:
    """Return the number of lines, which equals the maximum rank."""
    return element_at(index["ranks"], -1).cast("long")


def offset_at(index: Column, rank: Column) -> Column:
    """Return the end offset of the first `rank` lines, for a rank from 0 to `line_count`."""
    ranks, offsets = index["ranks"], index["offsets"]

    def compute_offset(rank: Column, segment: Column) -> Column:
        offset_delta, rank_delta = (
            get(endpoints, segment + 1) - endpoints[segment]
            for endpoints in (offsets, ranks)
        )
        # The last rank has no following segment, so its deltas are null and its stored offset is used as is.
        predicted = offsets[segment] + zeroifnull(
            call_function("div", (rank - ranks[segment]) * offset_delta, rank_delta)
        )
        return predicted + index["residuals"][rank.cast("int")]

    def look_up_offset(rank: Column) -> Column:
        return let(
            size(F.filter(ranks, lambda endpoint: endpoint <= rank)) - 1,
            lambda segment: compute_offset(rank, segment),
        )

    return let(rank.cast("long"), look_up_offset)


def line_boundaries(texts: pa.Array) -> Lists:
    """Return, per text, 0 and the code point offset after each line. The trailing newline is optional."""
    text_bytes = to_byte_lists(texts)
    is_line_end = text_bytes.values == 0x0A
    is_line_end[text_bytes.bounds[1:][text_bytes.sizes > 0] - 1] = True
    line_ends = np.flatnonzero(is_line_end) + 1
    first_line_idx = np.searchsorted(line_ends, text_bytes.bounds, "right")
    byte_offsets = Lists(
        np.insert(line_ends, first_line_idx[:-1], text_bytes.bounds[:-1]),
        first_line_idx + np.arange(len(first_line_idx)),
    )
    # Convert byte offsets to code point offsets by subtracting the preceding UTF-8 continuation bytes.
    char_offsets = byte_offsets.values - np.searchsorted(
        np.flatnonzero(text_bytes.values & 0xC0 == 0x80), byte_offsets.values
    )
    return Lists(
        char_offsets - char_offsets[byte_offsets.bounds[byte_offsets.rows]],
        byte_offsets.bounds,
    )


def fit_segments(offsets: Lists, max_error: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit linear segments and return the endpoint mask and all residuals. Every list must be non-empty.

    Each list starts as one segment. A segment that exceeds `max_error` is split at its largest error, clamped to
    its middle half so that the number of iterations is logarithmic. Each iteration fits all its segments at once.
    """
    values = offsets.values
    is_endpoint = np.zeros(len(values), bool)
    residuals = np.zeros(len(values), np.int64)
    starts = offsets.bounds[:-1]
    ends = offsets.bounds[1:] - 1
    is_endpoint[starts] = is_endpoint[ends] = True
    starts, ends = starts[starts < ends], ends[starts < ends]
    while len(starts):
        lengths = ends - starts
        segment = np.repeat(np.arange(len(lengths)), lengths)
        flat_idx = concat_ranges(starts, lengths)
        predicted_deltas = (
            (flat_idx - starts[segment])
            * (values[ends] - values[starts])[segment]
            // lengths[segment]
        )
        residuals[flat_idx] = (
            values[flat_idx] - values[starts][segment] - predicted_deltas
        )

        errors, worst_idx = np.divmod(
            np.maximum.reduceat(
                np.abs(residuals[flat_idx]) << 32 | flat_idx,
                sizes_to_bounds(lengths)[:-1],
            ),
            1 << 32,
        )
        needs_split = errors > max_error
        split_points = np.clip(worst_idx, starts + lengths // 4, ends - lengths // 4)[
            needs_split
        ]
        is_endpoint[split_points] = True
        starts = np.concatenate([starts[needs_split], split_points])
        ends = np.concatenate([split_points, ends[needs_split]])
    return is_endpoint, residuals


def _build_indexes(max_error: int, texts: pa.Array) -> pa.Array:
    offsets = line_boundaries(texts)
    is_endpoint, residuals = fit_segments(offsets, max_error)
    columns = {
        "ranks": Lists(
            concat_ranges(0, offsets.sizes).astype(np.int32), offsets.bounds
        ).where(is_endpoint),
        "offsets": Lists(offsets.values.astype(np.int32), offsets.bounds).where(
            is_endpoint
        ),
        "residuals": Lists(residuals.astype(np.int8), offsets.bounds),
    }
    arrays = [
        pa.ListArray.from_arrays(lists.bounds.astype(np.int32), lists.values)
        for lists in columns.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(columns))
