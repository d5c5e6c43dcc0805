"""Utilities for merging, extracting and removing spans in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from issuerbook.llm.arrays import Lists, sizes_to_bounds


class Spans(NamedTuple):
    """Half-open intervals: span i covers `[starts[i], ends[i])` in text `rows[i]`."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def where(self, selector: np.ndarray) -> "Spans":
        return Spans(*(values[selector] for values in self))

    def totals(self, n_rows: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.rows, self.ends - self.starts, n_rows).astype(np.int64)

    def to_arrow(self, n_rows: int) -> pa.ListArray:
        """Convert to an `array<struct<start, end>>` column. `rows` must be sorted in ascending order."""
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(n_rows + 1)).astype(np.int32), spans
        )


def merge_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping and adjacent spans, returning them sorted by row and start offset."""
    order = np.argsort((rows << 32) + starts)
    rows, starts = rows[order], starts[order]
    running_max_end = np.maximum.accumulate((rows << 32) + ends[order])
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (rows[1:] << 32) + starts[1:] > running_max_end[:-1]
    return Spans(
        rows[is_span_start],
        starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)] & (1 << 32) - 1,
    )


def to_byte_lists(texts: pa.Array | pa.ChunkedArray) -> Lists:
    """Convert a string or binary column to per-row byte lists. Nulls become empty lists."""
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    filled = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def extract_spans(texts: Lists, spans: Spans) -> pa.Array:
    """Return the bytes of each span as a binary column."""
    data = texts.values.tobytes()
    row_offsets = texts.bounds[spans.rows]
    byte_ranges = zip(
        (row_offsets + spans.starts).tolist(), (row_offsets + spans.ends).tolist()
    )
    return pa.array([data[start:end] for start, end in byte_ranges], pa.binary())


def remove_spans(texts: pa.Array, spans: Spans) -> pa.Array:
    """Return each text's bytes with the spans removed, preserving nulls. Spans must be sorted and disjoint."""
    data = to_byte_lists(texts)
    boundaries = (
        data.bounds[spans.rows, None] + np.column_stack([spans.starts, spans.ends])
    ).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=len(data.values))
    remaining_bytes = data.values[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    offsets = sizes_to_bounds(data.sizes - spans.totals(len(texts))).astype(np.int32)
    column = pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)],
    )
    return pc.if_else(texts.is_valid(), column, None)
