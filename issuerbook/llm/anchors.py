"""Split a corpus into passages so that identical byte windows share a key.

A window's anchor (minimizer) is the minimum hash of its substrings of a fixed, shorter length. Identical
windows share an anchor, as do about ten consecutive windows. A window whose anchor is unique to one document
cannot appear in another. Every other window is keyed by the minimum `doc_id` containing its anchor, and
adjacent windows with the same key are merged, so a copied text yields one passage rather than one per anchor.

There are hundreds of anchors per document, so they are shuffled as packed arrays: each corpus partition sends
its distinct anchors to the partitions that own their hashes and receives those found in multiple documents.
This limits skew, since an owner receives even a very common anchor at most once per partition.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from issuerbook.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    Lists,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_starts,
)
from issuerbook.llm.spans import Spans, to_byte_lists, extract_spans
from issuerbook.llm.staging import stage
from issuerbook.llm.words import iter_row_slices
from issuerbook.workspace import tidy

# Target amount of text per partition.
PART_BYTES = 8 << 20

_OCCURRENCES_SCHEMA = (
    "owner int, part int, anchors binary, holders binary, shared binary"
)
_SHARED_ANCHORS_SCHEMA = "part int, anchors binary, holders binary"
_PASSAGES_SCHEMA = "doc_id bigint, version int, start bigint, key bigint, bytes binary"


@tidy
def shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate duplicate passages with their `start` offset, `key` and `bytes`.

    `texts` must have `doc_id`, `version` and `text` columns. Every occurrence of a `window`-byte substring
    shared by two documents falls within a passage, and all such passages have the same key.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_parts = max(
        math.ceil(n_bytes / PART_BYTES),
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_id = pmod(xxhash64("doc_id", "version"), lit(n_parts)).cast("int")

    def group_by_partition(column: str, df: DataFrame):
        return df.repartitionById(n_parts, column).groupBy(column)

    partitions = group_by_partition("part", texts.withColumn("part", partition_id))
    occurrences = partitions.applyInArrow(
        lambda table: _collect_anchor_occurrences(window, n_parts, table),
        _OCCURRENCES_SCHEMA,
    )
    shared_anchors = stage(
        group_by_partition("owner", occurrences).applyInArrow(
            _find_shared_anchors, _SHARED_ANCHORS_SCHEMA
        )
    )
    extract_passages = partial(_extract_passages, window, n_parts)
    return stage(
        partitions.cogroup(group_by_partition("part", shared_anchors)).applyInArrow(
            extract_passages, _PASSAGES_SCHEMA
        )
    )


def anchor_length(window: int) -> int:
    """Return an anchor length long enough to make chance matches rare but short enough to cover many windows."""
    return 5 * window // 8 + 1


def anchored_windows(
    texts: Lists, window: int, length: int
) -> tuple[Spans, np.ndarray]:
    """Return the spans of window starts that share an anchor of `length` bytes, and each span's anchor."""
    min_hashes = _substring_hashes(texts.values, length)
    covered = 1
    while step := min(covered, window - length + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_counts = np.maximum(texts.sizes - window + 1, 0)
    is_boundary = np.append(run_starts(min_hashes), True)
    is_boundary[texts.bounds[:-1][window_counts > 0]] = is_boundary[
        (texts.bounds[:-1] + window_counts)[window_counts > 0]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(window_counts)),
        np.diff(np.searchsorted(boundaries[:-1], texts.bounds)),
    )
    spans = Spans(
        rows, boundaries[:-1] - texts.bounds[rows], boundaries[1:] - texts.bounds[rows]
    )
    in_bounds = spans.starts < window_counts[rows]
    return spans.where(in_bounds), mix64(min_hashes[boundaries[:-1][in_bounds]])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining the hashes of shorter substrings."""
    covered = min(length, 8)
    uint64_view = np.ndarray(
        max(len(data) - covered + 1, 0), "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    hashes = (uint64_view & np.uint64((1 << 8 * covered) - 1)) * GOLDEN_GAMMA
    while step := min(covered, length - covered):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_GAMMA + hashes[step:]
        covered = covered + step
    return hashes


def _iter_anchored_slices(
    window: int, n_parts: int, part: pa.Table
) -> Iterator[tuple[pa.RecordBatch, Lists, Spans, np.ndarray]]:
    """Yield the rows, text bytes and `anchored_windows` of each slice of a partition.

    Anchors are reduced to an owner partition id plus 32 hash bits. Collisions only produce extra passages.
    """
    for batch, texts in iter_row_slices(part.to_batches()):
        data = to_byte_lists(texts)
        spans, anchors = anchored_windows(data, window, anchor_length(window))
        yield batch, data, spans, (anchors >> 32) * n_parts >> 32 << 32 | anchors & (
            1 << 32
        ) - 1


def _group_by_anchor(
    anchors: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the anchors' sort order and each group's start offset, minimum `doc_id` and maximum `doc_id`."""
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(run_starts(anchors[order]))
    doc_ids = doc_ids[order]
    return (
        order,
        group_starts,
        np.minimum.reduceat(doc_ids, group_starts),
        np.maximum.reduceat(doc_ids, group_starts),
    )


def _collect_anchor_occurrences(window: int, n_parts: int, part: pa.Table) -> pa.Table:
    """Pack a partition's distinct anchors by owner, with their minimum `doc_id` and whether they are `shared` locally."""
    occurrences = [
        (anchors, batch["doc_id"].to_numpy()[spans.rows])
        for batch, _, spans, anchors in _iter_anchored_slices(window, n_parts, part)
    ]
    anchors, doc_ids = map(np.concatenate, zip(*occurrences))
    order, group_starts, min_doc_ids, max_doc_ids = _group_by_anchor(anchors, doc_ids)
    distinct = anchors[order[group_starts]]
    owner_starts = np.flatnonzero(run_starts(distinct >> 32))
    routing_columns = {
        "owner": (distinct[owner_starts] >> 32).astype(np.int32),
        "part": pa.repeat(part["part"][0], len(owner_starts)),
    }
    arrays = {
        "anchors": distinct.astype(np.uint32),
        "holders": min_doc_ids,
        "shared": min_doc_ids < max_doc_ids,
    }
    return pa.table(
        routing_columns
        | {name: _pack_binary(values, owner_starts) for name, values in arrays.items()}
    )


def _find_shared_anchors(sightings: pa.Table) -> pa.Table:
    """Return this owner's anchors found in multiple documents, with their minimum `doc_id`, by source partition."""
    anchors = _unpack_binary(sightings["anchors"], np.uint32)
    locally_shared = to_byte_lists(sightings["shared"])
    order, group_starts, min_doc_ids, max_doc_ids = _group_by_anchor(
        anchors, _unpack_binary(sightings["holders"], np.int64)
    )
    is_shared = (min_doc_ids < max_doc_ids) | np.logical_or.reduceat(
        locally_shared.values[order], group_starts
    )
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = Lists(order, np.append(group_starts, len(order))).rows

    shared_indices = np.flatnonzero(is_shared[group_ids])
    source_rows = locally_shared.rows[shared_indices]
    source_starts = np.flatnonzero(run_starts(source_rows))
    full_anchors = (
        np.uint64(sightings["owner"][0].as_py() << 32) | anchors[shared_indices]
    )
    arrays = {
        "anchors": _pack_binary(full_anchors, source_starts),
        "holders": _pack_binary(min_doc_ids[group_ids[shared_indices]], source_starts),
    }
    return pa.table(
        {"part": sightings["part"].take(source_rows[source_starts])} | arrays
    )


def _extract_passages(
    window: int, n_parts: int, part: pa.Table, answers: pa.Table
) -> pa.Table:
    anchor_index = HashIndex(_unpack_binary(answers["anchors"], np.uint64))
    min_doc_ids = _unpack_binary(answers["holders"], np.int64)
    tables = []
    for batch, data, spans, anchors in _iter_anchored_slices(window, n_parts, part):
        span_indices, anchor_indices = anchor_index.find(anchors)
        spans = spans.where(span_indices)
        keys = min_doc_ids[anchor_indices]
        is_start = (
            run_starts(spans.rows)
            | run_starts(keys)
            | (spans.starts != np.roll(spans.ends, 1))
        )
        passages = Spans(
            spans.rows[is_start],
            spans.starts[is_start],
            spans.ends[np.roll(is_start, -1)] + window - 1,
        )
        id_columns = {
            name: batch[name].take(passages.rows) for name in ("doc_id", "version")
        }
        passage_columns = {
            "start": passages.starts,
            "key": keys[is_start],
            "bytes": extract_spans(data, passages),
        }
        tables.append(pa.table(id_columns | passage_columns))
    return pa.concat_tables(tables)


def pieces(texts: Lists, window: int, length: int) -> tuple[Spans, np.ndarray]:
    """Return overlapping spans, each shorter than two windows, that cover every window, and each span's anchor."""
    spans, anchors = anchored_windows(texts, window, length)
    max_windows = window - length + 1
    piece_counts = (spans.ends - spans.starts - 1) // max_windows + 1
    span_indices = Lists(anchors, sizes_to_bounds(piece_counts)).rows
    starts = spans.starts[span_indices] + max_windows * concat_ranges(0, piece_counts)
    return (
        Spans(
            spans.rows[span_indices],
            starts,
            np.minimum(starts + max_windows, spans.ends[span_indices]) + window - 1,
        ),
        anchors[span_indices],
    )


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column, beginning a new row at each index in `starts`."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return to_byte_lists(column).values.view(dtype)
