"""Byte-level substring deduplication across documents, using merged Burrows-Wheeler transforms (BWTs).

A corpus-wide suffix array would not fit on one machine, and each interleave refinement would need a shuffle.
The corpus is therefore partitioned into independently indexable blocks, preserving every repeat (see `anchors`).

1. Deduplicate identical passages before the shuffle, using the first document as their representative.
2. Hash-partition each block's passages into shards. Each shard builds its own suffix array and BWT.
3. Merge each block's BWTs by interleave refinement (see `bwt`), which yields the common prefix lengths.
4. Adjacent suffixes that share a full window form an interval. Its first document keeps the window, and the
   rest are duplicates. Merge duplicate windows into spans and join them back to every occurrence of the passage.

A skewed key may have too many passages for one block, e.g. from thousands of near-duplicates or a common line.
These are split again into pieces keyed by anchor and, if still too large, into single windows. Most pieces of
near-duplicates are identical, so the task that splits them also deduplicates them locally, as in step 1.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from issuerbook.llm import bwt
from issuerbook.llm.anchors import anchor_length, pieces, shared_passages
from issuerbook.llm.arrays import Lists, sizes_to_bounds, run_starts
from issuerbook.llm.corpus import (
    left_join_facts,
    select_with_identity,
    row_identity,
    with_struct_fields,
)
from issuerbook.llm.spans import (
    Spans,
    to_byte_lists,
    merge_spans,
    extract_spans,
    remove_spans,
)
from issuerbook.llm.staging import stage
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.workspace import tidy

# Target passage bytes per block, and the upper limit for a single key.
BLOCK_BYTES = 1 << 19
SHARDS_PER_BLOCK = 4

_ROW_KEY = ["doc_id", "version"]
_PASSAGE_KEY = ["key", "digest"]
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SHARD_SCHEMA = (
    "block bigint, transform binary, suffixes binary, "
    "passages array<struct<key: bigint, digest: bigint, doc_id: bigint, size: bigint>>"
)
_DUPLICATE_SPANS_SCHEMA = f"key bigint, digest bigint, spans {_SPANS_SCHEMA}"
_PARENT_KEY = ["whole_key", "whole_digest"]
_PIECES_SCHEMA = f"whole_key bigint, whole_digest bigint, doc_id bigint, start bigint, key bigint, bytes binary, spans {_SPANS_SCHEMA}"
_DEDUP_RESULT_SCHEMA = (
    f"struct<kept: binary, n_bytes: bigint, n_removed: bigint, spans: {_SPANS_SCHEMA}>"
)
_PIECE_BATCH_SIZE = 1 << 16


@tidy
def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every sequence of at least `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Adds `kept` (the remaining bytes), `n_bytes` (before removal), `n_removed`, and `spans`: the maximal removed
    spans as zero-based byte offsets, end exclusive. Removal can split a character, so `kept` is binary; use
    `decode_kept_bytes` to read it as text. Duplicates are detected on the input and never cross text boundaries.

    Null texts are treated as empty, short texts are unchanged, and texts of any length are searched in full.
    Matches within a text or between rows with the same `doc_id`, such as duplicate rows, are ignored.
    Rows with a null `doc_id` are excluded from matching.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = select_with_identity(docs, "text").where(
        col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    passages = shared_passages(texts, min_bytes)
    duplicate_spans = stage(
        _find_duplicate_spans(
            passages, _ROW_KEY, min_bytes, [anchor_length(min_bytes), min_bytes]
        )
    )
    dedup_result = arrow_udf(_remove_duplicate_spans, _DEDUP_RESULT_SCHEMA)(
        coalesce("text", lit("")), coalesce("spans", array())
    )
    return with_struct_fields(
        left_join_facts(docs, duplicate_spans, row_identity()),
        dedup_result,
        ["kept", "n_bytes", "n_removed", "spans"],
    )


def decode_kept_bytes(column: Column | str = "kept") -> Column:
    """Decode the remaining bytes as UTF-8, replacing partial characters with U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def _find_duplicate_spans(
    passages: DataFrame,
    parent_key: list[str],
    window: int,
    anchor_lengths: Sequence[int],
) -> DataFrame:
    """Return the `spans` that also occur in earlier documents, grouped by `parent_key`. Spans may overlap."""
    passages = passages.withColumn("digest", xxhash64("bytes"))
    distinct_passages = stage(
        passages.groupBy(*_PASSAGE_KEY, "bytes").agg(F.min("doc_id").alias("doc_id"))
    )
    key_sizes = stage(
        distinct_passages.groupBy("key").agg(F.sum(octet_length("bytes")).alias("load"))
    )
    is_skewed = (col("load") > BLOCK_BYTES) & lit(bool(anchor_lengths))
    n_skewed_keys, n_bytes = key_sizes.agg(
        count_if(is_skewed), F.sum(when(~is_skewed, col("load")))
    ).first()

    unskewed_passages = (
        skew_safe_join(
            distinct_passages, key_sizes.where(is_skewed), ["key"], "left_anti"
        )
        if n_skewed_keys
        else distinct_passages
    )
    duplicate_spans = _find_duplicates_by_index(
        unskewed_passages, math.ceil((n_bytes or 1) / BLOCK_BYTES), window
    )
    if n_skewed_keys:
        skewed_passages = skew_safe_join(
            distinct_passages, key_sizes.where(is_skewed), ["key"], "left_semi"
        )
        resplit_rows = stage(
            skewed_passages.mapInArrow(
                partial(_resplit_passages, window, anchor_lengths[0]), _PIECES_SCHEMA
            )
        )
        is_piece = col("key").isNotNull()
        piece_spans = _find_duplicate_spans(
            resplit_rows.where(is_piece).drop("spans"),
            _PARENT_KEY,
            window,
            anchor_lengths[1:],
        )
        skewed_spans = piece_spans.union(
            resplit_rows.where(~is_piece).select(*_PARENT_KEY, "spans")
        )
        duplicate_spans = duplicate_spans.union(
            skewed_spans.groupBy(*_PARENT_KEY).agg(flatten(collect_list("spans")))
        )

    passage_results = distinct_passages.select(
        *_PASSAGE_KEY, col("doc_id").alias("first_doc")
    ).join(duplicate_spans, _PASSAGE_KEY, "left")
    occurrences = passages.withColumn("size", octet_length("bytes").cast("long")).drop(
        "bytes"
    )
    full_span = array(
        struct(lit(0).cast("long").alias("start"), col("size").alias("end"))
    )
    # The first document contains the entire passage, so occurrences in later documents are removed in full.
    relative_spans = when(col("doc_id") > col("first_doc"), full_span).otherwise(
        col("spans")
    )
    occurrence_spans = skew_safe_join(
        occurrences, stage(passage_results), _PASSAGE_KEY
    ).withColumn("span", explode(relative_spans))
    parent_span = struct(
        *(
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    return occurrence_spans.groupBy(*parent_key).agg(
        collect_set(parent_span).alias("spans")
    )


def _find_duplicates_by_index(
    distinct_passages: DataFrame, n_blocks: int, window: int
) -> DataFrame:
    """Return the `spans` of each distinct passage that also occur in a passage with a smaller `doc_id`."""
    block = pmod(xxhash64("key"), lit(n_blocks))
    shard = pmod("digest", lit(SHARDS_PER_BLOCK))
    # Set the partition count explicitly: sorting and merging cost far more per byte than Spark's task sizing assumes.
    n_partitions = min(
        n_blocks,
        max(
            n_blocks // 16,
            4 * distinct_passages.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    return (
        distinct_passages.withColumns({"block": block, "shard": shard})
        .repartition(n_partitions, "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(lambda passages: _transformed(window, passages), _SHARD_SCHEMA)
        .repartition(n_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            lambda shards: _find_duplicates_in_shards(window, shards),
            _DUPLICATE_SPANS_SCHEMA,
        )
    )


def _transformed(window: int, passages: pa.Table) -> pa.Table:
    """Return a single row with the BWT and suffix array of a shard's concatenated passages."""
    data = to_byte_lists(passages["bytes"])
    suffixes = bwt.suffix_array(data.values, window)
    metadata = (
        passages.select([*_PASSAGE_KEY, "doc_id"])
        .append_column("size", [data.sizes])
        .to_struct_array()
    )
    return pa.table(
        {
            "block": passages["block"][:1],
            "transform": [bwt.transform(data.values, suffixes).tobytes()],
            "suffixes": [suffixes.astype(np.int32).tobytes()],
            "passages": pa.ListArray.from_arrays(
                [0, len(metadata)], metadata.combine_chunks()
            ),
        }
    )


def _find_duplicates_in_shards(window: int, shards: pa.Table) -> pa.Table:
    transforms = to_byte_lists(shards["transform"])
    merged = bwt.merge(np.split(transforms.values, transforms.bounds[1:-1]), window)
    suffixes = (
        to_byte_lists(shards["suffixes"]).values.view(np.int32)
        + transforms.bounds[transforms.rows]
    )

    keys, digests, doc_ids, sizes = (
        shards["passages"].combine_chunks().flatten().flatten()
    )
    passages = Lists(transforms.values, sizes_to_bounds(sizes.to_numpy()))
    positions = suffixes[merged.rows]
    rows = passages.rows[positions]
    # A window that crosses a passage boundary counts as neither an original nor a duplicate.
    in_bounds = positions + window <= passages.bounds[rows + 1]
    rows = rows[in_bounds]
    positions = positions[in_bounds]
    interval_ids = np.cumsum(merged.common < window)[in_bounds]

    suffix_doc_ids = doc_ids.to_numpy()[rows]
    is_interval_start = run_starts(interval_ids)
    is_duplicate = (
        suffix_doc_ids
        > np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_interval_start))[
            np.cumsum(is_interval_start) - 1
        ]
    )
    starts = positions[is_duplicate] - passages.bounds[rows[is_duplicate]]
    spans = merge_spans(rows[is_duplicate], starts, starts + window)
    return pa.table(
        {"key": keys, "digest": digests, "spans": spans.to_arrow(len(keys))}
    ).take(np.unique(spans.rows))


def _resplit_passages(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = to_byte_lists(batch["bytes"]).bounds[:-1]
        split_points = [*np.flatnonzero(run_starts(offsets // BLOCK_BYTES)), len(batch)]
        for passages in (
            batch[start:end] for start, end in zip(split_points, split_points[1:])
        ):
            data = to_byte_lists(passages["bytes"])
            spans, anchors = pieces(data, window, anchor_bytes)
            for chunk in (
                slice(i, i + _PIECE_BATCH_SIZE)
                for i in range(0, len(anchors), _PIECE_BATCH_SIZE)
            ):
                yield from _deduplicate_pieces(
                    passages, data, spans.where(chunk), anchors[chunk]
                ).to_batches()


def _deduplicate_pieces(
    passages: pa.RecordBatch, data: Lists, spans: Spans, anchors: np.ndarray
) -> pa.Table:
    """Return a row per piece not in an earlier document of this batch, plus a row per passage with duplicate `spans`."""
    contents = extract_spans(data, spans)
    doc_ids = passages["doc_id"].to_numpy()[spans.rows]
    content_ids = contents.dictionary_encode().indices.to_numpy()
    first_doc_ids = np.full(len(doc_ids), doc_ids.max())
    np.minimum.at(first_doc_ids, content_ids, doc_ids)
    is_first = doc_ids == first_doc_ids[content_ids]

    def with_parent_key(rows: np.ndarray, **columns) -> pa.Table:
        return pa.table(
            {
                name: passages[source_col].take(rows)
                for name, source_col in zip(_PARENT_KEY, _PASSAGE_KEY)
            }
            | columns
        )

    piece_table = with_parent_key(
        spans.rows,
        doc_id=doc_ids,
        start=spans.starts,
        key=anchors.view(np.int64),
        bytes=contents,
    )
    duplicate_spans = merge_spans(*spans.where(~is_first))
    affected_rows = np.unique(duplicate_spans.rows)
    span_table = with_parent_key(
        affected_rows, spans=duplicate_spans.to_arrow(len(passages)).take(affected_rows)
    )
    return pa.concat_tables(
        [piece_table.filter(is_first), span_table], promote_options="default"
    )


def _remove_duplicate_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    merged_spans = merge_spans(
        rows, *(field.to_numpy() for field in spans.flatten().flatten())
    )
    columns = [
        remove_spans(texts, merged_spans),
        to_byte_lists(texts).sizes,
        merged_spans.totals(len(texts)),
        merged_spans.to_arrow(len(texts)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["kept", "n_bytes", "n_removed", "spans"]
    )
