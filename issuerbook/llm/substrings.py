"""Word-level substring deduplication across documents, using seed-and-extend.

Winnowing (Schleimer et al., 2003) selects an anchor in every window of `min_words` words: the n-gram of
`anchor_words` words with the smallest hash. Identical windows select the same anchor, and adjacent
windows usually share one, so only about one word in five starts a seed.

1. Join seeds on their anchor, dropping anchors that occur in only one document.
2. Extend each seed left and right, word by word, against the first document containing the anchor.
   Extension is limited to the windows that selected the seed; the next seed continues the match.
3. A window that does not match the first document may still match another earlier one. Group these few
   windows by content, which finds every remaining match without enumerating document pairs.
4. Merge each document's overlapping matches into maximal repeats and remove them.

Every step is an aggregation or a join that Spark can split, so a passage may occur in any number of documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    reverse,
    sequence,
    shiftleft,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from issuerbook.llm.arrays import Lists, sizes_to_bounds, concat_ranges, run_starts
from issuerbook.llm.corpus import (
    left_join_facts,
    select_with_identity,
    row_identity,
    with_struct_fields,
)
from issuerbook.llm.staging import stage
from issuerbook.llm.words import (
    hash_ngrams,
    iter_text_slices,
    tokenize_whitespace,
    make_text_udf,
    word_offsets,
)
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.workspace import workspace

_ROW_KEY = ["doc_id", "version"]
_SEED_SCHEMA = "anchor bigint, position int, n_before int, n_after int"
_SEED_ARRAY_SCHEMA = f"array<struct<{_SEED_SCHEMA}>>"
_SEED_CONTEXT_SCHEMA = f"doc_id bigint, version int, {_SEED_SCHEMA}, is_first boolean, before string, after string"
_DEDUP_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, repeats: array<struct<start: bigint, end: bigint>>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the
    input, so the first document containing a passage always keeps it. `anchor_words` affects only performance.

    Replaces `text`, and adds `n_words` (before removal), `n_removed`, and `repeats`: the maximal removed
    spans as zero-based word positions, end exclusive. Whitespace following a removed span is also removed.
    Null, empty and short texts are unchanged, and very long texts are searched in full. Matches within a text
    or between rows with the same `doc_id` are ignored. Rows with a null `doc_id` are excluded from matching.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = select_with_identity(docs, "text").where(col("doc_id").isNotNull())
    winnow_udf = make_text_udf(
        partial(_winnow, min_words, anchor_words), _SEED_ARRAY_SCHEMA
    )
    seeds = texts.select(*_ROW_KEY, inline(winnow_udf("text")))
    with workspace() as ws:
        shared_anchors = stage(_find_first_docs(seeds, ["anchor"]))
        is_first = (col("doc_id") == col("first_doc")).alias("is_first")
        seeds_by_doc = stage(
            skew_safe_join(seeds, shared_anchors, ["anchor"])
            .groupBy(*_ROW_KEY)
            .agg(
                collect_set(
                    struct("anchor", "position", "n_before", "n_after", is_first)
                ).alias("seeds")
            )
        )
        seed_contexts = stage(
            texts.join(seeds_by_doc, _ROW_KEY).mapInArrow(
                partial(_with_seed_context, anchor_words), _SEED_CONTEXT_SCHEMA
            )
        )
        reference_contexts = (
            seed_contexts.where("is_first")
            .groupBy("anchor")
            .agg(F.min(struct("before", "after")).alias("first"))
        )
        extended_seeds = stage(_extend_seeds(seed_contexts, stage(reference_contexts)))
        matches = _find_first_doc_matches(
            extended_seeds, min_words, anchor_words
        ).unionByName(_find_remaining_matches(extended_seeds, min_words, anchor_words))
        packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
        matches_by_doc = ws.keep(
            stage(
                matches.groupBy(*_ROW_KEY).agg(
                    collect_set(packed_span).alias("repeats")
                )
            )
        )
    dedup_result = arrow_udf(_remove_matches_batch, _DEDUP_RESULT_SCHEMA)(
        "text", coalesce("repeats", array())
    )
    return with_struct_fields(
        left_join_facts(docs, matches_by_doc, row_identity()),
        dedup_result,
        ["text", "n_words", "n_removed", "repeats"],
    )


def _find_first_docs(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the keys that occur in multiple documents, with the smallest `doc_id` as `first_doc`."""
    doc_id_ranges = df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    return doc_id_ranges.where(col("first_doc") < col("last_doc")).drop("last_doc")


def _extend_seeds(seed_contexts: DataFrame, reference_contexts: DataFrame) -> DataFrame:
    """Count the words to the `left` and `right` that match the reference context. Keep context only on a mismatch.

    The reference seed, taken from the anchor's first document, is not a duplicate and is excluded.
    """
    is_reference = col("is_first") & (struct("before", "after") == col("first"))
    candidates = skew_safe_join(seed_contexts, reference_contexts, ["anchor"]).where(
        ~is_reference
    )
    extended_seeds = candidates.withColumns(
        {
            "left": _count_matching_words("before", backwards=True),
            "right": _count_matching_words("after", backwards=False),
        }
    )
    has_mismatch = (col("left") < col("n_before")) | (col("right") < col("n_after"))
    unmatched = when(
        has_mismatch, struct("anchor", "n_before", "n_after", "before", "after")
    )
    return extended_seeds.select(
        *_ROW_KEY, "position", "left", "right", "is_first", unmatched.alias("unmatched")
    )


def _count_matching_words(context_col: str, backwards: bool) -> Column:
    """Count words outward from the anchor up to the first mismatch with the reference context."""
    context = col(context_col)
    reference = col("first")[context_col]
    words = [
        reverse(split(side, " ")) if backwards else split(side, " ")
        for side in (context, reference)
    ]
    first_mismatch = array_position(
        zip_with(*words, lambda x, y: x.eqNullSafe(y)), False
    )
    return when(context == reference, col(f"n_{context_col}")).otherwise(
        (first_mismatch - 1).cast("int")
    )


def _find_first_doc_matches(
    extended_seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    start = col("position") - col("left")
    end = col("position") + anchor_words + col("right")
    matches = extended_seeds.where(~col("is_first") & (end - start >= min_words))
    return matches.select(*_ROW_KEY, start.alias("start"), end.alias("end"))


def _find_remaining_matches(
    extended_seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Find matches among windows that differ from the reference, trying each `min_words` window around a seed."""
    n_context_words = min_words - anchor_words
    to_left = col("to_left")
    to_right = n_context_words - col("to_left")
    context_hash = xxhash64(
        call_function("substring_index", col("before"), lit(" "), -to_left),
        call_function("substring_index", col("after"), lit(" "), to_right),
        to_left,
    )
    windows = (
        extended_seeds.where(col("unmatched").isNotNull())
        .select(*_ROW_KEY, "position", "left", "right", "unmatched.*")
        .withColumn(
            "to_left", explode(sequence(n_context_words - col("n_after"), "n_before"))
        )
        .where((to_left > col("left")) | (to_right > col("right")))
        .select(
            *_ROW_KEY,
            "anchor",
            context_hash.alias("grown"),
            (col("position") - to_left).alias("start"),
        )
    )
    join_keys = ["anchor", "grown"]
    duplicates = skew_safe_join(
        windows, _find_first_docs(windows, join_keys), join_keys
    ).where(col("doc_id") > col("first_doc"))
    return duplicates.select(
        *_ROW_KEY, "start", (col("start") + min_words).alias("end")
    )


def _winnow(min_words: int, anchor_words: int, texts: pa.Array) -> pa.Array:
    """Return each text's seeds, with the number of words their windows cover before and after the anchor."""
    words = tokenize_whitespace(texts).hashes
    ngram_hashes = hash_ngrams(words.values, anchor_words)
    n_context_words = min_words - anchor_words
    # Pack each candidate's window offset into the low bits of its hash, so the minimum also gives the argmin.
    offset_mask = np.uint64((1 << n_context_words.bit_length()) - 1)
    masked_hashes = ngram_hashes & ~offset_mask
    n_windows = max(len(ngram_hashes) - n_context_words, 0)
    min_hashes = masked_hashes[:n_windows].copy()
    for offset in range(1, n_context_words + 1):
        np.minimum(
            min_hashes,
            masked_hashes[offset : offset + n_windows] | offset,
            out=min_hashes,
        )

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.sizes - min_words + 1, 0)
    )
    window_anchors = window_starts + (min_hashes[window_starts] & offset_mask).view(
        np.int64
    )
    is_run_start = run_starts(window_anchors)
    anchors = window_anchors[is_run_start]
    bounds = np.searchsorted(anchors, words.bounds)
    fields = {
        "position": anchors - np.repeat(words.bounds[:-1], np.diff(bounds)),
        "n_before": anchors - window_starts[is_run_start],
        "n_after": window_starts[np.roll(is_run_start, -1)] + n_context_words - anchors,
    }
    columns = [
        ngram_hashes[anchors].view(np.int64),
        *(field.astype(np.int32) for field in fields.values()),
    ]
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32),
        pa.StructArray.from_arrays(columns, ["anchor", *fields]),
    )


def _with_seed_context(
    anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode to one row per seed, adding the words `before` and `after` its anchor."""
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            rows = batch.slice(offset, len(texts))
            offset = offset + len(texts)
            seeds = rows["seeds"].flatten()
            row_indices = np.repeat(np.arange(len(rows)), rows["seeds"].value_lengths())
            words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(texts))
            position, n_before, n_after = (
                seeds.field(name).to_numpy()
                for name in ("position", "n_before", "n_after")
            )
            anchors = words.offsets.to_numpy()[row_indices] + position
            before = _extract_phrases(words.values, anchors - n_before, n_before)
            after = _extract_phrases(words.values, anchors + anchor_words, n_after)
            columns = [
                *rows.select(_ROW_KEY).take(row_indices).columns,
                *seeds.flatten(),
                before,
                after,
            ]
            yield pa.record_batch(
                columns, [*_ROW_KEY, *seeds.type.names, "before", "after"]
            )


def _extract_phrases(
    words: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Return the space-joined words of each (start, size) range."""
    phrase_words = pa.ListArray.from_arrays(
        sizes_to_bounds(sizes).astype(np.int32),
        words.take(concat_ranges(starts, sizes)),
    )
    return pc.binary_join(phrase_words, " ")


def _remove_matches_batch(texts: pa.Array, matches: pa.Array) -> pa.Array:
    results, offset = [], 0
    for chunk in iter_text_slices(texts):
        null_mask = (
            texts.slice(offset, len(chunk)).is_null().to_numpy(zero_copy_only=False)
        )
        results.append(
            _remove_matches(
                chunk, null_mask, Lists.from_arrow(matches.slice(offset, len(chunk)))
            )
        )
        offset += len(chunk)
    return pa.concat_arrays(results)


def _remove_matches(texts: pa.Array, null_mask: np.ndarray, matches: Lists) -> pa.Array:
    """Merge each text's matches, packed as `start << 32 | end`, into maximal repeats and remove them."""
    words = word_offsets(texts)
    matches = matches.as_sets()
    # Put the row index in the high bits, so a single running maximum works across all rows.
    row_offsets = matches.rows << 32
    starts, ends = np.divmod(matches.values.view(np.int64), 1 << 32)
    running_max_end = np.maximum.accumulate(ends + row_offsets)
    is_span_start = starts + row_offsets > np.concatenate([[-1], running_max_end])[:-1]
    repeats = Lists(starts, matches.bounds).where(is_span_start)
    ends = (running_max_end - row_offsets)[np.roll(is_span_start, -1)]

    output_texts = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(repeats.sizes).tolist():
        text, row_slice = output_texts[row], slice(*repeats.bounds[row : row + 2])
        offsets = np.append(
            words.values[slice(*words.bounds[row : row + 2])], len(text)
        )
        retained_ranges = zip(
            [0, *offsets[ends[row_slice]]],
            [*offsets[repeats.values[row_slice]], len(text)],
        )
        output_texts[row] = b"".join(text[start:end] for start, end in retained_ranges)
    spans = pa.StructArray.from_arrays([repeats.values, ends], ["start", "end"])
    columns = {
        "text": pa.array(output_texts, pa.binary(), mask=null_mask).view(pa.string()),
        "n_words": words.sizes,
        "n_removed": np.diff(sizes_to_bounds(ends - repeats.values)[repeats.bounds]),
        "repeats": pa.ListArray.from_arrays(repeats.bounds.astype(np.int32), spans),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
