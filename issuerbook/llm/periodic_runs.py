"""Find and collapse periodic runs of words, such as looping model output or scraped menus.

A run of period q is a span in which words q positions apart are equal. Periods are grouped into octaves,
[2^j, 2^(j+1)). For each octave, a text gets evenly spaced boundaries, close enough that every run in the octave
crosses one. Each boundary has a tile, a window of words extending to the two adjacent boundaries.

1. Explode each text into overlapping tiles. A few comparisons per period prune nearly all tiles of ordinary
   prose, with no false negatives. The rest are repartitioned across the cluster, regardless of source text.
2. Process each tile independently. Forward and backward Z-functions from its boundary give the matching span
   for every period in the octave at once. Each such span is a fragment.
3. Shuffle fragments by document and period, and merge overlapping or adjacent ones into maximal runs.

A text of n words takes O(n log n) work however repetitive it is. Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)

from issuerbook.llm.arrays import Lists, sizes_to_bounds, concat_ranges
from issuerbook.llm.corpus import (
    left_join_sparse_facts,
    select_with_identity,
    with_struct_fields,
)
from issuerbook.llm.spans import merge_spans, remove_spans
from issuerbook.llm.staging import stage
from issuerbook.llm.words import tokenize_whitespace, make_text_udf, word_offsets

_ROW_KEY = ["doc_id", "version"]
_TILE_FIELDS = ("octave", "boundary", "first", "words")
_TILES_SCHEMA = "array<struct<octave: bigint, boundary: bigint, first: bigint, words: array<bigint>>>"
_FRAGMENTS_SCHEMA = (
    "doc_id bigint, version int, period bigint, start bigint, end bigint"
)
_COLLAPSED_SCHEMA = "struct<text: string, n_dropped: bigint>"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least `min_words` words and at least `min_repeats` repetitions of its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")

    def spacing(self, octave: int) -> int:
        """Return the octave's boundary spacing, a lower bound on a run's consecutive matches at a lag of one period."""
        return max(self.min_words - (2 * octave - 1), (self.min_repeats - 1) * octave)


def find_runs(docs_df: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add `runs`: each maximal run with its `start` (0-based word offset), `length` and smallest `period`.

    Words are split on ASCII whitespace and compared without normalization. Runs are sorted by start and then
    period, and may overlap or nest. A null or empty text has none. There is no limit on text or period
    length. Results depend only on the text, so null ids and duplicate rows are handled like any other row.
    """
    tiles_df = select_with_identity(
        docs_df, inline(make_text_udf(partial(tiles_of, rule), _TILES_SCHEMA)("text"))
    )
    fragments_df = tiles_df.repartition(*_ROW_KEY, "octave", "boundary").mapInArrow(
        partial(_extract_fragments, rule), _FRAGMENTS_SCHEMA
    )
    joined_df = left_join_sparse_facts(
        docs_df, stage(_merge_fragments(fragments_df, rule))
    )
    return joined_df.withColumn("runs", coalesce("runs", array()))


def collapse_runs(docs_df: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse each run from `find_runs` to its first period: replace `text`, and add `runs` and `n_dropped` (words).

    Runs are detected on the input text only. A dropped word's trailing whitespace is also removed. Texts
    without runs, including nulls, are unchanged.
    """
    collapsed = arrow_udf(_collapse, _COLLAPSED_SCHEMA)("text", "runs")
    return with_struct_fields(
        find_runs(docs_df, rule), collapsed, ["text", "n_dropped"]
    )


def tiles_of(rule: RunRule, texts: pa.Array) -> pa.Array:
    """Return each text's tiles that may contain part of a run. A tile's `words` start at word offset `first`."""
    words = tokenize_whitespace(texts).hashes
    octaves = [
        1 << power
        for power in range(int(words.sizes.max() // rule.min_repeats).bit_length())
    ]
    candidates = [
        _find_candidate_boundaries(words, octave, rule.spacing(octave))
        for octave in octaves
    ]
    rows, octave, boundary, spacing = np.unique(
        np.hstack([np.zeros((4, 0), np.int64), *candidates]), axis=1
    )

    tile_starts = np.maximum(boundary - spacing, 0)
    sizes = np.minimum(boundary + spacing + 2 * octave, words.sizes[rows]) - tile_starts
    tile_words = Lists(
        words.values[concat_ranges(words.bounds[rows] + tile_starts, sizes)],
        sizes_to_bounds(sizes),
    )
    tiles = pa.StructArray.from_arrays(
        [octave, boundary, tile_starts, tile_words.to_arrow()], _TILE_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), tiles
    )


def _find_candidate_boundaries(words: Lists, octave: int, spacing: int) -> np.ndarray:
    """Return the row, octave, position and spacing of each boundary that a run in this octave may cross.

    Such a run matches at the boundary. Since it has `spacing` consecutive matches, it also matches at
    any distance up to half of `spacing`, on at least one side.
    """
    values = words.values
    counts = np.where(
        words.sizes >= spacing + octave, (words.sizes - octave - 1) // spacing + 1, 0
    )
    rows = np.repeat(np.arange(len(counts)), counts)
    positions = spacing * concat_ranges(0, counts)
    flat_idx = words.bounds[rows] + positions
    lookahead = values.take(
        flat_idx[:, None] + np.arange(octave, 2 * octave), mode="clip"
    )
    tile_idx, periods = np.nonzero(lookahead == values[flat_idx, None])
    periods += octave
    for shift in range(1, spacing.bit_length()):
        probe_idx = flat_idx[tile_idx] + np.array([[-1], [1]]) * (spacing >> shift)
        is_match = (
            values.take(probe_idx, mode="clip")
            == values.take(probe_idx + periods, mode="clip")
        ).any(axis=0)
        tile_idx = tile_idx[is_match]
        periods = periods[is_match]
    tile_idx = np.unique(tile_idx)
    return np.stack(
        np.broadcast_arrays(rows[tile_idx], octave, positions[tile_idx], spacing)
    )


def z_function(symbols: list) -> list[int]:
    """Return the length of the longest common prefix of `symbols` and each of its suffixes."""
    size = len(symbols)
    lengths, left, right = [size] * size, 0, 0
    for i in range(1, size):
        length = min(lengths[i - left], right - i) if i < right else 0
        while i + length < size and symbols[length] == symbols[i + length]:
            length += 1
        lengths[i] = length
        if i + length > right:
            left, right = i, i + length
    return lengths


def tile_fragments(
    rule: RunRule, words: list[int], boundary: int, octave: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(period, start, end)` for each span around a tile's `boundary` whose words repeat one period later."""
    spacing = rule.spacing(octave)
    before = words[:boundary]
    after = words[boundary:]
    z_forward = z_function(after)
    # Match the words before the boundary in reverse, ending at each position up to `2 * octave` words after it.
    period_limit = min(2 * octave, len(after))
    z_backward = z_function(
        [*before[::-1], None, *words[: boundary + period_limit][::-1]]
    )
    min_period = 1
    for period in range(octave, period_limit):
        while min_period + z_forward[min_period] < period:
            min_period += 1
        # Skip non-primitive periods: if the repeating unit is itself a repetition, the shorter period covers the span.
        if z_forward[period] and (min_period == period or period % min_period):
            left = z_backward[boundary + 1 + period_limit - period]
            right = z_forward[period]
            if left + right >= spacing:
                yield period, boundary - left, boundary + right


def _extract_fragments(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Lists.from_arrow(batch["words"])
        records = []
        for row, (octave, boundary, tile_start) in enumerate(
            zip(*(batch[name].to_pylist() for name in _TILE_FIELDS[:3]))
        ):
            tile = words.values[words.bounds[row] : words.bounds[row + 1]].tolist()
            fragments = tile_fragments(rule, tile, boundary - tile_start, octave)
            records += [
                (row, period, tile_start + start, tile_start + end)
                for period, start, end in fragments
            ]
        rows, *columns = np.array(records, np.int64).reshape(-1, 4).T
        yield pa.record_batch(
            [*batch.select(_ROW_KEY).take(rows).columns, *columns],
            [*_ROW_KEY, "period", "start", "end"],
        )


def _merge_fragments(fragments_df: DataFrame, rule: RunRule) -> DataFrame:
    """Return `runs` for each text that has any. A window partition holds the distinct fragments of one text and period."""
    partition_cols = [*_ROW_KEY, "period"]
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs_df = (
        fragments_df.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run_no", count_if("after_gap").over(window))
        .groupBy(*partition_cols, "run_no")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start") + col("period")).alias("length"),
        )
        .where(
            col("length")
            >= greatest(lit(rule.min_words), rule.min_repeats * col("period"))
        )
    )
    sortable_run = struct(
        "start", "period", struct("start", "length", "period").alias("run")
    )
    return runs_df.groupBy(*_ROW_KEY).agg(
        sort_array(collect_list(sortable_run))["run"].alias("runs")
    )


def _collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
    start, length, period = (field.to_numpy() for field in runs.flatten().flatten())
    drop_spans = merge_spans(rows, start + period, start + length)

    affected_rows, local_idx = np.unique(drop_spans.rows, return_inverse=True)
    offsets = word_offsets(texts.take(affected_rows).cast(pa.string()), with_end=True)
    start_offsets, end_offsets = (
        offsets.values[offsets.bounds[local_idx] + word_idx]
        for word_idx in (drop_spans.starts, drop_spans.ends)
    )
    collapsed_texts = remove_spans(
        texts, drop_spans._replace(starts=start_offsets, ends=end_offsets)
    ).cast(pa.string(), safe=False)
    return pa.StructArray.from_arrays(
        [collapsed_texts, drop_spans.totals(len(texts))], ["text", "n_dropped"]
    )
