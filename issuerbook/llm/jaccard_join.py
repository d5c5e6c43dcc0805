"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would saturate its bitmaps and prune nothing, so the corpus is first split
into blocks by prefix and length filtering, which has no false negatives. Under a global shingle ordering, two
similar sets must share a prefix shingle (Chaudhuri et al., 2006) and be close in size. Any ordering gives the
same result; this one puts frequent shingles last so that boilerplate does not generate candidate pairs.
`linking` builds the blocks, and `signature_tree` searches each one with a dual-tree traversal.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from issuerbook.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    sizes_to_bounds,
    mix64,
    concat_ranges,
)
from issuerbook.llm.corpus import left_join_facts
from issuerbook.llm.linking import as_fraction, find_similarity_components
from issuerbook.llm.staging import stage
from issuerbook.llm.words import shingle_sets, iter_text_slices
from issuerbook.workspace import workspace

# The shingle frequency table has this many one-byte cells. Only those with the highest counts are populated.
_NUM_CELLS = 1 << 24
_COMMON_CELLS = 1 << 20
# A batch emits a count for a shingle only if at least this many of its documents contain it.
_MIN_BATCH_FREQUENCY = 3
_LEVEL_BITS = 6


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Link every pair of documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are n-grams of `shingle_words` words, ASCII-lowercased; a shorter text yields a single shingle.
    Adds `n_shingles` and `component_id`, the minimum `doc_id` in the connected component. With `count_links`, also
    adds `n_links`: the number of other documents linked directly, including exact duplicates. Counting requires
    an all-pairs comparison within a cluster of near duplicates, which grouping alone avoids.

    Null or blank texts have no shingles and no links, and long texts are not truncated. Rows that share a
    `doc_id` are treated as one document, represented by the text with the most shingles. Rows with a null `doc_id`
    are not compared and get nulls in the added columns.
    """
    return left_join_facts(
        docs,
        _compute_groups(docs, shingle_words, threshold, count_links),
        {"doc_id": col("doc_id")},
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the one with the minimum `doc_id` in each `jaccard_groups` component.

    Rows with a null `doc_id` or no words have no links and are kept. Rows are also deduplicated on
    `doc_id` and `text`, with nulls treated as equal.
    """
    groups = _compute_groups(docs, shingle_words, threshold, count_links=False)
    duplicate_ids = groups.where(col("component_id") < col("doc_id")).select("doc_id")
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return deduplicated.to(docs.schema)


def _compute_groups(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    fraction = as_fraction(threshold)
    frequencies_bc = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(docs, shingle_words)
    )
    try:
        return find_similarity_components(
            docs,
            shingle_words,
            fraction,
            lambda sets: prefix_keys(sets, fraction, frequencies_bc.value),
            count_links,
        )
    finally:
        frequencies_bc.destroy()


def prefix_keys(sets: Lists, threshold: Fraction, frequencies: np.ndarray) -> Lists:
    """Build blocking keys from each set's rarest shingles and size class. Similar sets share at least one key.

    A set also emits keys for the next size class so that it can match larger sets. A shorter prefix is enough
    there, because matching a larger set requires more overlap.
    """
    levels = frequencies[_cells(sets.values)].astype(np.uint64)
    sorted_sets = Lists(
        levels << 64 - _LEVEL_BITS | sets.values >> _LEVEL_BITS, sets.bounds
    ).ascending()
    sizes, (numer, denom) = sets.sizes, threshold.as_integer_ratio()
    size_class, max_class = np.searchsorted(
        _size_class_starts(threshold), [sizes, sizes * denom // numer], "right"
    )
    prefix_len = np.minimum(sizes * (denom - numer) // denom + 1, sizes)
    next_prefix_len = np.where(
        max_class > size_class, sizes * (denom - numer) // (denom + numer) + 1, 0
    )

    lengths = np.column_stack([prefix_len, next_prefix_len]).ravel()
    classes = np.repeat(np.column_stack([size_class, max_class]).ravel(), lengths).view(
        np.uint64
    )
    shingles = sorted_sets.values[
        concat_ranges(np.repeat(sets.bounds[:-1], 2), lengths)
    ]
    return Lists(
        mix64(shingles + classes * GOLDEN_GAMMA),
        sizes_to_bounds(prefix_len + next_prefix_len),
    )


def _size_class_starts(threshold: Fraction) -> list[int]:
    """Return size class lower bounds, spaced by the squared threshold so similar sets are at most one class apart."""
    (numer, denom), starts = min(threshold, Fraction(19, 20)).as_integer_ratio(), [1]
    while starts[-1] < 1 << 32:
        starts.append(starts[-1] * denom**2 // numer**2 + 1)
    return starts


def _estimate_shingle_frequencies(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Return the bit length of each cell's frequent-shingle count. Affects performance only, not results."""
    counts = docs.select("text").mapInArrow(
        partial(_count_frequent_shingles, shingle_words), "cell bigint, count bigint"
    )
    level = length(F.bin(F.sum("count"))).cast("tinyint").alias("level")
    with workspace():
        levels = stage(counts.groupBy("cell").agg(level))
        histogram = sorted(levels.groupBy("level").count().collect(), reverse=True)
        running_totals = accumulate(count for _, count in histogram)
        top_levels = [
            level
            for (level, _), n_cells in zip(histogram, running_totals)
            if n_cells <= _COMMON_CELLS
        ]
        top_cells = levels.where(col("level").isin(top_levels)).toArrow()
    frequencies = np.zeros(_NUM_CELLS, np.uint8)
    frequencies[top_cells["cell"].to_numpy()] = top_cells["level"].to_numpy()
    return frequencies


def _count_frequent_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = np.concatenate(
            [
                shingle_sets(texts, shingle_words).values
                for texts in iter_text_slices(batch["text"])
            ]
        )
        shingles.sort()
        lag = _MIN_BATCH_FREQUENCY - 1
        frequent, excess_counts = np.unique(
            shingles[lag:][shingles[lag:] == shingles[:-lag]], return_counts=True
        )
        yield pa.record_batch({"cell": _cells(frequent), "count": excess_counts + lag})


def _cells(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & _NUM_CELLS - 1
