"""Detect benchmark contamination in a corpus, including edited copies of benchmark items.

1. Hash each item with multiple CGK walks (see `cgk`), splitting longer items into pieces. At least one piece
   has no more than the average number of edits, so a deleted or inserted clause does not prevent a match.
2. Scan the corpus once, hashing sliding word windows of the piece sizes in the same way. Windows with too
   few benchmark n-grams to match any piece are skipped, with no loss of recall.
3. Join windows to pieces on their LSH keys, and verify each candidate with the exact edit distance between
   the whole item and the words around the window.

The benchmark can be any size: it stays in Spark, and only two Bloom filters of bounded size are broadcast.
On the corpus side, only the words around candidate windows are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from issuerbook.llm.arrays import Lists, sizes_to_bounds, concat_ranges, run_starts
from issuerbook.llm.cgk import Walks, closest_passage
from issuerbook.llm.corpus import (
    left_join_facts,
    select_with_identity,
    row_identity,
    anti_join,
)
from issuerbook.llm.hash_filter import BloomFilter
from issuerbook.llm.shipping import broadcast
from issuerbook.llm.staging import stage
from issuerbook.llm.words import (
    hash_ngrams,
    tokenize_normalized,
    iter_row_slices,
    make_text_udf,
)
from issuerbook.workspace import tidy

# Items are split into the fewest pieces these sizes allow. Corpus windows use the same sizes.
_PIECE_SIZES = [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14]
_MAX_NGRAM_SIZE = 3
_KEY_BATCH_SIZE = 1 << 19

_ROW_KEY = ["doc_id", "version"]
_EXCERPT_KEY = [*_ROW_KEY, "first", "last"]
_PIECES_SCHEMA = "item bigint, offset bigint, grams array<bigint>, keys array<bigint>"
_EXCERPTS_SCHEMA = (
    "doc_id bigint, version int, first bigint, last bigint, "
    "words array<bigint>, starts array<bigint>, keys array<bigint>"
)


@dataclass(frozen=True)
class LeakRule:
    """Matching settings: a leak is a passage within `edit_share * item_words` word edits of a benchmark item.

    Case, punctuation and spacing are ignored, and in scripts without spaces each character is a word. Passages
    with the maximum allowed edits, scattered or contiguous, are found with probability at least `recall`. Exact
    matches are always found. `filter_bytes` caps each of the two broadcast Bloom filters and affects only speed.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    seed: int = 0
    filter_bytes: int = 32 << 20

    def __post_init__(self):
        if not (0 <= self.edit_share < 1 and 0 < self.recall < 1):
            raise ValueError("edit_share must lie in [0, 1), and recall in (0, 1)")

    def edits_allowed(self, n_words: int) -> int:
        return math.floor(round(self.edit_share * n_words, 9))


class _SearchPlan(NamedTuple):
    """Search parameters for pieces of one `size`. A matching item ends within `reach` words of the window start."""

    size: int
    edits: int
    reach: int
    walks: Walks

    @property
    def gram(self) -> int:
        """The n-gram size, chosen so that at least one n-gram of a piece is unaffected by the edits."""
        return min(max(self.size // (self.edits + 1), 1), _MAX_NGRAM_SIZE)

    @property
    def intact_grams(self) -> int:
        """The minimum number of unchanged n-grams, since an edit affects only the n-grams that contain it."""
        return self.size - self.gram + 1 - self.gram * self.edits

    def steps(self, n_sequences: int) -> Iterator[slice]:
        chunk_size = _KEY_BATCH_SIZE // self.walks.n_walks
        return (
            slice(start, start + chunk_size)
            for start in range(0, n_sequences, chunk_size)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) found in each text, sorted by `item_id`.

    Each leak has `item_id`, `item_words`, the minimum `edits`, and the `end_word` of the first best match.
    Every item with at least one word is searched for, so use `item_words` to judge how specific a leak is.

    Texts and items are never truncated. Null and empty texts get an empty list, as do all texts when the
    benchmark is empty. Duplicate items count once, and null ids are treated like any other id. Duplicate
    rows get the same list.
    """
    joined = left_join_facts(
        docs, _compute_leaks(docs, benchmark, rule), row_identity()
    )
    return joined.withColumn("leaks", coalesce("leaks", array()))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a benchmark item."""
    return anti_join(docs, _compute_leaks(docs, benchmark, rule), row_identity())


@tidy
def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    items = stage(_prepare_items(benchmark, rule))
    plans = _build_search_plans(items, rule)
    pieces = stage(
        items.select("item", "size", "pattern").mapInArrow(
            partial(_split_into_pieces, plans), _PIECES_SCHEMA
        )
    )
    bloom_filters = [
        BloomFilter.of(pieces, explode(name), rule.filter_bytes)
        for name in ("grams", "keys")
    ]
    filters = broadcast(docs.sparkSession, bloom_filters)
    try:
        excerpts = stage(
            select_with_identity(docs, "text").mapInArrow(
                partial(_scan_for_candidates, plans, filters), _EXCERPTS_SCHEMA
            )
        )
    finally:
        filters.destroy()

    best_matches = (
        _verify_candidates(excerpts, pieces, items)
        .groupBy(*_ROW_KEY, "item")
        .agg(F.min("leak").alias("leak"))
    )
    return stage(
        best_matches.groupBy(*_ROW_KEY).agg(
            sort_array(collect_set("leak")).alias("leaks")
        )
    )


def _prepare_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the distinct, non-empty items with their word hashes (`pattern`), edit limit (`allowed`) and piece `size`."""
    pattern = make_text_udf(
        lambda texts: tokenize_normalized(texts).hashes.to_arrow(), "array<bigint>"
    )("text")
    n_words = F.size("pattern")
    words_per_piece = n_words / ceil(n_words / _PIECE_SIZES[-1])
    distinct_items = benchmark.select(
        col("item_id").cast("long"), pattern.alias("pattern")
    ).distinct()
    return distinct_items.where(n_words > 0).withColumns(
        {
            "item": xxhash64("item_id", "pattern"),
            "item_words": n_words,
            "allowed": floor(F.round(rule.edit_share * n_words, 9)),
            "size": array_max(
                F.filter(lit(_PIECE_SIZES), lambda size: size <= words_per_piece)
            ),
        }
    )


def _build_search_plans(items: DataFrame, rule: LeakRule) -> list[_SearchPlan]:
    # By the pigeonhole principle, one of an item's non-overlapping pieces has at most the average number of edits.
    edits_per_piece = call_function(
        "div", "allowed", call_function("div", "item_words", "size")
    )
    limits_by_size = (
        items.groupBy("size")
        .agg(F.max(edits_per_piece), F.max(col("item_words") + col("allowed")))
        .collect()
    )
    return [
        _SearchPlan(
            size, edits, reach, Walks.for_recall(size, edits, rule.recall, rule.seed)
        )
        for size, edits, reach in sorted(limits_by_size)
    ]


def _verify_candidates(
    excerpts: DataFrame, pieces: DataFrame, items: DataFrame
) -> DataFrame:
    """Return a `leak` for each excerpt and item that share an LSH key and match within the allowed edit distance."""
    # Wrap the join key in a struct so that null ids compare equal.
    excerpts = excerpts.withColumn("excerpt", struct(*_EXCERPT_KEY))
    windows = excerpts.select(
        "excerpt", inline(arrays_zip(col("keys").alias("key"), "starts"))
    )
    item_start = col("starts") - col("offset")
    candidates = (
        windows.join(
            pieces.select("item", "offset", explode("keys").alias("key")), "key"
        )
        .groupBy("excerpt", "item")
        .agg(F.min(item_start).alias("earliest"), F.max(item_start).alias("latest"))
    )
    start = greatest(col("earliest") - col("allowed"), "first")
    length = col("latest") + col("item_words") + col("allowed") - start
    region = F.slice(
        "words", (start - col("first") + 1).cast("int"), length.cast("int")
    )
    passages = arrow_udf(
        _find_closest_passages, "array<struct<edits: int, end: bigint>>"
    )("pattern", region, "allowed")
    joined = candidates.join(items, "item").join(
        excerpts.drop("starts", "keys"), "excerpt"
    )
    leak = struct(
        "item_id", "item_words", "edits", (start + col("end")).alias("end_word")
    )
    return joined.select("*", inline(passages)).select(
        *_ROW_KEY, "item", leak.alias("leak")
    )


def _split_into_pieces(
    schemes: Sequence[_SearchPlan], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split items into consecutive pieces and hash them. The last piece is aligned to the item's end and may overlap."""
    for batch in batches:
        for plan in schemes:
            items = batch.filter(batch["size"].to_numpy() == plan.size)
            size = plan.size
            words = Lists.from_arrow(items["pattern"])
            piece_counts = -(-words.sizes // size)
            rows = np.repeat(np.arange(len(items)), piece_counts)
            offsets = np.minimum(
                size * concat_ranges(0, piece_counts), words.sizes[rows] - size
            )
            ngrams = hash_ngrams(words.values, plan.gram)
            for chunk in plan.steps(len(rows)):
                positions = (words.bounds[rows[chunk]] + offsets[chunk])[
                    :, None
                ] + np.arange(size)
                yield pa.record_batch(
                    {
                        "item": items["item"].take(rows[chunk]),
                        "offset": offsets[chunk],
                        "grams": Lists.from_matrix(
                            ngrams[positions[:, : size - plan.gram + 1]]
                        ).to_arrow(),
                        "keys": Lists.from_matrix(
                            plan.walks.keys(words.values[positions])
                        ).to_arrow(),
                    }
                )


def _scan_for_candidates(
    schemes: Sequence[_SearchPlan],
    filters: Broadcast[list[BloomFilter]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts around the windows that may share an LSH key with a benchmark piece."""
    (ngram_filter, key_filter), ngram_sizes = filters.value, {
        plan.gram for plan in schemes
    }
    for batch, texts in iter_row_slices(batches):
        words = tokenize_normalized(texts).hashes
        ngram_hits = {
            n: np.flatnonzero(ngram_filter.may_hold(hash_ngrams(words.values, n)))
            for n in ngram_sizes
        }
        for plan in schemes:
            candidate_starts = _find_candidate_starts(plan, ngram_hits[plan.gram])
            for chunk in plan.steps(len(candidate_starts)):
                starts, keys = _find_candidate_keys(
                    plan, words, candidate_starts[chunk], key_filter
                )
                if len(keys):
                    yield _build_excerpts(
                        batch.select(_ROW_KEY), words, starts, keys, plan.reach
                    )


def _find_candidate_starts(plan: _SearchPlan, hit_positions: np.ndarray) -> np.ndarray:
    """Return the start offsets of windows with enough n-gram hits. `hit_positions` must be in ascending order."""
    earliest = hit_positions[plan.intact_grams - 1 :] - (plan.size - plan.gram)
    counts = np.maximum(hit_positions[: len(earliest)] - earliest + 1, 0)
    starts = np.unique(concat_ranges(earliest, counts))
    return starts[starts >= 0]


def _find_candidate_keys(
    plan: _SearchPlan, words: Lists, starts: np.ndarray, key_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts and LSH keys that pass the Bloom filter. Windows are zero-padded past their text's end."""
    positions = starts[:, None] + np.arange(plan.size)
    in_bounds = (
        positions < words.bounds[np.searchsorted(words.bounds, starts, "right"), None]
    )
    keys = plan.walks.keys(words.values.take(positions, mode="clip") * in_bounds)
    window_indices, walk_indices = np.nonzero(key_filter.may_hold(keys))
    return starts[window_indices], keys[window_indices, walk_indices]


def _build_excerpts(
    batch: pa.RecordBatch,
    words: Lists,
    starts: np.ndarray,
    keys: np.ndarray,
    reach: int,
) -> pa.RecordBatch:
    """Group each text's windows into buckets of `reach` words, with the context words from `first` up to `last`."""
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    starts = starts - words.bounds[rows]
    is_new_excerpt = run_starts(rows) | run_starts(starts // reach)
    rows = rows[is_new_excerpt]
    bounds = np.append(np.flatnonzero(is_new_excerpt), len(starts))
    first = np.maximum(starts[is_new_excerpt] - reach, 0)
    last = np.minimum(starts[bounds[1:] - 1] + reach, words.sizes[rows])
    context = Lists(
        words.values[concat_ranges(words.bounds[rows] + first, last - first)],
        sizes_to_bounds(last - first),
    )
    list_columns = [
        lists.to_arrow()
        for lists in (context, Lists(starts, bounds), Lists(keys, bounds))
    ]
    return pa.record_batch(
        [*batch.take(rows).columns, first, last, *list_columns],
        [*_EXCERPT_KEY, "words", "starts", "keys"],
    )


def _find_closest_passages(
    patterns: pa.Array, regions: pa.Array, allowed: pa.Array
) -> pa.Array:
    """Return each region's best match for its pattern, or an empty list if it exceeds the allowed edits."""
    best_matches = map(
        closest_passage,
        Lists.from_arrow(patterns).each(),
        Lists.from_arrow(regions).each(),
    )
    verified = [
        [passage] if passage[0] <= max_edits else []
        for passage, max_edits in zip(best_matches, allowed.to_pylist())
    ]
    return pa.array(
        verified, pa.list_(pa.struct({"edits": pa.int32(), "end": pa.int64()}))
    )
