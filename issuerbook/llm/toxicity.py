"""Toxicity scoring with multiple-instance learning.

A document is a bag of sentences, and it is toxic if any of them is. Each sentence gets a logistic
score from its words and their stems, and the scores are combined with noisy-OR:

    P(document is toxic) = 1 - (1 - leak) * product over sentences of (1 - P(sentence is toxic))

Only documents have labels. Fitting this likelihood also trains the sentence model to identify the
offending sentences. A sentence without a cue (a word or stem feature associated with toxicity) scores
exactly 0, so long clean documents do not accumulate a high score, and a single toxic sentence is not
diluted by the surrounding text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from issuerbook.llm.arrays import GOLDEN_GAMMA, HashIndex, Lists, mix64, run_starts
from issuerbook.llm.corpus import with_struct_fields
from issuerbook.llm.noisy_or import INSTANCES_SCHEMA, fit_noisy_or, hazard
from issuerbook.llm.staging import stage
from issuerbook.llm.words import (
    Words,
    hash_spans,
    tokenize_normalized,
    iter_text_slices,
    make_text_udf,
)
from issuerbook.workspace import workspace

_SENTENCE_END = re.compile(r"\n|[.!?](?= )")
_STEM_BYTES = (4, 5, 6, 7)
# Critical value of the G-test at p = 0.001.
_MIN_EVIDENCE = 10.83
_SCORE_SCHEMA = "struct<score: double, offending: array<struct<start: bigint, end: bigint, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and stem features, their positive weights, and the per-document base hazard `-log(1 - leak)`."""

    cues: np.ndarray
    weights: np.ndarray
    base_hazard: float


class _CueSentences(NamedTuple):
    """Sentences containing a cue, in order: text indices (`rows`), indices within the text (`numbers`), distinct `cues`."""

    rows: np.ndarray
    numbers: np.ndarray
    cues: Lists


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    l1_penalty: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training uses a seeded sample of at most `max_documents` labelled documents, which is its only size limit. Every
    word and stem that is significantly more frequent in toxic texts becomes a cue. Feature counts and gradients are
    aggregated in Spark, so only the weights are held on the driver. `l1_penalty` is the cost per unit of weight for
    the least significant cues. More significant cues are penalized less, so the fit favours them.

    Null ids and labels are ignored. Long texts are not truncated and still count as a single example.
    Identical texts are deduplicated and count as toxic if any of their labels is. Unless both classes are present,
    no cues are selected and every text scores approximately the fraction of toxic examples.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_documents
    )
    with workspace():
        texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = stage(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
        cues, g_statistics = _select_toxic_features(
            sample, *sample.agg(count("*"), count_if("toxic")).first()
        )
        instances = make_text_udf(
            partial(_build_instance_bags, HashIndex(cues)), INSTANCES_SCHEMA
        )("text")
        bags = sample.select(col("toxic").alias("label"), instances.alias("instances"))
        weights, base_hazard = fit_noisy_or(
            bags, costs=l1_penalty * (_MIN_EVIDENCE / g_statistics) ** 2
        )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], base_hazard)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.25
) -> DataFrame:
    """Add `score`, the probability that the document is toxic, and its `offending` sentences.

    `offending` lists the sentences scoring at least `sentence_threshold`, each with `start` and `end` (zero-based
    code point offsets, end exclusive) and its own `score`. Null and empty texts get the minimum score, and long
    texts are not truncated. Scores depend only on the text, so duplicates score the same. Requires no shuffle.
    """
    return with_struct_fields(
        docs, _score_column(model, sentence_threshold), ["score", "offending"]
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`."""
    return docs.where(
        _score_column(model, sentence_threshold=np.inf)["score"] < threshold
    )


def _select_toxic_features(
    sample: DataFrame, n_texts: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are significantly more frequent in toxic texts, and their G statistics."""
    if not 0 < n_toxic < n_texts:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = (
        sample.mapInArrow(_count_features, "feature bigint, toxic bigint, clean bigint")
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean")))
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = n_toxic / n_texts

    def g_test_term(toxic: Column, clean: Column) -> Column:
        cells = ((toxic, toxic_rate), (clean, 1 - toxic_rate))
        return sum(
            when(
                observed > 0, 2 * observed * log(observed / (toxic + clean) / prior)
            ).otherwise(0)
            for observed, prior in cells
        )

    g_statistic = g_test_term(toxic, clean) + g_test_term(
        n_toxic - toxic, n_texts - n_toxic - clean
    )
    significant = counts.where(
        (toxic > (toxic + clean) * toxic_rate) & (g_statistic >= _MIN_EVIDENCE)
    )
    selected = (
        significant.select("feature", g_statistic.alias("evidence"))
        .toArrow()
        .sort_by("feature")
    )
    return (
        selected["feature"].to_numpy().view(np.uint64),
        selected["evidence"].to_numpy(),
    )


def _extract_features(words: Words) -> Lists:
    """Return each word's hash followed by the hashes of its stems (byte prefixes shared by inflected forms)."""
    stems = [
        ~hash_spans(
            words.data, words.starts, np.minimum(words.ends - words.starts, size)
        )
        for size in _STEM_BYTES
    ]
    features = np.column_stack([words.hashes.values, *stems])
    return Lists(features.ravel(), features.shape[1] * words.hashes.bounds)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency for every slice of texts with the same label."""
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for label in (True, False):
            for texts in iter_text_slices(batch["text"].filter(is_toxic == label)):
                features, doc_freqs = np.unique(
                    _extract_features(tokenize_normalized(texts)).as_sets().values,
                    return_counts=True,
                )
                columns = [
                    features.view(np.int64),
                    doc_freqs * label,
                    doc_freqs * (not label),
                ]
                yield pa.record_batch(columns, ["feature", "toxic", "clean"])


def _find_cue_sentences(cues: HashIndex, texts: pa.Array) -> _CueSentences:
    words = tokenize_normalized(texts)
    match_indices, cue_ids = cues.find(_extract_features(words).values)

    # Find the byte offsets where `_SENTENCE_END` matches. Texts are padded with newlines, so no sentence spans two texts.
    data = words.data[:-1]
    is_terminator = (data == 0x2E) | (data == 0x21) | (data == 0x3F)
    ends = np.flatnonzero((data == 0x0A) | is_terminator & (words.data[1:] == 0x20))
    pairs = np.sort(
        np.searchsorted(ends, words.starts[match_indices // (1 + len(_STEM_BYTES))])
        << 32
        | cue_ids
    )
    sentence_ids, cue_ids = np.divmod(pairs[run_starts(pairs)], 1 << 32)

    first_indices = np.flatnonzero(run_starts(sentence_ids))
    rows = (
        np.searchsorted(words.offsets, ends[sentence_ids[first_indices]], "right") - 1
    )
    sentence_indices = sentence_ids[first_indices] - np.searchsorted(
        ends, words.offsets[rows]
    )
    return _CueSentences(
        rows,
        sentence_indices,
        Lists(cue_ids, np.append(first_indices, len(sentence_ids))),
    )


def _build_instance_bags(cues: HashIndex, texts: pa.Array) -> pa.Array:
    """Build one bag per text. Sentences with the same cues become one counted instance, so repetitive spam stays small."""
    rows, _, cue_lists = _find_cue_sentences(cues, texts)
    fingerprints = Lists(
        mix64(
            (rows[cue_lists.rows] << 32 | cue_lists.values).view(np.uint64)
            + GOLDEN_GAMMA
        ),
        cue_lists.bounds,
    ).sums()
    _, first_indices, counts = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    counts = counts[np.argsort(first_indices)]
    first_indices = np.sort(first_indices)
    instances = pa.StructArray.from_arrays(
        [cue_lists.to_arrow().take(first_indices), counts], ["cues", "count"]
    )
    bounds = np.searchsorted(rows[first_indices], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), instances)


def _score_column(model: ToxicityModel, sentence_threshold: float) -> Column:
    return make_text_udf(
        partial(_score_texts, model, HashIndex(model.cues), sentence_threshold),
        _SCORE_SCHEMA,
    )("text")


def _score_texts(
    model: ToxicityModel, cues: HashIndex, sentence_threshold: float, texts: pa.Array
) -> pa.Array:
    rows, sentence_indices, cue_lists = _find_cue_sentences(cues, texts)
    hazards = hazard(
        np.bincount(cue_lists.rows, model.weights[cue_lists.values], len(rows))
    )
    scores = -np.expm1(-hazards)

    offending = [[] for _ in range(len(texts))]
    boundaries = []
    flagged = (
        values[scores >= sentence_threshold].tolist()
        for values in (rows, sentence_indices, scores)
    )
    for row, sentence_index, score in zip(*flagged):
        if not offending[row]:
            text = texts[row].as_py()
            boundaries = [
                0,
                *(match.end() for match in _SENTENCE_END.finditer(text)),
                len(text),
            ]
        offending[row].append(
            (boundaries[sentence_index], boundaries[sentence_index + 1], score)
        )
    span_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
    )
    doc_scores = -np.expm1(-model.base_hazard - np.bincount(rows, hazards, len(texts)))
    return pa.StructArray.from_arrays(
        [doc_scores, pa.array(offending, pa.list_(span_type))], ["score", "offending"]
    )
