"""Tests for MinHash Jaccard estimation and near-duplicate detection with LSH banding."""

import random
from fractions import Fraction
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from issuerbook.llm.arrays import random_odd
from issuerbook.llm.minhash import (
    band_width,
    fingerprint,
    estimate_jaccard,
    minhash_groups,
    compute_signatures,
)
from issuerbook.llm.words import shingle_sets
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    edited,
    generate_near_duplicate_texts,
    find_components_brute_force,
    generate_random_text,
    get_shingles,
    with_colliding_columns,
)


def test_signatures_match_pure_python_reference():
    shingles = shingle_sets(
        pa.array(["", "one", generate_random_text(random.Random(1), 50), " "]), 5
    )
    expected = [
        [
            min(
                (
                    (a * (x % 2**32) + b) % 2**64 >> 32
                    for x in shingles.values[start:end].tolist()
                ),
                default=2**32 - 1,
            )
            for a, b in random_odd(7, 16, 2).tolist()
        ]
        for start, end in zip(shingles.bounds, shingles.bounds[1:])
    ]
    assert compute_signatures(shingles, 16, seed=7).tolist() == expected


def test_jaccard_estimate_is_unbiased(spark):
    rng = random.Random(2)
    pairs = [
        (text := generate_random_text(rng, 300), edited(rng, text, n_edits))
        for n_edits in range(150)
    ]
    estimates_df = spark.createDataFrame(pairs, "one string, other string").select(
        estimate_jaccard(fingerprint("one"), fingerprint("other"))
    )
    shingle_pairs = [
        (get_shingles(left, 5), get_shingles(right, 5)) for left, right in pairs
    ]
    errors = [
        row[0] - len(left & right) / len(left | right)
        for row, (left, right) in zip(estimates_df.collect(), shingle_pairs)
    ]
    assert errors[0] == 0 and abs(mean(errors)) < 0.01 and max(map(abs, errors)) < 0.16


def test_blank_texts_share_a_fingerprint_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    long_text = generate_random_text(rng, 100_000)
    texts = [
        None,
        "",
        " \n",
        "word",
        "WORD ",
        long_text,
        f"{long_text} {generate_random_text(rng, 100_000)}",
    ]
    fingerprints = [
        row[0]
        for row in corpus(spark, enumerate(texts))
        .select(fingerprint(col("text")))
        .collect()
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
    ]


def test_selects_largest_band_width_meeting_target_recall():
    assert band_width(128, 0.8, 0.995) == 6
    with pytest.raises(ValueError, match="too few"):
        band_width(2, 0.5, 0.99)


def test_components_match_brute_force_including_edge_cases(spark):
    texts = dict(
        enumerate([*generate_near_duplicate_texts(random.Random(4), 20), None, "", ""])
    )
    docs_df = with_colliding_columns(
        corpus(spark, [*texts.items(), (0, texts[0], None), (None, texts[0])])
    )
    result = minhash_groups(docs_df).collect()
    expected = [
        row[:3] for row in find_components_brute_force(texts, 5, Fraction(4, 5))
    ]
    actual = [(row.doc_id, row.n_shingles, row.component_id) for row in result]
    assert sorted(actual, key=str) == sorted(
        [*expected, expected[0], (None,) * 3], key=str
    )
    assert_other_columns_preserved(result, [])


def test_empty_corpus_returns_no_rows(spark):
    assert minhash_groups(corpus(spark, [])).select(fingerprint("text")).collect() == []
