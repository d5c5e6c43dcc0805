"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from issuerbook.llm import linking, queries, signature_tree
from issuerbook.llm.arrays import Lists
from issuerbook.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    prefix_keys,
)
from issuerbook.llm.signature_tree import (
    build_bitmaps,
    candidate_pairs,
    intersection_sizes,
)
from issuerbook.llm.words import shingle_sets
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    edited,
    generate_near_duplicate_texts,
    find_components_brute_force,
    generate_random_text,
    collect_sorted_rows,
    get_shingles,
    find_similar_pairs,
    with_colliding_columns,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)], ids=str
)
def test_prefix_keys_and_signature_trees_have_no_false_negatives(threshold):
    texts = generate_near_duplicate_texts(random.Random(1), 25)
    shingles = shingle_sets(pa.array(texts), 2)
    row_indices = np.arange(len(texts))
    similar_pairs = find_similar_pairs(dict(enumerate(texts)), 2, threshold)
    random_order = np.random.default_rng(1).integers(0, 3, 1 << 24, np.uint8)
    keys = prefix_keys(shingles, threshold, random_order)
    keys = [
        set(keys.values[start:end]) for start, end in zip(keys.bounds, keys.bounds[1:])
    ]
    assert similar_pairs and all(
        keys[left] & keys[right] for left, right in similar_pairs
    )

    halves = row_indices[::2], row_indices[1::2]
    tiles = [(halves[0], halves[0]), halves, (halves[1], halves[1])]
    candidates = [
        pair
        for sides in tiles
        for pair in zip(
            *candidate_pairs(build_bitmaps(shingles), shingles.sizes, sides, threshold)
        )
    ]
    assert (
        len(candidates) == len(set(map(frozenset, candidates))) < len(texts) ** 2 / 20
    )
    assert similar_pairs <= {tuple(sorted(pair)) for pair in candidates}


def test_signature_tree_prunes_at_internal_nodes(monkeypatch):
    shingles = shingle_sets(
        pa.array(generate_near_duplicate_texts(random.Random(2), 100)), 3
    )
    pair_counts = []
    original_filter = signature_tree._promising
    row_indices = np.arange(len(shingles.sizes))
    monkeypatch.setattr(
        signature_tree,
        "_promising",
        lambda *args: pair_counts.append(args[2].shape[1]) or original_filter(*args),
    )
    candidate_pairs(
        build_bitmaps(shingles),
        shingles.sizes,
        (row_indices, row_indices),
        Fraction(9, 10),
    )
    assert sum(pair_counts) < len(row_indices) ** 2 / 2 / 5


def test_intersection_sizes_are_exact_across_batches(monkeypatch):
    monkeypatch.setattr(signature_tree, "_STEP_WORDS", 64)
    texts = generate_near_duplicate_texts(random.Random(3), 4)
    pairs = list(combinations(range(len(texts)), 2))
    expected = [
        len(get_shingles(texts[left], 1) & get_shingles(texts[right], 1))
        for left, right in pairs
    ]
    assert (
        intersection_sizes(
            shingle_sets(pa.array(texts), 1), tuple(np.array(pairs).T)
        ).tolist()
        == expected
    )


def test_components_and_link_counts_match_brute_force_with_tiled_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "PART_NODES", 8)
    rng = random.Random(4)
    original = generate_random_text(rng, 150)
    boilerplate = generate_random_text(rng, 60)
    words = generate_random_text(rng, 400).split()
    texts = generate_near_duplicate_texts(rng, 12) + [
        edited(rng, original, rng.randrange(5)) for _ in range(60)
    ]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randrange(30))}"
        for _ in range(40)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts = dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    docs_df = corpus(spark, texts.items())
    expected = find_components_brute_force(texts, 5, Fraction(4, 5))
    assert (
        collect_sorted_rows(
            jaccard_groups(docs_df, count_links=True), "doc_id", *RESULT_COLUMNS
        )
        == expected
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == sorted(
        {(component_id,) for _, _, component_id, _ in expected}
    )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(linking, "PART_NODES", 32)
    comparison_count = spark.sparkContext.accumulator(0)
    original_candidate_pairs = linking.candidate_pairs
    monkeypatch.setattr(
        linking,
        "candidate_pairs",
        lambda *args: comparison_count.add(len(args[2][0]) * len(args[2][1]))
        or original_candidate_pairs(*args),
    )
    original = generate_random_text(random.Random(6), 100)
    docs_df = corpus(
        spark, [(doc_id, f"{original} visitor{doc_id}") for doc_id in range(3000)]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == [(0,)]
    assert 0 < comparison_count.value < 3000 * 100


def test_tile_input_scales_linearly_with_multiple_clusters_in_one_block(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "PART_NODES", 64)
    tile_row_count = spark.sparkContext.accumulator(0)
    original_sets = linking._sets
    monkeypatch.setattr(
        linking,
        "_sets",
        lambda tile, size: tile_row_count.add(len(tile)) or original_sets(tile, size),
    )
    rng = random.Random(8)
    originals = [generate_random_text(rng, 60) for _ in range(3)]

    def count_tile_rows(n_documents: int) -> int:
        tile_row_count.value = 0
        docs_df = corpus(
            spark,
            [
                (doc_id, f"{originals[doc_id % 3]} visitor{doc_id}")
                for doc_id in range(n_documents)
            ],
        )
        components_df = linking.find_similarity_components(
            docs_df, 3, Fraction(9, 10), single_block_keys(), count_links=False
        )
        assert (
            components_df.where(col("component_id") == col("doc_id") % 3).count()
            == n_documents
        )
        return tile_row_count.value

    assert count_tile_rows(4000) < 2.4 * count_tile_rows(2000) < 2.4 * 4000


def test_merges_clusters_connected_only_by_peripheral_documents(spark, monkeypatch):
    monkeypatch.setattr(linking, "PART_NODES", 16)
    rng = random.Random(9)
    words = generate_random_text(rng, 200).split()
    # Texts link if they start at most 4 words apart. The middle two of the four clusters are just too far apart.
    starts = (
        [0] * 60 + [3, 7] + [10] * 60 + [13, 19] + [22] * 60 + [25, 29, 33] + [36] * 60
    )
    texts = [
        " ".join([*words[start : start + 100], f"visitor{i}"])
        for i, start in enumerate(starts)
    ]
    texts = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    expected = [
        row[:3] for row in find_components_brute_force(texts, 3, Fraction(9, 10))
    ]
    components_df = linking.find_similarity_components(
        corpus(spark, texts.items()),
        3,
        Fraction(9, 10),
        single_block_keys(),
        count_links=False,
    )
    assert (
        collect_sorted_rows(components_df) == expected
        and len({component_id for _, _, component_id in expected}) == 2
    )


def single_block_keys():
    """Return a blocking key function that assigns all documents to the same block."""
    return lambda shingles: Lists.from_matrix(
        np.zeros((len(shingles.sizes), 1), np.uint64)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    words = generate_random_text(rng, 12).split()
    long_text = generate_random_text(rng, 120_000)
    cases = [
        ((1, " ".join(words)), (10, 1, 1)),
        ((1, " ".join(words)), (10, 1, 1)),
        ((1, "a shorter version"), (10, 1, 1)),
        ((2, " ".join(words[:11]), None), (9, 1, 1)),
        ((3, " ".join(words[:10])), (8, 3, 0)),
        ((None, " ".join(words)), (None, None, None)),
        ((4, None), (0, 4, 0)),
        ((5, ""), (0, 5, 0)),
        ((6, ""), (0, 6, 0)),
        ((7, "Two\tWORDS"), (1, 7, 1)),
        ((8, "two words "), (1, 7, 1)),
        ((9, "É"), (1, 9, 0)),
        ((10, "é"), (1, 10, 0)),
        ((11, long_text), (119_998, 11, 1)),
        ((12, f"{long_text} tail"), (119_999, 11, 1)),
    ]
    docs_df = with_colliding_columns(corpus(spark, [row for row, _ in cases]))
    result = jaccard_groups(docs_df, 3, 0.9, count_links=True).collect()
    actual = [(row.doc_id, *(row[name] for name in RESULT_COLUMNS)) for row in result]
    assert sorted(actual, key=str) == sorted(
        ((row[0], *expected) for row, expected in cases), key=str
    )
    assert_other_columns_preserved(result, [])


def test_deduplication_collapses_identical_rows_and_keeps_ungrouped_rows(spark):
    text = generate_random_text(random.Random(7), 40)
    expected_rows = [
        (1, text),
        (1, "another version"),
        (3, None),
        (4, ""),
        (5, ""),
        (None, text),
        (None, None),
    ]
    duplicate_rows = [
        (1, text),
        (2, text),
        (2, text),
        (3, None),
        (None, text),
        (6, f"{text} tail"),
    ]
    docs_df = with_colliding_columns(
        corpus(spark, expected_rows + duplicate_rows)
    ).withColumn("doc_id", col("doc_id").cast("int"))
    deduplicated_df = drop_near_duplicates(docs_df)
    result = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected_rows)
    assert_other_columns_preserved(result, [])


def test_empty_corpus_returns_no_rows(spark):
    assert (
        drop_near_duplicates(with_colliding_columns(corpus(spark, []))).collect() == []
    )


def test_report_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected = find_components_brute_force(
        dict(docs_df.select("doc_id", "text").collect()), 3, Fraction(9, 10)
    )
    assert collect_sorted_rows(queries.similar_documents(spark, data_dir)) == [
        row[:3] for row in expected
    ]
    assert (
        collect_sorted_rows(
            jaccard_groups(docs_df, 3, 0.9, count_links=True), "doc_id", *RESULT_COLUMNS
        )
        == expected
    )
