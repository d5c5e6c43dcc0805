"""Tests that source mixing meets word-count targets exactly when sampling whole documents allows it."""

import random
import tracemalloc
from collections import Counter
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issuerbook.llm import queries
from issuerbook.llm.knapsack import fit_budget
from issuerbook.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    with_colliding_columns,
    split_words,
)


def create_weights_df(spark, weights: dict):
    return spark.createDataFrame(
        [(source, float(weight)) for source, weight in weights.items()],
        "source string, weight double",
    )


def count_sampled_by_source(plan: list) -> Counter:
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.taken
    return sampled_words


def count_total_words(lengths: list[int], counts: list[int]) -> int:
    return sum(length * count for length, count in zip(lengths, counts))


def assert_quotas_closest_to_budget(histogram: dict[int, int], budget: int) -> None:
    lengths, counts = zip(*sorted(histogram.items(), reverse=True))
    subset_sums = {0}
    for length, count in histogram.items():
        subset_sums = {
            total + length * n_docs
            for total in subset_sums
            for n_docs in range(count + 1)
        }
    quotas = fit_budget(lengths, counts, budget)
    assert all(0 <= quota <= count for quota, count in zip(quotas, counts))
    assert count_total_words(lengths, quotas) == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


@given(
    st.dictionaries(st.integers(1, 90), st.integers(1, 9), min_size=1, max_size=6)
    | st.dictionaries(st.integers(1, 40), st.integers(1, 120), min_size=1, max_size=3)
    | st.dictionaries(
        st.integers(1, 20_000), st.integers(1, 3), min_size=1, max_size=7
    ),
    st.floats(0, 1),
)
@settings(deadline=None, database=None, max_examples=600)
def test_fit_budget_finds_closest_subset_sum(histogram, share):
    assert_quotas_closest_to_budget(
        histogram, int(share * count_total_words(histogram, histogram.values()))
    )


def test_fit_budget_finds_exact_subset_of_few_long_documents():
    rng = random.Random(2)
    for _ in range(300):
        lengths = rng.sample(range(5000, 20_001), 12)
        assert_quotas_closest_to_budget(dict.fromkeys(lengths, 1), sum(lengths[:5]))


def test_handles_unreachable_budget_with_huge_counts_of_power_of_two_lengths():
    lengths = [4096, 2048, 1024, 512, 1]
    assert (
        count_total_words(
            lengths, fit_budget(lengths, [10**9] * 4 + [1], 512 * 10**9 + 200)
        )
        == 512 * 10**9 + 1
    )


@pytest.mark.parametrize("near_the_whole", [False, True])
def test_memory_is_bounded_for_unreachable_budget_with_many_distinct_lengths(
    near_the_whole,
):
    lengths = list(range(23_000, 20_000, -1))
    budget, expected_total = (
        sum(lengths) - n_words if near_the_whole else n_words
        for n_words in (30_000, 23_000)
    )
    tracemalloc.start()
    try:
        quotas = fit_budget(lengths, [1] * len(lengths), budget)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        count_total_words(lengths, quotas) == expected_total and peak_bytes < 5_000_000
    )


@pytest.mark.parametrize("share", [0.01, 0.3, 0.5, 0.97])
def test_large_source_meets_budget_exactly_and_preserves_length_distribution(share):
    lengths = [9_000_000, 400_000, *range(5000, 0, -1)]
    counts = [1, 3, *(10**9 // length**2 for length in lengths[2:])]
    budget = int(share * count_total_words(lengths, counts))
    quotas = fit_budget(lengths, counts, budget)
    assert count_total_words(lengths, quotas) == budget and all(
        0 <= quota <= count for quota, count in zip(quotas, counts)
    )
    for bucket in (slice(2, 2500), slice(2500, None)):
        assert count_total_words(lengths[bucket], quotas[bucket]) / count_total_words(
            lengths[bucket], counts[bucket]
        ) == pytest.approx(share, abs=0.01)


def test_redistributes_unused_budget_of_small_source_by_weight(spark):
    rng = random.Random(1)
    doc_sizes = {
        "small": [10] * 10,
        "large": [rng.randrange(1, 60) for _ in range(400)],
        "copies": [7] * 500 + [1, 2, 3],
    }
    rows = [("w " * size, source) for source in doc_sizes for size in doc_sizes[source]]
    docs_df = corpus(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    weights_df = create_weights_df(spark, {"small": 5, "large": 2, "copies": 1})
    plan = plan_mix(docs_df, weights_df, 1.0, 2).collect()

    remaining_budget = sum(map(sum, doc_sizes.values())) - 200
    targets = {
        "small": 200,
        "large": remaining_budget * 2 / 3,
        "copies": remaining_budget / 3,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert count_sampled_by_source(plan) == {
        source: round(target) for source, target in targets.items()
    }
    assert {(row.source, row.repeats) for row in plan} == {
        ("small", 2),
        ("large", 0),
        ("large", 1),
        ("copies", 1),
        ("copies", 2),
    }

    mixed_rows = mix_sources(
        with_colliding_columns(docs_df.repartition(3)), weights_df, 1.0, 2
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {
        row.doc_id: row.repeats for row in plan if row.repeats
    }
    assert_other_columns_preserved(mixed_rows, [])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (1, "a", None),
        (None, "a b c", None),
        (2, None, None),
        (3, " ", "blank"),
    ]
    rows += [(4, "w " * 200_000, "unweighted")]
    docs_df = with_colliding_columns(corpus(spark, rows))
    plan = plan_mix(
        docs_df, create_weights_df(spark, {None: 1, "blank": 1}), 1.5, 2
    ).collect()
    assert Counter(
        (row.doc_id, row.size, row.source_size, row.target, row.taken) for row in plan
    ) == {
        (1, 2, 8, 16.0, 4): 2,
        (1, 1, 8, 16.0, 2): 1,
        (None, 3, 8, 16.0, 6): 1,
        (2, 0, 8, 16.0, 0): 1,
        (3, 0, 0, 0.0, 0): 1,
        (4, 200_000, 200_000, 0.0, 0): 1,
    }
    assert_other_columns_preserved(plan, ["size", "repeats"])


def test_empty_corpus_returns_no_rows(spark):
    docs_df = corpus(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df, [1])).collect() == []


def test_assigns_weights_round_robin_in_source_code_point_order(spark):
    docs_df = corpus(
        spark, [(1, "", source) for source in ["src10", None, "src2", "Z", "é", "src2"]]
    )
    assert dict(cyclic_weights(docs_df, [3, 1, 2]).collect()) == {
        "Z": 3,
        "src10": 1,
        "src2": 2,
        "é": 3,
        None: 1,
    }


def test_report_meets_every_source_target(spark, samples):
    plan = queries.source_mix(spark, str(samples / "sf0.01")).collect()
    targets = {row.source: row.target for row in plan}
    source_sizes = Counter()
    for row in queries.read_table(
        spark, str(samples / "sf0.01"), "documents"
    ).collect():
        source_sizes[row.source] += len(split_words(row.text))
    weights = dict(zip(sorted(source_sizes), cycle([3, 1, 2])))
    budget = 1.5 * source_sizes.total()
    expected = {}
    for source in sorted(
        source_sizes, key=lambda source: source_sizes[source] / weights[source]
    ):
        expected[source] = min(
            2 * source_sizes[source],
            budget / sum(weights.values()) * weights.pop(source),
        )
        budget -= expected[source]
    assert targets == pytest.approx(expected)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    assert count_sampled_by_source(plan) == pytest.approx(targets, rel=0.002)
    assert all(
        row.taken in (0, row.size, 2 * row.size) and row.target <= 2 * row.source_size
        for row in plan
    )
