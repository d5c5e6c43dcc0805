"""Tests that detecting periodic runs per tile and merging them matches a brute-force search."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issuerbook.llm.periodic_runs import RunRule, collapse_runs, find_runs, z_function
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    generate_random_text,
    with_colliding_columns,
    split_words,
)


def find_runs_brute_force(
    words: list[str], rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Try every period at every position and return `(start, length, period)` tuples sorted by start and period."""
    runs = []
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(rule.min_words, rule.min_repeats * period):
                    run = words[start : i + period]
                    if not any(
                        run[shorter_period:] == run[:-shorter_period]
                        for shorter_period in range(1, period)
                    ):
                        runs.append((start, len(run), period))
                start = i + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def get_retained_words(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a word sequence of nested repeats separated by partial repeats."""
    if not depth:
        return rng.choices(["a", "b", "é😀"], k=rng.randrange(1, 4))
    unit = [
        word
        for _ in range(rng.randrange(1, 3))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (
        unit * rng.randrange(1, 7)
        + unit[: rng.randrange(len(unit))]
        + generate_nested_repeats(rng, 0)
    )


@given(st.lists(st.integers(0, 2), max_size=40))
@settings(deadline=None, database=None)
def test_z_function_returns_longest_common_prefix_lengths(symbols):
    size = len(symbols)
    expected = [
        max(n for n in range(size - i + 1) if symbols[:n] == symbols[i : i + n])
        for i in range(size)
    ]
    assert z_function(symbols) == expected


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(25, 3)], ids=str)
def test_runs_and_collapsed_texts_match_brute_force(spark, rule):
    rng = random.Random(rule.min_words)
    texts = [generate_nested_repeats(rng, rng.randrange(4))[:700] for _ in range(250)]
    texts += [rng.choices("ab", k=rng.randrange(80)) for _ in range(100)]
    # Cover runs at the minimum length and one word below it, at varying offsets from the tile boundaries.
    for period in (1, 2, 3, 7, 8, 15, 16):
        run = [
            f"r{i % period}"
            for i in range(max(rule.min_words, rule.min_repeats * period))
        ]
        texts += [
            generate_random_text(rng, offset).split() + run[n_trimmed:]
            for offset in range(0, 50, 3)
            for n_trimmed in (0, 1)
        ]
    rows = [
        (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        for doc_id, words in enumerate(texts)
    ]

    result = sorted(collapse_runs(corpus(spark, rows), rule).collect())
    assert len(result) == len(texts)
    for row, words in zip(result, texts):
        expected_runs = find_runs_brute_force(words, rule)
        assert list(map(tuple, row.runs)) == expected_runs
        assert split_words(row.text) == get_retained_words(words, expected_runs)
        assert row.n_dropped == len(words) - len(split_words(row.text))


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = generate_random_text(rng, 20_000)
    repetitive_text = "Intro:\n" + "la  di " * 4 + "end.\n"
    cases = [
        ((1, repetitive_text), ("Intro:\nla  di end.\n", [(1, 8, 2)])),
        ((1, repetitive_text), ("Intro:\nla  di end.\n", [(1, 8, 2)])),
        ((1, "x x x x x"), ("x x x x x", [])),
        ((None, "x x x x x x", None), ("x ", [(0, 6, 1)])),
        ((2, None), (None, [])),
        ((3, ""), ("", [])),
        ((4, f"{long_text} " * 5), (f"{long_text} ", [(0, 100_000, 20_000)])),
        ((5, "spam " * 30_000), ("spam ", [(0, 30_000, 1)])),
    ]
    result = collapse_runs(
        with_colliding_columns(corpus(spark, [row for row, _ in cases]))
    ).collect()
    actual = [(row.doc_id, row.text, list(map(tuple, row.runs))) for row in result]
    assert sorted(actual, key=str) == sorted(
        ((row[0], *expected) for row, expected in cases), key=str
    )
    assert_other_columns_preserved(result, ["runs", "n_dropped"])


def test_corpus_without_runs_or_rows_is_unchanged(spark):
    assert [
        (row.text, row.runs)
        for row in collapse_runs(corpus(spark, [(1, " a b ")])).collect()
    ] == [(" a b ", [])]
    assert find_runs(corpus(spark, [])).collect() == []
