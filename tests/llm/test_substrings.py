"""Tests that seed-and-extend deduplication removes the same words as a brute-force sliding-window search."""

import random

import pytest

from issuerbook.llm import queries
from issuerbook.llm.substrings import remove_repeats
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    edited,
    generate_random_text,
    collect_sorted_rows,
    run_reference_sql,
    with_colliding_columns,
    split_words,
)


def get_removed_positions(rows: list[tuple], window_size: int) -> dict[int, set[int]]:
    seen_windows, removed = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed[doc_id] = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        seen_windows.update(windows)
    return removed


@pytest.mark.parametrize("min_words, anchor_words", [(13, 5), (6, 1), (4, 4)])
def test_removed_words_match_brute_force(spark, min_words, anchor_words):
    rng = random.Random(1)
    original = generate_random_text(rng, 120)
    texts = [edited(rng, original, rng.randrange(8)) for _ in range(25)]
    # A vocabulary of two or three words makes the same anchors recur in many different contexts.
    texts += [
        generate_random_text(rng, rng.randrange(150), vocabulary=rng.choice([2, 3]))
        for _ in range(60)
    ]
    texts += [
        f"{generate_random_text(rng, 9)} {text[50:300]} {generate_random_text(rng, 9)}"
        for text in texts[:20]
    ]
    texts += ["la " * 40, "la " * 13, "la " * 12, "la di " * 30, "di la " * 8]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = get_removed_positions(rows, min_words)

    result = remove_repeats(corpus(spark, rows), min_words, anchor_words).collect()
    assert len(result) == len(rows)
    for row in result:
        words, removed_positions = (
            split_words(dict(rows)[row.doc_id]),
            expected[row.doc_id],
        )
        assert [
            pos for span in row.repeats for pos in range(span.start, span.end)
        ] == sorted(removed_positions)
        assert all(
            first.end < second.start
            for first, second in zip(row.repeats, row.repeats[1:])
        )
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def test_splits_words_only_on_runs_of_ascii_whitespace(spark):
    rng = random.Random(3)
    # Other definitions of whitespace include these characters, but here they are part of a word.
    word_chars = "\x00\x1c\x1f\x85\xa0\u2003\u3000"
    separators = [" ", "  ", "\t", "\n", "\x0b", "\x0c", " \r\n"]
    words = [
        f"{rng.choice(word_chars)}{number}{rng.choice(word_chars)}"
        for number in range(120)
    ]
    passages = [words[start : start + 30] for start in rng.sample(range(100), 12)]
    rows = list(
        enumerate(
            "".join(rng.choice(separators) + word for word in passage)
            for passage in passages
        )
    )
    expected = get_removed_positions(rows, 13)
    result = remove_repeats(corpus(spark, rows)).collect()
    assert any(expected.values())
    assert {
        row.doc_id: {pos for span in row.repeats for pos in range(*span)}
        for row in result
    } == expected


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage = generate_random_text(rng, 13)
    unshared_text = generate_random_text(rng, 20)
    long_text = generate_random_text(rng, 150_000)
    cases = [
        ((1, passage), passage),
        ((1, passage), passage),
        ((1, f"{passage} again"), f"{passage} again"),
        (
            (2**40, f"\n Tïtle\n\n{passage.replace(' ', '\t ')}\nend.\n"),
            "\n Tïtle\n\nend.\n",
        ),
        ((None, passage), passage),
        ((3, None), None),
        ((4, ""), ""),
        ((5, " \n"), " \n"),
        ((6, f"{unshared_text} {unshared_text}"), f"{unshared_text} {unshared_text}"),
        ((7, passage.upper()), passage.upper()),
        ((8, long_text), long_text),
        ((9, f"{long_text} tail"), "tail"),
        ((10, passage, None), ""),
        ((10, passage, None), ""),
    ]
    result = remove_repeats(
        with_colliding_columns(corpus(spark, [row for row, _ in cases]))
    ).collect()
    expected = [(row[0], expected_text) for row, expected_text in cases]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert_other_columns_preserved(result, ["n_words", "repeats"])


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, samples):
    sf_dir = samples / "sf0.01"
    assert collect_sorted_rows(
        queries.repeated_passages(spark, str(sf_dir))
    ) == run_reference_sql("repeated_passages", sf_dir)
