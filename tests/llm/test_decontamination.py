"""Tests for benchmark decontamination: exact leak verification and recall of the hash-based search."""

import random
import re
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from issuerbook.llm import queries
from issuerbook.llm.cgk import closest_passage
from issuerbook.llm.decontamination import LeakRule, drop_leaks, find_leaks
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    edited,
    generate_random_text,
    collect_sorted_rows,
    with_colliding_columns,
)


def find_best_match_dp(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
@settings(deadline=None, database=None, max_examples=300)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert closest_passage(pattern, text) == find_best_match_dp(pattern, text)


def find_leaks_by_document(
    spark, texts, items, rule=LeakRule()
) -> dict[int, list[tuple]]:
    leaks_df = find_leaks(
        corpus(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
        rule,
    )
    return {
        row.doc_id: list(map(tuple, row.leaks))
        for row in leaks_df.select("doc_id", "leaks").collect()
    }


def apply_random_edits(
    rng: random.Random, item: str, n_edits: int, edit_pattern: str
) -> str:
    """Apply word edits at random (`scattered`), evenly spaced (`spread`) or contiguously (`middle`, `anywhere`)."""
    if edit_pattern == "scattered":
        return edited(rng, item, n_edits)
    words, (operation, placement) = item.split(), edit_pattern.split()
    start = (
        rng.randrange(len(words) - n_edits + 1)
        if placement == "anywhere"
        else (len(words) - n_edits) // 2
    )
    spread_positions = [
        (2 * i + 1) * len(words) // (2 * n_edits) for i in range(n_edits)
    ]
    for pos in reversed(
        spread_positions if placement == "spread" else range(start, start + n_edits)
    ):
        words[pos : pos + (operation != "inserted")] = [
            f"new{rng.randrange(10**9)}"
        ] * (operation != "deleted")
    return " ".join(words)


def test_meets_recall_at_max_edits_for_every_pattern_without_false_positives(spark):
    rng, rule = random.Random(1), LeakRule()
    edit_patterns = map(
        " ".join,
        product(["deleted", "inserted", "replaced"], ["anywhere", "middle", "spread"]),
    )
    scenarios = list(
        product([5, 8, 10, 15, 20, 30, 33, 40, 60, 150], ["scattered", *edit_patterns])
    )
    cases = [
        (n_words, edit_pattern, trial % 8 == 0)
        for n_words, edit_pattern in scenarios
        for trial in range(160)
    ]
    items, texts, expected = [], [], {}
    for doc_id, (n_words, edit_pattern, exceeds_max_edits) in enumerate(cases):
        item = generate_random_text(rng, n_words, vocabulary=3000)
        max_edits = rule.edits_allowed(n_words)
        passage = apply_random_edits(
            rng,
            item,
            2 * max_edits + 1 if exceeds_max_edits else max_edits,
            edit_pattern,
        )
        items.append(item)
        texts.append(
            f"{generate_random_text(rng, rng.randrange(9), 3000)} {passage} {generate_random_text(rng, rng.randrange(9), 3000)}"
        )
        distance, _ = closest_passage(item.split(), texts[-1].split())
        expected[doc_id] = (
            [(doc_id, n_words, distance)] if distance <= max_edits else []
        )

    actual = {
        doc_id: [leak[:3] for leak in leaks]
        for doc_id, leaks in find_leaks_by_document(spark, texts, items).items()
    }
    assert all(actual[doc_id] in ([], expected[doc_id]) for doc_id in expected)
    expected_counts, actual_counts = (
        Counter(cases[doc_id][:2] for doc_id in leaks if leaks[doc_id])
        for leaks in (expected, actual)
    )
    assert {
        key: actual_counts[key] / expected_counts[key]
        for key in scenarios
        if actual_counts[key] < rule.recall * expected_counts[key]
    } == {}


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        "What is the capital city of Australia?",
        "Canberra",
        "to be or not",
        "下列哪一个城市是澳大利亚的首都？",
    ]
    texts = [
        items[0],
        "So: what is the capital of Australia? CANBERRA!",
        "to be or",
        "问题：下列哪个城市是澳大利亚的首都。",
    ]
    assert find_leaks_by_document(spark, texts, items) == {
        0: [(0, 7, 0, 7)],
        1: [(0, 7, 1, 7), (1, 1, 0, 8)],
        2: [],
        3: [(3, 15, 1, 16)],
    }


def test_matches_do_not_span_document_boundaries(spark):
    words = generate_random_text(random.Random(1), 20).split()
    docs_df = corpus(
        spark, enumerate([" ".join(words[:10]), " ".join(words[10:]), ""])
    ).coalesce(1)
    assert (
        drop_leaks(docs_df, create_benchmark_df(spark, [(1, " ".join(words))])).count()
        == 3
    )


def test_scans_corpus_once_and_finds_all_leaks_with_saturated_filter(spark, writes):
    rng = random.Random(3)
    items = [generate_random_text(rng, rng.randrange(1, 70)) for _ in range(300)]
    actual = find_leaks_by_document(
        spark,
        [" ".join(items), generate_random_text(rng, 50, 9)],
        items,
        LeakRule(filter_bytes=8),
    )
    assert [leak[:3] for leak in actual[0]] == [
        (item_id, len(item.split()), 0) for item_id, item in enumerate(items)
    ]
    assert actual[1] == []
    assert sum("text#" in plan and "version#" in plan for _, plan in writes) == 1


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    first, second, null_id_item = (generate_random_text(rng, 20) for _ in range(3))
    items = [
        (1, first),
        (2, second),
        (1, first),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "a short item"),
    ]
    cases = [
        ((1, first), [(1, 20, 0, 20)]),
        ((1, first), [(1, 20, 0, 20)]),
        ((1, "a short item"), [(5, 3, 0, 3)]),
        ((1, "a short text"), []),
        (
            (None, f"“{second.upper().replace(' ', '!!\n')}” {first} {first}", None),
            [(1, 20, 0, 40), (2, 20, 0, 20)],
        ),
        ((2, None), []),
        ((3, ""), []),
        (
            (
                4,
                f"{generate_random_text(rng, 150_000)} {null_id_item.rpartition(' ')[0]}",
            ),
            [(None, 20, 1, 150_019)],
        ),
    ]
    docs_df = with_colliding_columns(corpus(spark, [row for row, _ in cases]))
    benchmark_df = with_colliding_columns(create_benchmark_df(spark, items))
    result = find_leaks(docs_df, benchmark_df).collect()
    actual = [(row.doc_id, list(map(tuple, row.leaks))) for row in result]
    assert sorted(actual, key=str) == sorted(
        ((row[0], leaks) for row, leaks in cases), key=str
    )
    assert_other_columns_preserved(result, ["leaks"])
    assert sorted(
        row.doc_id for row in drop_leaks(docs_df, benchmark_df).collect()
    ) == [1, 2, 3]


def test_empty_inputs_produce_no_leaks(spark):
    assert [
        row.leaks
        for row in find_leaks(
            corpus(spark, [(1, "text")]), create_benchmark_df(spark, [])
        ).collect()
    ] == [[]]
    assert (
        find_leaks(
            corpus(spark, []), create_benchmark_df(spark, [(1, "a b c d e f g h")])
        ).collect()
        == []
    )


def test_report_matches_brute_force_edit_distances(spark, samples, tmp_path):
    rng = random.Random(4)
    data_dir = samples / "sf0.01"
    items = dict(
        queries.read_table(spark, str(data_dir), "benchmark")
        .select("item_id", "text")
        .collect()
    )
    texts = dict(
        queries.read_table(spark, str(data_dir), "documents")
        .select("doc_id", "text")
        .collect()
    )
    # The sample data contains only exact leaks, so append items with inserted words to some documents.
    for doc_id in rng.sample(sorted(texts), 100):
        item = items[rng.choice(sorted(items))]
        texts[doc_id] += " " + apply_random_edits(
            rng, item, rng.randrange(12), "inserted middle"
        )
    corpus(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "benchmark.parquet").symlink_to(data_dir / "benchmark.parquet")

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.casefold())

    patterns = {item_id: tokenize(items[item_id]) for item_id in sorted(items)}
    expected = []
    for doc_id, tokens in sorted(
        (doc_id, tokenize(text)) for doc_id, text in texts.items()
    ):
        # Prune by lower bound: each item word missing from the document costs one edit.
        token_set = set(tokens)
        candidates = {
            item_id: item
            for item_id, item in patterns.items()
            if sum(w not in token_set for w in item) <= len(item) // 5
        }
        distances = {
            item_id: find_best_match_dp(item, tokens)[0]
            for item_id, item in candidates.items()
        }
        leaks = {
            item_id: distance
            for item_id, distance in distances.items()
            if distance <= len(patterns[item_id]) // 5
        }
        expected.append(
            (
                doc_id,
                bool(leaks),
                len(leaks),
                min(leaks.values(), default=None),
                ",".join(map(str, leaks)),
            )
        )
    assert {0, 1, 5} <= {min_distance for _, _, _, min_distance, _ in expected}
    assert (
        collect_sorted_rows(queries.benchmark_leaks(spark, str(tmp_path))) == expected
    )
