"""Tests for exact line offsets from the learned index and for fill-in-the-middle round trips."""

import hashlib
import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from issuerbook.llm import queries
from issuerbook.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from issuerbook.llm.rank_index import line_count, line_index, offset_at
from issuerbook.workspace import staged
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    get_physical_plan,
    with_colliding_columns,
)

RESULT_COLUMNS = ("n_lines", "form", "prefix_chars", "middle_chars", "output")


def split_lines(text: str | None) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, seed: int, percent: int
) -> tuple:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    lines = split_lines(text)
    hash_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= percent:
        return len(lines), "plain", None, None, text or ""
    middle_start, middle_end = sorted(
        value % (len(lines) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (lines[:middle_start], lines[middle_start:middle_end], lines[middle_end:]),
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hash_values[3] % 100 < 50
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return len(lines), form, len(prefix), len(middle), f"{context}<M>{middle}"


def generate_variable_length_texts(count: int) -> list[str]:
    rng = random.Random(count)

    def generate_line() -> str:
        return "".join(rng.choices("ab é😀\r<>", k=rng.choice([0, 1, 5, 40, 700])))

    return [
        "\n".join(generate_line() for _ in range(rng.choice([1, 2, 3, 20, 150])))
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_error", [0, 5, 127])
def test_line_offsets_are_exact_and_residuals_are_within_max_error(spark, max_error):
    texts = [None, "", "\n", *generate_variable_length_texts(80)]
    index_col = col("index")
    indexed_df = corpus(spark, enumerate(texts)).withColumn(
        "index", line_index("text", max_error)
    )
    offsets = transform(
        sequence(lit(0), line_count(index_col)), lambda rank: offset_at(index_col, rank)
    )
    for row in indexed_df.withColumn("found", offsets).collect():
        assert row.found == [0, *accumulate(map(len, split_lines(row.text)))]
        assert max(map(abs, row["index"].residuals)) <= max_error


def test_similar_length_lines_need_few_segments(spark):
    text = "short\n" * 5000 + ("a much longer line\n" + "and one more of them\n") * 5000
    assert (
        len(corpus(spark, [(1, text)]).select(line_index("text")).first()[0].ranks) == 3
    )


def test_output_matches_reference_and_round_trips_including_edge_cases(spark):
    rows = [
        *enumerate(generate_variable_length_texts(200)),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\n", None),
        (2, None),
        (3, ""),
    ]
    rows += [
        (4, "has\n<M> in it"),
        (5, "<S\n>P<\n"),
        (6, "a long text\n" * 200_000),
        (-7, "x" * 1_000_000),
    ]
    fim_df = fill_in_middle(
        with_colliding_columns(corpus(spark, rows)), seed=3, percent=80
    )
    result = fim_df.withColumn("original", restore_text()).collect()
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in result] == [
        reference_fill_in_middle(*row[:2], 3, 80) for row in rows
    ]
    assert [row.original for row in result] == [row[1] or "" for row in rows]
    assert {row.form for row in result} == {"plain", "psm", "spm"}
    assert_other_columns_preserved(result, RESULT_COLUMNS)
    assert (
        "Exchange" not in get_physical_plan(fim_df)
        and get_physical_plan(fim_df).count("EvalPython") == 1
    )
    assert fill_in_middle(corpus(spark, [])).collect() == []


def test_precomputed_index_is_reused_without_python_udf(spark):
    sentinels = Sentinels("<|pre|>", "<|suffix|>", "😀|")
    indexed_df = staged(
        corpus(spark, enumerate(generate_variable_length_texts(30))).withColumn(
            "lines", line_index("text")
        )
    )
    epoch_df = fill_in_middle(
        indexed_df, seed=2, percent=100, sentinels=sentinels, index="lines"
    )
    assert "EvalPython" not in get_physical_plan(epoch_df)
    assert (
        epoch_df.collect()
        == fill_in_middle(
            indexed_df, seed=2, percent=100, sentinels=sentinels
        ).collect()
    )
    assert epoch_df.where(restore_text(sentinels=sentinels) != col("text")).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("##", "<S>", "<M>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)


def test_report_matches_reference_on_sample_data(spark, samples):
    data_dir, expected = str(samples / "sf0.01"), []
    for doc in queries.read_table(spark, data_dir, "documents").collect():
        *split_metadata, output = reference_fill_in_middle(doc.doc_id, doc.text, 7, 100)
        expected.append((doc.doc_id, *split_metadata, sha256(output), sha256(doc.text)))
    assert sorted(
        map(tuple, queries.infilling_samples(spark, data_dir).collect())
    ) == sorted(expected)
