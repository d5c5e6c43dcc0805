"""Tests for license detection: lossless keyword prefiltering and resolution of overlapping matches."""

import random
import re
from re import _constants as opcodes
from re import _parser as regex_parser

import pytest

from issuerbook.llm import queries
from issuerbook.llm.licenses import detect_licenses, parse_rules, load_default_rules
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_sql,
    with_colliding_columns,
)

# These notices are synthetic test data; none of them applies to this file.
LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Atribución-NoComercial-CompartirIgual": ["cc-by-nc-sa"],
    "Code: BSD 3-Clause License. Text: Tous droits réservés.": [
        "all-rights-reserved",
        "bsd-3-clause",
    ],
    "This is not licensed under the MIT License.": [],
    "Er kam mit dem Zug. Émit license. An Apache helicopter.": [],
}


def generate_matching_text(pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex pattern."""
    parts = []
    for opcode, value in pattern:
        match opcode:
            case opcodes.LITERAL:
                parts.append(chr(value))
            case opcodes.NOT_LITERAL:
                parts.append("x")
            case opcodes.RANGE:
                parts.append(chr(rng.randint(*value)))
            case opcodes.IN:
                parts.append(generate_matching_text([rng.choice(value)], rng))
            case opcodes.BRANCH:
                parts.append(generate_matching_text(rng.choice(value[1]), rng))
            case _:
                min_repeats, max_repeats, subpattern = value
                parts += [
                    generate_matching_text(subpattern, rng)
                    for _ in range(
                        rng.randint(min_repeats, min(max_repeats, min_repeats + 2))
                    )
                ]
    return "".join(parts)


def test_every_rule_match_contains_a_keyword_and_is_detected(spark):
    rng = random.Random(1)
    rules = load_default_rules()
    examples = {
        (generate_matching_text(regex_parser.parse(rule.pattern), rng), rule)
        for rule in rules
        for _ in range(40)
    }
    assert all(set(rule.keywords) & set(text.split()) for text, rule in examples)
    result = detect_licenses(
        corpus(spark, [(0, text) for text, _ in examples])
    ).collect()
    actual = {
        (row.text, detection.label, detection.form)
        for row in result
        for detection in row.detections
    }
    compiled_rules = [(re.compile(f" (?:{rule.pattern}) "), rule) for rule in rules]
    assert actual == {
        (text, rule.label, rule.form)
        for text, _ in examples
        for pattern, rule in compiled_rules
        if pattern.search(f" {text} ")
    }


def test_selects_most_specific_license(spark):
    assert {
        row.text: row.licenses
        for row in detect_licenses(corpus(spark, enumerate(LICENSE_NOTICES))).collect()
    } == LICENSE_NOTICES


def test_containment_overrides_priority_and_suppression_does_not_cascade(spark):
    rules = parse_rules(
        "inner tag b b\nouter name a a b c\nlater name c c d\nlast hint e d e\ntwin hint e d e"
    )
    (row,) = detect_licenses(corpus(spark, [(1, "A, b-c d e")]), rules).collect()
    assert [
        (detection.label, detection.start, detection.end, detection.suppressed)
        for detection in row.detections
    ] == [
        ("outer", 0, 3, False),
        ("inner", 1, 2, True),
        ("later", 2, 4, True),
        ("last", 3, 5, False),
        ("twin", 3, 5, True),
    ]
    assert (row.licenses, row.score) == (["last", "outer"], 0.7)
    with pytest.raises(ValueError, match="unknown forms"):
        parse_rules("mit rumour mit mit")


def test_handles_edge_case_rows(spark):
    texts = [None, "", "?!", "word " * 200_000 + "cc0", "cc0 " * 20_000, "cc0", "cc0"]
    licenses_df = detect_licenses(
        with_colliding_columns(corpus(spark, [(None, text, None) for text in texts]))
    )
    result = licenses_df.collect()
    expected = [(0, [], 0.0)] * 3 + [
        (n_words, ["cc0"], 0.4) for n_words in (200_001, 20_000, 1, 1)
    ]
    assert [(row.n_words, row.licenses, row.score) for row in result] == expected
    assert_other_columns_preserved(result, ["n_words", "licenses", "score"])
    assert "Exchange" not in get_physical_plan(licenses_df)
    assert detect_licenses(corpus(spark, [])).collect() == []


def test_report_matches_reference_sql_and_includes_suppressed_phrases(
    spark, samples, tmp_path
):
    docs_df = queries.read_table(spark, str(samples / "sf0.01"), "documents").select(
        "doc_id", "text", "source"
    )
    notices_df = corpus(
        spark,
        enumerate([None, " ".join(LICENSE_NOTICES), *LICENSE_NOTICES], start=-100),
    )
    docs_df.union(notices_df).toPandas().to_parquet(tmp_path / "documents.parquet")
    report_df = queries.license_labels(spark, str(tmp_path))
    assert collect_sorted_rows(report_df.drop("labels", "score")) == run_reference_sql(
        "license_phrases", tmp_path
    )
    assert "cc-by-nc,cc-by-nc-sa" in {row.labels for row in report_df.collect()}
