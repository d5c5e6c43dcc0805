"""Tests that secret spans match a Python regex reference and that secrets are classified by ownership."""

import hashlib
import random
import re

from issuerbook.llm import queries
from issuerbook.llm.secret_scan import find_secrets
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    with_colliding_columns,
)

# Every credential in this file is made up for the tests.
ACCESS_KEY = "AKIA" + "Q7" * 8
VENDOR_TOKEN = "ghp_" + "k3Zq" * 9
PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def reference_secret_scan(
    text: str | None, group: int = 1
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_secret_spans(row) -> list[tuple[str, int, int]]:
    return [(secret.kind, secret.start, secret.end) for secret in row.secrets]


def test_spans_match_reference_scan(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "secret",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀é",
        "abc",
        "0f" * 6,
        "AKIA",
        "Z9" * 4,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        "secret=token: abcdefg",
        f"token={'ab12' * 6}",
        ACCESS_KEY[:-1],
        f"😀{ACCESS_KEY}",
    ]
    result = find_secrets(corpus(spark, enumerate(texts))).collect()
    assert {row.doc_id: get_secret_spans(row) for row in result} == {
        doc_id: reference_secret_scan(text) for doc_id, text in enumerate(texts)
    }


def test_ownership_separates_examples_from_live_keys(spark):
    def make_key(suffix: str) -> str:
        return ACCESS_KEY + suffix

    occurrences = [(make_key("A"), f"owner{n}") for n in range(3)] + [
        (make_key("B"), "owner0")
    ] * 30
    occurrences += [(make_key("C"), f"owner{n % 2}") for n in range(19)] + [
        (make_key("D"), f"owner{n % 2}") for n in range(20)
    ]
    occurrences += [
        ("password=changeme1", "owner0"),
        ("password=hunterhunter", "owner0"),
    ]
    result = find_secrets(
        corpus(spark, [(doc_id, *row) for doc_id, row in enumerate(occurrences)])
    ).collect()
    assert {(row.text, *row.secrets[0][-3:]) for row in result} == {
        (make_key("A"), 3, 3, "example"),
        (make_key("B"), 1, 30, "live"),
        (make_key("C"), 2, 19, "shared"),
        (make_key("D"), 2, 20, "example"),
        ("password=changeme1", 1, 1, "placeholder"),
        ("password=hunterhunter", 1, 1, "placeholder"),
    }


def test_low_confidence_kinds_are_reported_only_when_classified_as_live(spark):
    parts_by_kind = {
        "vendor": ("use ", VENDOR_TOKEN, " here"),
        "jwt": ("", f"eyJ{'a1' * 5}.eyJ{'b2' * 5}.{'C3' * 9}", ""),
        "bearer": ("Authorization: Bearer ", "r4Nd" * 5, "\n"),
        "url_password": ("postgres://app:", "t0p5ecr", "@db.invalid/main"),
        "private_key": ("-----BEGIN PRIVATE KEY-----\n", "Mz9+" * 20, "-----END"),
    }
    rows = [
        (doc_id, "".join(parts)) for doc_id, parts in enumerate(parts_by_kind.values())
    ]
    rows += [(10 + n, VENDOR_TOKEN + "x", f"owner{n}") for n in range(3)]
    result = find_secrets(corpus(spark, rows)).collect()
    actual = [
        (secret.kind, row.text[secret.start : secret.end])
        for row in result
        for secret in row.secrets
    ]
    assert sorted(actual) == sorted(
        (kind, parts[1]) for kind, parts in parts_by_kind.items()
    )


def test_handles_edge_case_rows(spark):
    text = f"a {ACCESS_KEY} b {ACCESS_KEY}"
    long_text = f"é token={'5e' * 12} " * 20_000 + "f" * 500_000
    rows = [
        (1, text),
        (1, text),
        (1, text, "other"),
        (1, f"x{text}"),
        (None, text, None),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    result = find_secrets(with_colliding_columns(corpus(spark, rows))).collect()
    assert len(result) == len(rows) and all(
        get_secret_spans(row) == reference_secret_scan(row.text) for row in result
    )
    assert {row.secrets[0][-3:-1] for row in result if row.text == text} == {(3, 3)}
    assert_other_columns_preserved(result, ["secrets"])
    assert find_secrets(corpus(spark, [])).collect() == []


def test_report_spans_hashes_and_counts_match_reference(spark, samples):
    sf_dir = str(samples / "sf0.01")
    texts = dict(
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.secret_spans(spark, sf_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = reference_secret_scan(texts[row.doc_id], group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )


def test_report_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        "😀 Password': 'hunter2'": "assign:2:21",
        f"token={'ab12' * 6}": "assign:0:30,hex:6:30",
        f"{ACCESS_KEY}TOKEN=abcdef": "access:0:25,assign:20:32",
        "secret=short": "",
        None: "",
    }
    corpus(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in report] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
