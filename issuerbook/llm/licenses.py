"""License detection using prioritized signature rules.

Each text is tokenized into words, and a rule runs only if one of its keywords is present, so most texts skip
regex matching entirely. A match nested inside another is suppressed, such as `cc by nc` within
`cc by nc sa`. When matches partially overlap, the one with the higher priority is kept.
"""

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    lit,
    map_from_arrays,
    sort_array,
    transform,
)

from issuerbook.llm.corpus import with_struct_fields
from issuerbook.llm.words import make_text_udf

# Evidence forms in descending priority, each mapped to the confidence that the license applies.
CONFIDENCE = {
    "denial": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "link": 0.9,
    "version": 0.85,
    "phrase": 0.8,
    "name": 0.7,
    "hint": 0.4,
}

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES or byte >= 0x80 else 0x20 for byte in range(256)
).lower()
_SCAN_SCHEMA = """struct<n_words: bigint, detections: array<
    struct<label: string, form: string, start: bigint, end: bigint, suppressed: boolean>>>"""


class Rule(NamedTuple):
    label: str
    form: str
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format described in `license_rules.txt`."""
    lines = (
        line.split(maxsplit=3)
        for line in map(str.strip, text.splitlines())
        if line and not line.startswith("#")
    )
    rules = [
        Rule(label, form, tuple(keywords.split(",")), pattern)
        for label, form, keywords, pattern in lines
    ]
    if unknown := {rule.form for rule in rules} - CONFIDENCE.keys():
        raise ValueError(f"unknown forms: {sorted(unknown)}")
    return rules


def load_default_rules() -> list[Rule]:
    return parse_rules(
        (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
    )


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add `licenses` (sorted distinct labels), `score`, `n_words` and `detections` (all matches, ordered by start).

    Words are runs of ASCII alphanumeric or non-ASCII characters. Each detection has its rule's `label` and
    `form`, `start` and `end` (zero-based word offsets, end exclusive), and whether another match `suppressed` it.
    `licenses` and `score` (the highest confidence) ignore suppressed detections and denials. Null and
    empty texts have no words, no licenses and a score of 0, and long texts are not truncated. Each row,
    including duplicates, is scanned independently without a shuffle.
    """
    forms = list(CONFIDENCE)
    sorted_rules = sorted(
        load_default_rules() if rules is None else rules,
        key=lambda rule: forms.index(rule.form),
    )
    patterns_by_keyword = defaultdict(list)
    for rank, rule in enumerate(sorted_rules):
        pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
        for keyword in rule.keywords:
            patterns_by_keyword[keyword.encode()].append((rank, pattern))
    scan_result = make_text_udf(
        partial(_scan_licenses, sorted_rules, dict(patterns_by_keyword)), _SCAN_SCHEMA
    )("text")

    accepted = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & (detection["form"] != "denial"),
    )
    return with_struct_fields(docs, scan_result, ["n_words", "detections"]).withColumns(
        {
            "licenses": sort_array(array_distinct(accepted["label"])),
            "score": coalesce(
                array_max(transform(accepted["form"], _confidence)), lit(0.0)
            ),
        }
    )


def _confidence(form: Column) -> Column:
    return map_from_arrays(lit(list(CONFIDENCE)), lit(list(CONFIDENCE.values())))[form]


def _scan_licenses(
    rules: list[Rule], gates: dict[bytes, list], texts: pa.Array
) -> pa.Array:
    keywords, rows = frozenset(gates), []
    for text in texts.cast(pa.binary()).to_pylist():
        words = text.translate(_NORMALIZATION_TABLE).split()
        patterns = {
            ranked_pattern
            for keyword in keywords.intersection(words)
            for ranked_pattern in gates[keyword]
        }
        detections = (
            _resolve_overlaps(list(_find_matches(words, patterns)), len(words))
            if patterns
            else []
        )
        rows.append(
            (
                len(words),
                [
                    (rules[rank].label, rules[rank].form, *rest)
                    for rank, *rest in detections
                ],
            )
        )
    fields = {
        "label": pa.string(),
        "form": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
    return pa.array(
        rows,
        pa.struct({"n_words": pa.int64(), "detections": pa.list_(pa.struct(fields))}),
    )


def _find_matches(words: list[bytes], patterns: set) -> Iterator[tuple[int, int, int]]:
    """Yield `(rank, start, end)` for each match, using word offsets."""
    normalized_text = b" ".join([b"", *words, b""])
    space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
    for rank, pattern in patterns:
        for match in pattern.finditer(normalized_text):
            yield rank, bisect_left(space_offsets, match.start()), bisect_left(
                space_offsets, match.end()
            )


def _resolve_overlaps(
    matches: list[tuple[int, int, int]], n_words: int
) -> list[tuple[int, int, int, bool]]:
    """Return the matches sorted by start offset, each with a flag indicating whether it is suppressed."""
    matches.sort(key=lambda match: (match[1], -match[2], match[0]))
    outermost, max_end = [], 0
    for rank, start, end in matches:
        if end > max_end:
            outermost.append((rank, start, end))
            max_end = end
    accepted, covered = set(), bytearray(n_words)
    for rank, start, end in sorted(outermost):
        if not any(covered[start:end]):
            accepted.add((rank, start, end))
            covered[start:end] = b"\1" * (end - start)
    return [(*match, match not in accepted) for match in matches]
