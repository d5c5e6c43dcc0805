"""Tests that merged Burrows-Wheeler transforms sort suffixes correctly and that removed spans match brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issuerbook.llm import bwt, queries, suffix_dedup
from issuerbook.llm.suffix_dedup import decode_kept_bytes, remove_repeated_bytes
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    edited,
    generate_near_duplicate_texts,
    generate_random_text,
    with_colliding_columns,
)


def deduplicate_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the expected `(doc_id, kept, n_bytes, n_removed, spans)` for each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_id_by_window = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_id_by_window.setdefault(data[start : start + window_size], doc_id)
    results = []
    for doc_id, data in texts:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_id_by_window[data[start : start + window_size]] < doc_id
            ):
                removed_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                kept_bytes,
                len(data),
                sum(removed_mask),
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
            )
        )
    return sorted(results, key=str)


def collect_dedup_results(rows: list) -> list[tuple]:
    results = [
        (
            row.doc_id,
            bytes(row.kept),
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
        )
        for row in rows
    ]
    return sorted(results, key=str)


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 70),
)
@settings(deadline=None, database=None, max_examples=200)
def test_bwt_merge_returns_sorted_order_and_lcp_array(shards, depth):
    arrays = [np.array(shard, np.uint8) for shard in shards]
    suffix_arrays = [bwt.suffix_array(data, depth) for data in arrays]
    merged = bwt.merge(
        [bwt.transform(*shard) for shard in zip(arrays, suffix_arrays)], depth
    )

    prefixes = [
        (shard * (depth + 1))[start : start + depth]
        for shard, suffix_array in zip(shards, suffix_arrays)
        for start in suffix_array
    ]
    ordered = [prefixes[row] for row in merged.rows]
    assert sorted(merged.rows) == list(range(len(prefixes))) and ordered == sorted(
        prefixes
    )
    lcp_lengths = [
        max(n for n in range(depth + 1) if left[:n] == right[:n])
        for left, right in zip(ordered, ordered[1:])
    ]
    assert merged.common.tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("min_bytes", [1, 9, 50])
def test_removed_spans_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = generate_near_duplicate_texts(rng, 12) + [
        "".join(rng.choices("aé", k=rng.randrange(70))) for _ in range(150)
    ]
    texts += [
        f"{generate_random_text(rng, 3)}{texts[0][:size]}{generate_random_text(rng, 3)}"
        for size in range(45, 55)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert collect_dedup_results(
        remove_repeated_bytes(corpus(spark, rows), min_bytes).collect()
    ) == deduplicate_brute_force(rows, min_bytes)


def test_skewed_keys_are_resplit_into_small_blocks(spark, monkeypatch):
    rng = random.Random(1)
    original_transform = suffix_dedup._transformed
    base_text = generate_random_text(rng, 60)
    shared_line = "a line that very many documents have in it"

    def transform_with_size_check(window, passages):
        assert passages["bytes"].nbytes < 20_000
        return original_transform(window, passages)

    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(suffix_dedup, "_transformed", transform_with_size_check)
    texts = [edited(rng, base_text, 2) for _ in range(400)] + [
        "z" * size for size in range(40, 400, 3)
    ]
    texts += [
        "".join([*rng.choices("abc", k=20), shared_line, *rng.choices("abc", k=20)])
        for _ in range(1500)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_dedup_results(
        remove_repeated_bytes(corpus(spark, rows)).collect()
    ) == deduplicate_brute_force(rows, 50)


def test_identical_chunks_of_near_duplicates_are_emitted_once_per_task():
    shared_prefix = generate_random_text(random.Random(3), 200).encode()
    n_docs = 200
    texts = [shared_prefix + b"%03d" % doc_id for doc_id in range(n_docs)]
    passages = pa.record_batch(
        {
            "key": [0] * n_docs,
            "digest": range(n_docs),
            "doc_id": range(n_docs),
            "bytes": texts,
        }
    )
    rows = pa.Table.from_batches(
        suffix_dedup._resplit_passages(50, 32, [passages])
    ).to_pylist()
    assert len(rows) < 5 * n_docs
    removed_spans = {
        row["whole_digest"]: row["spans"][0] for row in rows if row["spans"]
    }
    assert sorted(removed_spans) == list(range(1, n_docs))
    assert all(
        span["start"] == 0
        and len(shared_prefix) - 20 <= span["end"] < len(shared_prefix) + 3
        for span in removed_spans.values()
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage = generate_random_text(rng, 20)
    long_text = generate_random_text(rng, 100_000)
    rows = [
        (1, f"{passage} {passage}"),
        (1, passage),
        (2, passage),
        (2, passage),
        (None, passage, None),
        (3, None),
    ]
    rows += [
        (4, ""),
        (5, long_text),
        (6, f"{long_text[:300_000]}!{long_text[300_000:]}"),
        (7, passage[:30]),
        (8, passage[30:60]),
    ]
    result = remove_repeated_bytes(
        with_colliding_columns(corpus(spark, rows))
    ).collect()
    assert collect_dedup_results(result) == deduplicate_brute_force(rows, 50)
    assert_other_columns_preserved(result, ["kept", "n_bytes", "n_removed", "spans"])
    assert remove_repeated_bytes(corpus(spark, [])).collect() == []


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    deduplicated_df = remove_repeated_bytes(
        corpus(spark, [(1, "abcdeé"), (2, "-abcdeè-")]), min_bytes=5
    )
    assert [
        row[0]
        for row in deduplicated_df.sort("doc_id").select(decode_kept_bytes()).collect()
    ] == ["abcdeé", "-�-"]


def test_report_matches_brute_force_on_sample_data(spark, samples):
    sf_dir = str(samples / "sf0.01")
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, kept_bytes, n_bytes, n_removed, spans in deduplicate_brute_force(
            queries.read_table(spark, sf_dir, "documents")
            .select("doc_id", "text")
            .collect(),
            50,
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, sf_dir).collect())
    ) == sorted(expected)
