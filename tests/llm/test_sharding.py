"""Tests that shards contain every row exactly once, in a reproducible random order."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    isnull,
    lit,
    octet_length,
    xxhash64,
)

from issuerbook.llm import queries, sharding
from issuerbook.llm.arrays import GOLDEN_GAMMA, mix64
from issuerbook.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import (
    SCHEMA,
    assert_other_columns_preserved,
    corpus,
    with_colliding_columns,
)


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    expected = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def get_ordered_doc_ids(rows: list) -> list[int]:
    return [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = corpus(spark, [(doc_id, "the same text") for doc_id in range(3000)])
    baseline = shuffle_into_shards(docs, 7, bucket_bytes=10_000).collect()
    assert_shards_balanced_and_contiguous(baseline, 7)
    assert sorted(get_ordered_doc_ids(baseline)) == list(range(3000))
    assert abs(np.corrcoef(get_ordered_doc_ids(baseline), range(3000))[0, 1]) < 0.06
    assert get_ordered_doc_ids(
        shuffle_into_shards(docs.repartition(5), 7, bucket_bytes=10_000).collect()
    ) == get_ordered_doc_ids(baseline)
    assert get_ordered_doc_ids(
        shuffle_into_shards(docs, 7, seed=1, bucket_bytes=10_000).collect()
    ) != get_ordered_doc_ids(baseline)


def test_order_matches_reference_hash_bucketing_and_fisher_yates(spark):
    rows = [(doc_id, f"text {doc_id}", "web") for doc_id in range(300)]
    seed = 3
    n_shards = 7
    copies = [(*row, copy) for row in rows for copy in range(1, 2 + row[0] % 3)]
    fields = [col(name).cast("string") for name in ("doc_id", "text", "source")]
    numbered_df = spark.createDataFrame(copies, f"{SCHEMA}, copy bigint")
    hashed_rows = numbered_df.select(
        xxhash64(lit(seed), "copy", *fields, *map(isnull, fields)), "doc_id"
    ).collect()

    expected = []
    for bucket in range(n_shards):
        doc_ids = [
            doc_id
            for row_hash, doc_id in sorted(hashed_rows)
            if row_hash % n_shards == bucket
        ]
        for position, i in enumerate(range(len(doc_ids) - 1, 0, -1), len(expected)):
            j = mix64(
                mix64(np.array([position], np.uint64) * GOLDEN_GAMMA + 1) + seed
            ).item() % (i + 1)
            doc_ids[i], doc_ids[j] = doc_ids[j], doc_ids[i]
        expected += doc_ids
    assert (
        get_ordered_doc_ids(
            shuffle_into_shards(corpus(spark, copies), n_shards, seed).collect()
        )
        == expected
    )


def test_bucket_permutations_are_uniformly_distributed():
    bucket = pa.table({"record": ["a", "b", "c"], "draw": [3, 1, 2]})
    offset = pa.table({"total_before": [5]})
    permutation_counts = Counter(
        "".join(sharding._shuffle(seed, bucket, offset)["record"].to_pylist())
        for seed in range(3000)
    )
    assert len(permutation_counts) == 6 and all(
        420 < count < 580 for count in permutation_counts.values()
    )


def test_edge_case_rows_round_trip_and_duplicates_spread_across_shards(spark, tmp_path):
    rows = [(1, "repeated", "web")] * 200 + [
        (1, "repeated", None),
        (None, None, None),
        (None, None, None),
    ]
    rows += [(2, "", "web"), (3, "long " * 300_000, "web")]
    docs = with_colliding_columns(corpus(spark, rows)).withColumn(
        "tags", create_map(lit("k"), "source")
    )
    written_rows = write_shards(
        shuffle_into_shards(docs, 4), str(tmp_path / "shards")
    ).collect()
    assert_shards_balanced_and_contiguous(written_rows, 4)
    assert Counter(
        (row.doc_id, row.text, row.tags["k"]) for row in written_rows
    ) == Counter(rows)
    assert_other_columns_preserved(written_rows, ["shard", "slot"])
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_shards_balanced_and_contiguous(
        shuffle_into_shards(corpus(spark, [(1, "a"), (2, "b")]), 5).collect(), 5
    )
    assert (
        write_shards(
            shuffle_into_shards(corpus(spark, []), 5), str(tmp_path / "none")
        ).collect()
        == []
    )


def test_manifest_lists_every_document(spark, samples):
    sf_dir = str(samples / "sf0.01")
    manifest = queries.shard_manifest(spark, sf_dir).collect()
    assert_shards_balanced_and_contiguous(manifest, queries.N_SHARDS)
    expected_df = queries.read_table(spark, sf_dir, "documents").select(
        "doc_id", octet_length("text") + 16, crc32("text")
    )
    assert sorted(row[:3] for row in manifest) == sorted(
        map(tuple, expected_df.collect())
    )
