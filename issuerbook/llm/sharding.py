"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second pass
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation
of the corpus, which is split into equal-sized shards. No global sort is needed.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from issuerbook.llm.arrays import GOLDEN_GAMMA, mix64
from issuerbook.llm.corpus import IdFilter
from issuerbook.llm.ordering import with_total_before
from issuerbook.llm.staging import stage
from issuerbook.workspace import workspace

# Estimated in-memory bytes per row, excluding its text.
_ROW_OVERHEAD = 128
# Approximate total bytes shuffled per task, one bucket at a time.
_TASK_BYTES = 128 << 20


def shuffle_into_shards(
    docs_df: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Add 0-based `shard` and `slot` (contiguous within each shard). Shard sizes differ by at most one row.

    The order depends on the rows, `seed` and `bucket_bytes`, but not on how the input is partitioned.
    A task holds a few times `bucket_bytes` of text in memory. Every row gets a unique slot, even with a
    null id or text, and regardless of text length. Duplicate rows are shuffled independently.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    docs_df = docs_df.drop("shard", "slot")
    records_df = docs_df.select(
        "doc_id", struct("*").alias("record"), lit(1).cast("long").alias("copy")
    )
    with workspace() as work:
        hashes_df = stage(_select_hashes_and_sizes(records_df, seed))
        duplicate_ids_df = stage(
            hashes_df.groupBy("doc_id", "draw")
            .count()
            .where(col("count") > 1)
            .select("doc_id")
        )
        if not duplicate_ids_df.isEmpty():
            duplicate_filter = IdFilter(duplicate_ids_df)
            numbered_df = _with_duplicate_index(duplicate_filter.passing(records_df))
            records_df = work.keep(
                duplicate_filter.rejected(records_df).unionByName(numbered_df)
            )
            hashes_df = stage(
                duplicate_filter.rejected(hashes_df).unionByName(
                    _select_hashes_and_sizes(numbered_df, seed)
                )
            )
        n_rows, n_bytes = hashes_df.agg(
            count("*"), coalesce(F.sum("bytes"), lit(0))
        ).first()
        n_buckets = max(math.ceil(n_bytes / bucket_bytes), n_shards)
        bucket = pmod("draw", lit(n_buckets)).alias("bucket")
        counts_df = stage(hashes_df.groupBy(bucket).count())
        offsets_df = work.keep(
            stage(with_total_before(counts_df, col("bucket"), col("count")))
        )

    n_tasks = max(
        n_bytes // _TASK_BYTES,
        min(n_buckets, 2 * docs_df.sparkSession.sparkContext.defaultParallelism),
    )
    bucketed_df = records_df.select("record", _row_hash(records_df, seed)).select(
        "*", bucket
    )
    grouped_rows, grouped_offsets = (
        df.repartition(n_tasks, "bucket").groupBy("bucket")
        for df in (bucketed_df, offsets_df)
    )
    schema = StructType([bucketed_df.schema["record"]]).add("position", LongType())
    shuffled_df = grouped_rows.cogroup(grouped_offsets).applyInArrow(
        partial(_shuffle, seed), schema
    )
    return shuffled_df.select(
        "record.*", *_shard_and_slot(col("position"), n_rows, n_shards)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of `shuffle_into_shards` to a new directory, partitioned by shard, and read it back.

    Each task writes the buckets it shuffled, avoiding another shuffle. Each file is sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _row_hash(records_df: DataFrame, seed: int) -> Column:
    """Return a seeded hash of the whole row. Fields are cast to string because Spark cannot hash maps or variants."""
    fields = [
        col("record")[name].cast("string")
        for name in records_df.schema["record"].dataType.names
    ]
    return xxhash64(lit(seed), "copy", *fields, *map(isnull, fields)).alias("draw")


def _select_hashes_and_sizes(records_df: DataFrame, seed: int) -> DataFrame:
    row_bytes = (
        coalesce(octet_length("record.text"), lit(0)).cast("long") + _ROW_OVERHEAD
    )
    return records_df.select(
        "doc_id", _row_hash(records_df, seed), row_bytes.alias("bytes")
    )


def _with_duplicate_index(records_df: DataFrame) -> DataFrame:
    """Number duplicate rows so they don't all hash to one bucket. This costs a shuffle, which other rows skip."""
    counts_df = stage(records_df.groupBy("record").count())
    # Explode in two steps to keep the arrays small when a row has many duplicates.
    chunk_size = 1 << 16
    chunks_df = counts_df.withColumn(
        "first", explode(sequence(lit(1), "count", lit(chunk_size)))
    )
    copy_numbers = sequence("first", least(col("first") + (chunk_size - 1), "count"))
    return chunks_df.select(
        "record.doc_id", "record", explode(copy_numbers).alias("copy")
    )


def _shuffle(seed: int, bucket: pa.Table, offset: pa.Table) -> pa.Table:
    """Apply a Fisher-Yates shuffle to a bucket, sorting by hash first so the result is independent of input order."""
    order = np.argsort(bucket["draw"].to_numpy()).tolist()
    positions = np.arange(len(order)) + offset["total_before"][0].as_py()
    random_values = mix64(
        mix64(positions.view(np.uint64) * GOLDEN_GAMMA + 1)
        + np.uint64(seed % (1 << 64))
    )
    for i, random_value in zip(range(len(order) - 1, 0, -1), random_values.tolist()):
        j = random_value % (i + 1)
        order[i], order[j] = order[j], order[i]
    return pa.table({"record": bucket["record"].take(order), "position": positions})


def _shard_and_slot(position: Column, n_rows: int, n_shards: int) -> list[Column]:
    """Map a global position to `shard` and `slot`. Shard s starts at position `ceil(s * n_rows / n_shards)`."""
    shard = call_function("div", position * n_shards, lit(max(n_rows, 1)))
    shard_start = call_function("div", shard * n_rows + (n_shards - 1), lit(n_shards))
    return [shard.cast("int").alias("shard"), (position - shard_start).alias("slot")]
