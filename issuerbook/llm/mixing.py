"""Mix sources to target weights without splitting documents, using subset sum.

Each source's target consists of a number of full epochs plus a remainder. To fill the remainder, the source's
documents are counted by exact length. The remainder is allocated proportionally across lengths to preserve
the length distribution, and a bounded knapsack over the counts minimizes the remaining gap (see `knapsack`).
The quota for each length is then sampled using a seeded hash.

A task only needs the length histogram of one source. Documents totalling n words have fewer than
`sqrt(2 n)` distinct lengths, so this scales to sources of any size.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from issuerbook.llm.corpus import left_join_facts, row_identity
from issuerbook.llm.knapsack import fit_budget
from issuerbook.llm.ordering import with_total_before
from issuerbook.llm.staging import stage
from issuerbook.llm.words import word_count
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.workspace import workspace

_QUOTAS_SCHEMA = "origin struct<source: string>, length bigint, quota bigint"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return each `source` with a `weight` assigned round-robin from `cycle`, in code point order with nulls last."""
    with workspace() as work:
        sources = stage(docs.select("source").distinct())
        ranked = with_total_before(sources, col("source").asc_nulls_last(), lit(1))
        weight = lit([float(weight) for weight in cycle])[
            (col("total_before") % len(cycle)).cast("int")
        ]
        return work.keep(stage(ranked.select("source", weight.alias("weight"))))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    The budget, `budget_share` times the corpus size, is split across sources by `weights` (`source`, `weight`).
    Each source is capped at `max_epochs` times its own size, and the excess is redistributed among the others.
    `size` is a document's length, by default its word count. Sources without a positive weight get no budget,
    null is treated as a regular source, and duplicate entries for a source have their weights summed.

    Adds `size`, `source_size`, `target` (per source), `repeats` and `taken` (size times repeats). For each source,
    `taken` sums to the rounded target, or as close as possible without splitting documents of any length.
    Documents of size 0, such as null texts, are never selected. Duplicate rows all count and are selected together.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    # Wrap the source in a struct to make it a null-safe join and grouping key.
    join_keys = row_identity() | {
        "origin": struct(col("source").cast("string").alias("source"))
    }
    weight = greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
    with workspace() as work:
        unique_docs = stage(
            docs.groupBy(*(column.alias(name) for name, column in join_keys.items()))
            .agg(F.max(size).alias("size"), count("*").alias("rows"))
            .select(*join_keys, "size", (col("size") * col("rows")).alias("length"))
        )
        source_sizes = unique_docs.groupBy("origin").agg(
            F.sum("length").alias("source_size")
        )
        weighted = source_sizes.join(
            weights.groupBy(join_keys["origin"].alias("origin")).agg(weight),
            "origin",
            "left",
        )
        sources = _with_targets(
            stage(weighted.fillna({"weight": 0.0})), budget_share, max_epochs
        )

        length_counts = (
            unique_docs.where(col("length") > 0).groupBy("origin", "length").count()
        )
        quotas = stage(
            skew_safe_join(
                length_counts, sources.select("origin", "remainder"), ["origin"]
            )
            .groupBy("origin")
            .applyInArrow(
                lambda histogram: _compute_quotas(seed, histogram), _QUOTAS_SCHEMA
            )
        )
        repeats = (
            when(col("size") > 0, col("epochs") + col("is_drawn").cast("int"))
            .otherwise(0)
            .cast("int")
        )
        with_repeats = skew_safe_join(
            _sample_by_quota(unique_docs, quotas, seed), sources, ["origin"]
        ).withColumn("repeats", repeats)
        output_size = (col("size") * col("repeats")).alias("taken")
        plan = work.keep(
            stage(
                with_repeats.select(
                    *join_keys, "size", "source_size", "target", "repeats", output_size
                )
            )
        )
    return left_join_facts(docs, plan, join_keys)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as `plan_mix` specifies (sized by word count), keeping the columns of `docs`."""
    packed = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("others")
    )
    planned = plan_mix(packed, weights, budget_share, max_epochs, seed=seed)
    repeated = planned.select(
        "text", "others", explode(array_repeat(lit(0), col("repeats")))
    )
    return repeated.select(
        *(
            (col("text") if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add `target`, `epochs` and `remainder`, raising the words per unit of weight until no new source hits its cap."""
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_epochs).cast("double")
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(size * budget_share - when(is_capped, cap).otherwise(0)).alias(
                "budget"
            ),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            break
        words_per_weight = max(words_per_weight, totals.budget / totals.weight)
        n_capped = totals.n_full
    target = least(cap, weight * words_per_weight)
    target_words = F.round(target).cast("long")
    divisor = greatest(size, lit(1))
    return sources.withColumns(
        {
            "target": target,
            "epochs": call_function("div", target_words, divisor),
            "remainder": target_words % divisor,
        }
    )


def _sample_by_quota(unique_docs: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add `is_drawn`: whether a document's seeded hash is among the `quota` smallest for its source and length.

    Duplicates can skew these groups, so hashes are ranked within range buckets, one per shuffle partition, and the
    quota is filled bucket by bucket. Buckets preserve hash order, so the bucket count does not affect the result.
    """
    group_cols = ["origin", "length"]
    n_buckets = int(unique_docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_hash = xxhash64(lit(seed), "doc_id", "version")
    bucketed = unique_docs.withColumn("band", floor(sample_hash / 2.0**64 * n_buckets))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("band")
    ) - col("count")
    bucket_counts = (
        bucketed.groupBy(*group_cols, "band").count().join(quotas, group_cols, "left")
    )
    bucket_quotas = bucket_counts.select(
        *group_cols, "band", (zeroifnull("quota") - preceding_count).alias("quota")
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols, "band").orderBy(sample_hash, "doc_id")
    )
    return bucketed.join(bucket_quotas, [*group_cols, "band"]).withColumn(
        "is_drawn", rank <= col("quota")
    )


def _compute_quotas(seed: int, counts: pa.Table) -> pa.Table:
    counts = counts.sort_by([("length", "descending")])
    quotas = fit_budget(
        counts["length"].to_pylist(),
        counts["count"].to_pylist(),
        counts["remainder"][0].as_py(),
        seed,
    )
    return counts.select(["origin", "length"]).append_column(
        "quota", pa.array(quotas, pa.int64())
    )
