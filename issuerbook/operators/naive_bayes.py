"""A naive Bayes classifier with the model stored as a DataFrame.

MLlib holds a dense label-by-vocabulary matrix in one process, and a vocabulary of product names
grows with the data. Here only observed (token, label) pairs are counted, and scoring is a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    log,
    log1p,
    max_by,
    size,
    struct,
)

from issuerbook.operators.lookup import skew_safe_join

# Jelinek-Mercer smoothing: the weight of a token's overall frequency in its per-label frequency.
# With it, a token never seen with a label adds nothing to that label's score and needs no row.
_SMOOTHING = 0.2
_SCORE_SCALE = 1_000_000


def with_prediction(documents: DataFrame, key: str, is_training: Column) -> DataFrame:
    """Train on the `tokens` and `label` of the training rows and add a `predicted` label to every row.

    The prediction is the most likely label that shares a token with the row, falling back to the most frequent label.
    `documents` is scanned more than once.
    """
    train_df = documents.where(is_training)
    label_stats = train_df.groupBy("label").agg(
        count("*").alias("rows"), F.sum(size("tokens")).alias("label_tokens")
    )
    total_tokens = label_stats.select(F.sum("label_tokens")).scalar()
    majority_label = label_stats.select(
        max_by("label", struct("rows", "label"))
    ).scalar()

    counts = (
        train_df.select("label", explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
    )
    token_counts = counts.groupBy("token").agg(F.sum("count").alias("overall"))
    lift = (col("count") / col("label_tokens")) / (col("overall") / total_tokens)
    model = skew_safe_join(
        counts.join(token_counts, "token"), label_stats, ["label"]
    ).select(
        "token",
        "label",
        _to_fixed_point(log("rows")).alias("prior"),
        _to_fixed_point(log1p(lift * (1 - _SMOOTHING) / _SMOOTHING)).alias("evidence"),
    )

    predictions = (
        skew_safe_join(
            documents.select(key, explode("tokens").alias("token")), model, ["token"]
        )
        .groupBy(key, "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy(key)
        .agg(max_by("label", struct("score", "label")).alias("predicted"))
    )
    return documents.join(predictions, key, "left").withColumn(
        "predicted", coalesce("predicted", majority_label)
    )


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to a fixed-point integer, so that sums and ties do not depend on summation order."""
    return F.round(score * _SCORE_SCALE).cast("bigint")
