"""A join that lets adaptive query execution (AQE) split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Join key types must match.

    AQE spreads a hot key over many tasks, but only if both sides come directly from the join's own shuffle
    and no downstream step relies on its partitioning. A table that was just aggregated by the same key is not
    reshuffled, which silently disables skew join optimization. Adding a key hash to the join keys forces a
    dedicated shuffle. A small enough lookup table is still broadcast.
    """
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
