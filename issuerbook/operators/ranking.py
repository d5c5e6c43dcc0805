"""Exact ranks within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, when

from issuerbook.operators.lookup import skew_safe_join

_BANDS_PER_DOUBLING = 1024
# Exceeds the magnitude of log2 of the smallest positive double, so a band has the same sign as its values.
_EXPONENT_OFFSET = 1100


def with_smaller_count(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `smaller`, the number of rows in the group with a smaller value, and `group_size`.

    Rows are first counted per distinct value. The distinct values are then ranked within narrow bands (range
    buckets) distributed across the cluster, and each band is offset by the row count of all lower bands. Rows with
    a null key or value are dropped. `df` is scanned more than once.
    """
    return skew_safe_join(
        df, _rank_distinct_values(df, keys, value_col), [*keys, value_col]
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact `median`, averaging the middle two values for even counts. No task holds a whole group."""
    smaller = col("smaller")
    size = col("group_size")
    lower, upper = (
        F.max(when(2 * smaller <= size - offset, col(value_col))) for offset in (1, 0)
    )
    return (
        _rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", _band(col(value_col)))
    )
    offsets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *keys,
            "_band",
            _count_preceding_rows(keys, "_band").alias("_offset"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_size"),
        )
    )
    return (
        counts.withColumn(
            "_in_band", _count_preceding_rows([*keys, "_band"], value_col)
        )
        .join(offsets, [*keys, "_band"])
        .select(
            *keys,
            value_col,
            (col("_offset") + col("_in_band")).alias("smaller"),
            "group_size",
        )
    )


def _band(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale band index. Bands are 0.07% wide at every magnitude, so no sampling is needed."""
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BANDS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _count_preceding_rows(keys: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_rows").over(running_window) - col("_rows")
