"""Compute running totals over a whole table without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from issuerbook.llm.staging import stage


def with_total_before(df: DataFrame, order_by: Column, value: Column) -> DataFrame:
    """Add `total_before`, the sum of `value` over all preceding rows. `order_by` must have no ties.

    The rows are range-partitioned, one range per shuffle partition. Each partition computes a local
    prefix sum, which is then offset by the totals of the preceding partitions.
    """
    partitioned_df = stage(
        df.repartitionByRange(order_by).withColumns(
            {"_range": spark_partition_id(), "_value": value}
        )
    )
    totals_df = partitioned_df.groupBy("_range").agg(F.sum("_value").alias("_value"))
    offsets_df = totals_df.select(
        "_range", _sum_before(Window.orderBy("_range")).alias("_offset")
    )
    local_sums_df = partitioned_df.withColumn(
        "_within", _sum_before(Window.partitionBy("_range").orderBy(order_by))
    )
    return local_sums_df.join(offsets_df, "_range").select(
        *df.columns, (col("_offset") + col("_within")).alias("total_before")
    )


def _sum_before(window) -> Column:
    return F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "_value"
    )
