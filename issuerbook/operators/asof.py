"""As-of (point-in-time) join of daily rows to the facts known by each date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from issuerbook.operators.reshape import union_by_name


def asof_join(
    daily_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    known_from: Column,
    fact: Column,
) -> DataFrame:
    """Add `known`: the maximum `fact` for the row's key with `known_from` on or before `date_col`, or null if none.

    A range join would pair every date with every earlier fact. Instead, the facts are aggregated to one per key
    and date and unioned with the daily rows, so a key's window has at most two rows per calendar day.
    """
    daily_facts = facts_df.groupBy(*keys, known_from.alias(date_col)).agg(
        F.max(fact).alias("known")
    )
    timeline = union_by_name([daily_df.withColumn("_asked", lit(True)), daily_facts])
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("known", F.max("known").over(running_window))
        .where("_asked")
        .drop("_asked")
    )
