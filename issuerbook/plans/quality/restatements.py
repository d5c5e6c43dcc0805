"""Detect changed figures between two snapshots of the history tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.financials.highlights import highlight_history
from issuerbook.plans.financials.ratios import invest_history, ratio_history
from issuerbook.plans.financials.statements import FIGURE_KEY, statement_history

# History tables that store one numeric value per figure, keyed by feed.
FIGURE_HISTORIES = {
    "statement": statement_history,
    "ratio": ratio_history,
    "invest": invest_history,
    "highlight": highlight_history,
}
_BEFORE_COLUMNS = {"value": "value_before", "fetched_at": "fetched_before"}
_OUTPUT_COLUMNS = (*_BEFORE_COLUMNS.values(), *_BEFORE_COLUMNS, "page_id")


def changed_figures(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two snapshots of each feed's history and return the `added`, `restated` and `removed` figures.

    A figure refetched with the same value is unchanged. Key columns that a feed does not use are null.
    """
    old, new = col("value_before"), col("value")
    joined = union_by_name(
        _join_before_after(before[feed], df).withColumn("feed", lit(feed))
        for feed, df in after.items()
    )
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("restated")
    )
    return joined.where(~old.eqNullSafe(new)).select(
        "feed", *FIGURE_KEY, change.alias("change"), *_OUTPUT_COLUMNS
    )


def _join_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per figure with its before and after values. Stored snapshots are bucketed, avoiding a shuffle."""
    # Spark preserves bucketing through a union only if `code` is renamed on each side before the union.
    renames = {"code": "company", "basis_header": "basis"}
    snapshots = union_by_name(
        [
            before.drop("page_id").withColumnsRenamed(renames | _BEFORE_COLUMNS),
            after.withColumnsRenamed(renames),
        ]
    )
    key_columns = [name for name in FIGURE_KEY if name in snapshots.columns]
    joined = snapshots.groupBy("company", *key_columns).agg(
        *(F.max(name).alias(name) for name in _OUTPUT_COLUMNS)
    )
    return joined.withColumnRenamed("company", "code")
