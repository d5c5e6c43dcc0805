"""Revision history of financial statement figures across fetches."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, row_number, when

from issuerbook.operators.newest import (
    POSITION_COLUMNS,
    get_max_row_per_key,
    first_landed_order,
)
from issuerbook.plans.financials.statements import FIGURE_KEY, statement_cells
from issuerbook.plans.table import table


def _fetch_time_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("figure_hash", *FIGURE_KEY, *extra_keys).orderBy(
        "fetched_at"
    )


@table(statement_cells)
def statement_timeline(cells: DataFrame) -> DataFrame:
    """Return each figure's first fetch per day and every subsequent change, with the `previous` value.

    The first row of each day also holds that day's fetch count in `fetches`. To avoid skew, no single task
    processes all deliveries of a figure: duplicates are collapsed before the first shuffle, unchanged values
    are dropped within each day, and only the remaining rows are sorted across days.
    """
    value = col("value")
    previous = col("previous")
    fetches = get_max_row_per_key(
        cells, [*FIGURE_KEY, "fetched_at"], first_landed_order()
    ).drop(*POSITION_COLUMNS)
    day_window = _fetch_time_window("fetch_day")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        fetches.withColumns(
            {
                "figure_hash": F.hash(*FIGURE_KEY),
                "fetch_day": col("fetched_at").cast("date"),
            }
        )
        .withColumns(
            {
                "previous": lag(value).over(day_window),
                "fetches": count("*").over(full_day_window),
            }
        )
        .where(~value.eqNullSafe(previous))
        .withColumn("fetches", when(previous.isNull(), col("fetches")))
        .withColumn("previous", lag(value).over(_fetch_time_window()))
    )


@table(statement_timeline)
def merge_statistics(timeline: DataFrame) -> DataFrame:
    """Count the inserted, changed and unchanged figures per fetch day."""
    inserted = count_if(col("previous").isNull())
    changed = count_if(col("previous") != col("value"))
    return timeline.groupBy("fetch_day").agg(
        inserted.alias("inserted"),
        changed.alias("changed"),
        (F.sum("fetches") - inserted - changed).alias("unchanged"),
    )


@table(statement_timeline)
def statement_versions(timeline: DataFrame) -> DataFrame:
    """Return every version of each figure with its validity interval (SCD Type 2)."""
    return timeline.where(~col("value").eqNullSafe(col("previous"))).select(
        *FIGURE_KEY,
        row_number().over(_fetch_time_window()).alias("version_no"),
        "value",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(_fetch_time_window()).alias("valid_to"),
    )
