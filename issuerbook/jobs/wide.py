"""Jobs that pivot every ingested item into a column, at the position assigned by the stored item directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issuerbook.jobs import pivots
from issuerbook.jobs.run import Run
from issuerbook.plans.companies import listings
from issuerbook.plans.financials import (
    dynamic,
    earnings,
    highlights,
    indicators,
    ratios,
)
from issuerbook.workspace import tidy


@tidy
def item_directory(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Assign every item a stable table and column, publish the five feeds as wide tables, and return the directory.

    The incoming batch is merged into the feeds' history tables first, so the wide tables cover all batches. An item's
    position is reserved even if no tracked company has a value for it; its column appears once one does.
    """
    run = Run(spark, landing, warehouse)
    tables = (
        listings.listing_master,
        earnings.earnings_history,
        ratios.ratio_history,
        ratios.invest_history,
        highlights.highlight_history,
        indicators.indicator_history,
        dynamic.item_sightings,
    )
    run.together(*(partial(run.take_in, table) for table in tables))
    run.publish(earnings.main_statement)

    selected_series = [
        series for series in dynamic.SERIES if series is not dynamic.INDICATOR_LABELS
    ]
    positions = pivots.assign_item_positions(run, selected_series)
    selected_positions = positions.where(
        col("feed").isin([series.name for series in selected_series])
    )
    entries = selected_positions.join(
        run.read(dynamic.item_totals), ["feed", "item"], "left"
    ).select(
        "feed",
        "item",
        "position",
        "first_row_id",
        "codes",
        "last_fetched_at",
        "table_name",
        "column_name",
    )
    series_steps = (
        partial(pivots.publish_series, run, series, positions)
        for series in selected_series
    )
    return run.together(
        partial(pivots.keep, run, "item_directory", entries), *series_steps
    )[0]


@tidy
def publish_dynamic_wide_tables(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish `wide_<feed>` with one column per ingested item, and republish and return `wide_latest`.

    Items that do not fit in one table overflow into `wide_<feed>_2` and so on, with the same keys.
    Once these tables are stored, every refresh keeps them up to date.
    """
    run = Run(spark, landing, warehouse)
    run.together(
        partial(run.stage, earnings.main_statement),
        partial(run.take_in, dynamic.item_sightings),
    )
    selected_series = [
        series for series in dynamic.SERIES if series is not dynamic.INDICATOR_WORDS
    ]
    positions = pivots.assign_item_positions(run, selected_series)
    series_steps = (
        partial(pivots.publish_series, run, series, positions)
        for series in selected_series
    )
    latest_parts, *_ = run.together(
        partial(pivots.publish_latest, run, positions), *series_steps
    )
    return reduce(
        lambda left, right: left.join(right, "company_key", "full"), latest_parts
    )
