"""Incremental refresh of wide tables with data-driven schemas.

Each series has a stored long-format fact table that is pivoted into wide tables. All are updated per company, so a
changed value rewrites only one bucket. A table is fully rewritten only when a column is added or removed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, when

from issuerbook.jobs.merge import Update
from issuerbook.jobs.run import Run
from issuerbook.operators import directory
from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.financials import dynamic
from issuerbook.plans.table import Table

_ITEM_POSITIONS_TABLE = "item_places"


def assign_item_positions(
    run: Run, series_list: Sequence[dynamic.WideSeries]
) -> DataFrame:
    """Publish each series' facts and add their items, plus those in `item_sightings`, to the stored column mapping.

    Facts can contain items that never appeared in the raw cells, such as items parsed from pages.
    """
    fact_dfs = run.publish_together(*(series.shown_facts for series in series_list))

    def get_requested_columns(series: dynamic.WideSeries, rows: DataFrame) -> DataFrame:
        item_dfs = [rows.select("item", lit(None).cast("bigint").alias("first_row_id"))]
        if run.is_stored(dynamic.item_sightings):
            item_dfs.append(
                run.read(dynamic.item_sightings).where(col("feed") == series.name)
            )
        return series.wishes(
            union_by_name(item_dfs)
            .groupBy("item")
            .agg(F.min("first_row_id").alias("order"))
        )

    mapping_version = run.warehouse.version(_ITEM_POSITIONS_TABLE)
    places = (
        run.warehouse.read(_ITEM_POSITIONS_TABLE)
        if mapping_version
        else run.spark.read.schema(directory.COLUMN_MAPPING_SCHEMA).parquet().limit(0)
    )
    requested_columns_df = union_by_name(
        map(get_requested_columns, series_list, fact_dfs)
    )
    return keep(
        run,
        _ITEM_POSITIONS_TABLE,
        directory.extend_column_mapping(
            places,
            requested_columns_df,
            dynamic.ITEMS_PER_TABLE,
            dynamic.RESERVED_NAMES,
        ),
    )


def publish_series(
    run: Run, series: dynamic.WideSeries, places: DataFrame
) -> list[DataFrame]:
    """Refresh a series' wide tables from its stored facts and return them in order."""
    return _publish_wide_tables(
        run,
        series.shown_facts,
        places.where(col("feed") == series.name),
        series.first_table,
    )


def publish_latest(run: Run, places: DataFrame) -> list[DataFrame]:
    """Refresh the wide tables of latest values and return them in order."""
    run.publish(dynamic.facts_of_wide_latest)
    return _publish_wide_tables(
        run,
        dynamic.facts_of_wide_latest,
        dynamic.latest_column_mapping(places),
        dynamic.LATEST_TABLE,
    )


def update_wide_tables(run: Run) -> None:
    """Refresh the stored wide tables whose source data has changed."""

    def is_stale(fact_table: Table, first_table_name: str) -> bool:
        return run.is_outdated(fact_table) or run.is_outdated(
            dynamic.wide_table(first_table_name, fact_table, {})
        )

    stale_series = [
        series
        for series in dynamic.SERIES
        if is_stale(series.shown_facts, series.first_table)
    ]
    if stale_series:
        places = assign_item_positions(run, stale_series)
        run.together(
            *(partial(publish_series, run, series, places) for series in stale_series)
        )
    if is_stale(dynamic.facts_of_wide_latest, dynamic.LATEST_TABLE):
        publish_latest(run, run.warehouse.read(_ITEM_POSITIONS_TABLE))


def keep(run: Run, name: str, rows: DataFrame) -> DataFrame:
    """Write `rows` to the table `name`, skipping the write if the data is unchanged."""
    return run.update(Table(name, lambda: rows, ()), Update(rows))


def _publish_wide_tables(
    run: Run, fact_table: Table, places: DataFrame, first_table_name: str
) -> list[DataFrame]:
    """Pivot stored facts into wide tables, fetching the column mapping to the driver one table at a time.

    The first table is written last, so it is only up to date once all the others are.
    """
    populated_items_df = (
        run.read(fact_table).select("item", lit(True).alias("is_filled")).distinct()
    )
    column_spec = when(col("is_filled"), struct("position", "item", "column_name"))
    table_columns_df = (
        places.join(populated_items_df, "item", "left")
        .groupBy("table_name")
        .agg(sort_array(collect_list(column_spec)))
    )
    if not places.where(col("table_name") != first_table_name).isEmpty():
        fact_table = dynamic.partition_by_wide_table(fact_table, places)
        run.publish(fact_table)

    first_table_columns, overflow_dfs = {}, {}
    for name, column_specs in table_columns_df.toLocalIterator():
        item_to_column = {spec.item: spec.column_name for spec in column_specs}
        if name == first_table_name:
            first_table_columns = item_to_column
        else:
            overflow_dfs[len(name), name] = run.publish(
                dynamic.wide_table(name, fact_table, item_to_column)
            )
    return [
        run.publish(
            dynamic.wide_table(first_table_name, fact_table, first_table_columns)
        ),
        *map(overflow_dfs.get, sorted(overflow_dfs)),
    ]
