"""Streaming-only history tables. They cover all stock codes, so streams do not depend on listing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if

from issuerbook.operators.newest import get_max_row_per_key, get_latest_records
from issuerbook.plans.financials.cells import is_valid_cell, with_parsed_value
from issuerbook.plans.financials.statements import FIGURE_KEY, statement_cells
from issuerbook.plans.pages.texts import page_profiles
from issuerbook.plans.table import history, table
from issuerbook.sources.landing import FACT_CELLS, PRICE_RUNS
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR, UNPARTITIONED


@history(page_profiles)
def latest_page_profiles(profiles: DataFrame) -> DataFrame:
    """Return each stock code's profile from the latest page that contains one."""
    return get_max_row_per_key(
        profiles, ["code"], ["fetched_at", bitwise_not("page_id")]
    )


@history(statement_cells, layout=BY_COMPANY_AND_YEAR)
def statement_figures(cells: DataFrame) -> DataFrame:
    """Return the latest value of each statement figure."""
    return get_latest_records(cells, FIGURE_KEY)


@table(PRICE_RUNS)
def delivered_closes(runs: DataFrame) -> DataFrame:
    """Return the price bars with a non-null closing price."""
    closes = runs.where(col("close_price").isNotNull())
    return closes.select(
        "code", "trade_date", "close_price", "volume", "run_name", "fetched_at"
    )


@history(delivered_closes)
def latest_prices(closes: DataFrame) -> DataFrame:
    """Return the most recently fetched closing price for each stock code's latest trade date."""
    return get_max_row_per_key(closes, ["code"], ["trade_date", "fetched_at"])


@table(FACT_CELLS)
def running_feed_counts(cells: DataFrame) -> DataFrame:
    """Count total and valid cells per feed and fetch date. On a stream, this is a stateful aggregation."""
    counts = (
        with_parsed_value(cells)
        .groupBy("feed", col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            count("*").alias("cells"),
            count_if(is_valid_cell()).alias("usable_cells"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    usable_share = (col("usable_cells") / col("cells")).alias("usable_share")
    return counts.select(
        "feed", "fetch_day", "cells", "usable_cells", usable_share, "last_fetched_at"
    )


@history(running_feed_counts, key=None, layout=UNPARTITIONED)
def feed_quality(counts: DataFrame) -> DataFrame:
    """Return the highest running total per feed and day. Totals are replaced, not summed, so replays are idempotent."""
    return get_max_row_per_key(counts, ["feed", "fetch_day"], ["cells"])
