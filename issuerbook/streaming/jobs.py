"""Streaming entry points. Each job processes all new files in the landing zone and returns its table.

If `every` is set to a trigger interval, such as "5 minutes", the job keeps running and polls for new files instead.
"""

from pyspark.sql import DataFrame, SparkSession

from issuerbook.jobs.run import Run
from issuerbook.operators.newest import POSITION_COLUMNS
from issuerbook.plans.market import downloads
from issuerbook.plans.table import History
from issuerbook.streaming import tables
from issuerbook.streaming.merge import start_merge_stream
from issuerbook.workspace import tidy


@tidy
def stream_page_profiles(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Upsert each company's latest profile from landed pages."""
    profiles = _stream_history(
        Run(spark, landing, warehouse), tables.latest_page_profiles, every
    )
    return profiles.select("code", *profiles.drop("code").columns)


@tidy
def stream_statement_upsert(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Upsert statement figures for all stock codes from landed cells, keeping the most recently fetched values."""
    return _stream_history(
        Run(spark, landing, warehouse), tables.statement_figures, every
    ).drop(*POSITION_COLUMNS)


@tidy
def stream_valuation_files(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Merge new valuation downloads into the history table and return daily valuations for all stock codes."""
    return downloads.daily_valuations(
        _stream_history(
            Run(spark, landing, warehouse), downloads.valuation_history, every
        )
    )


@tidy
def stream_latest_prices(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Upsert each stock's latest closing price from landed price runs."""
    return _stream_history(Run(spark, landing, warehouse), tables.latest_prices, every)


@tidy
def stream_feed_quality(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Track each feed's daily volume and ratio of valid cells to detect broken sources."""
    return _stream_history(Run(spark, landing, warehouse), tables.feed_quality, every)


def _stream_history(run: Run, history: History, every: str | None) -> DataFrame:
    start_merge_stream(run, history, every).awaitTermination()
    return run.read(history)
