"""Daily OHLCV bars from overlapping download runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.newest import get_max_row_per_key
from issuerbook.plans.companies.listings import (
    join_company_key,
    listing_master,
    tracked_companies,
)
from issuerbook.plans.table import Snapshots, history, table
from issuerbook.sources.landing import PRICE_RUNS
from issuerbook.sources.layout import BY_TRADE_MONTH, partitioned_by

OHLCV_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")


@Snapshots.declaring(PRICE_RUNS, listing_master, layout=partitioned_by("run_name"))
def price_snapshots(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Snapshot each run's deduplicated bars for listed companies, partitioned by run name."""
    listed_bars = join_company_key(runs.distinct(), listing, "name", unmerged=True)
    return listed_bars.select(
        "code",
        "fetched_at",
        "trade_date",
        "run_name",
        "company_key",
        "name",
        *OHLCV_COLUMNS
    )


@table(price_snapshots, tracked_companies)
def tracked_snapshots(snapshots: DataFrame, tracked: DataFrame) -> DataFrame:
    """Filter all snapshots to currently tracked companies. Overlapping runs are not deduplicated."""
    return skew_safe_join(snapshots, tracked, ["code"], "left_semi")


@history(PRICE_RUNS, layout=BY_TRADE_MONTH)
def daily_prices(runs: DataFrame) -> DataFrame:
    """Keep the most recently fetched bar for each code and day, since later runs contain price adjustments."""
    return get_max_row_per_key(runs, ["code", "trade_date"], ["fetched_at"])


@table(daily_prices, tracked_companies)
def price_history(prices: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the daily bars of tracked companies."""
    return join_company_key(prices, tracked).select(
        "company_key", "trade_date", "code", *OHLCV_COLUMNS, "run_name", "fetched_at"
    )
