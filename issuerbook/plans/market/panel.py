"""Daily and monthly panels that combine all market data for each company."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    max_by,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)

from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.companies.listings import (
    join_company_key,
    listing_master,
    tracked_companies,
)
from issuerbook.plans.market.downloads import (
    daily_valuations,
    high_history,
    investor_volume,
)
from issuerbook.plans.market.prices import daily_prices
from issuerbook.plans.table import monthly_table
from issuerbook.sources.layout import BY_COMPANY_AND_TRADE_MONTH, BY_TRADE_MONTH

_DAILY_KEY = ("code", "trade_date")
_RATIO_COLUMNS = ("per", "pbr", "dividend_yield")


@monthly_table(daily_valuations, layout=BY_TRADE_MONTH)
def month_end_valuations(valuations: DataFrame) -> DataFrame:
    """Return the last valuation per code and month, breaking ties by the name that sorts first.

    These are the only rows needed to forward-fill valuations into later months.
    """
    latest_first = struct(
        (-unix_date("trade_date")).alias("age"), "trade_date", "name", *_RATIO_COLUMNS
    )
    month_ends = valuations.groupBy("code", trunc("trade_date", "month")).agg(
        F.min(latest_first).alias("last")
    )
    return month_ends.select("code", "last.*").drop("age")


@monthly_table(
    daily_prices,
    daily_valuations,
    month_end_valuations,
    investor_volume,
    high_history,
    tracked_companies,
    listing_master,
    layout=BY_COMPANY_AND_TRADE_MONTH,
    carried=month_end_valuations,
)
def market_daily_panel(
    prices: DataFrame,
    valuations: DataFrame,
    month_ends: DataFrame,
    volumes: DataFrame,
    highs: DataFrame,
    tracked: DataFrame,
    listing: DataFrame,
) -> DataFrame:
    """Build one row per tracked company and day present in any source. Values are not coalesced across sources.

    Only valuations are forward-filled, from `valuation_date`, with ties broken by the name that sorts first. The
    four sources are unioned and aggregated once instead of joined. `month_ends` is a subset of the valuations
    that seeds the forward fill from earlier months during incremental runs.
    """
    unioned = union_by_name(
        [
            prices.select(*_DAILY_KEY, "close_price", "volume"),
            volumes.select(*_DAILY_KEY, "inst_net", "foreign_net"),
            highs.select(*_DAILY_KEY, col("high_price").alias("new_high")),
            union_by_name([valuations, month_ends]).select(
                *_DAILY_KEY,
                struct("name", "trade_date", *_RATIO_COLUMNS).alias("valuation"),
            ),
        ]
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in unioned.drop(*_DAILY_KEY, "valuation").columns
    )
    daily_rows = unioned.groupBy(*_DAILY_KEY).agg(
        *agg_exprs, F.min("valuation").alias("valuation")
    )
    filled_valuation = last("valuation", ignorenulls=True).over(
        Window.partitionBy("code").orderBy("trade_date")
    )
    companies = listing.join(tracked, "code", "left_semi")
    return join_company_key(
        daily_rows.withColumn("valuation", filled_valuation),
        companies,
        "name",
        "shares",
    ).select(
        "company_key",
        "trade_date",
        "name",
        "close_price",
        "volume",
        (col("close_price") * col("shares")).alias("market_cap"),
        "inst_net",
        "foreign_net",
        "new_high",
        col("valuation.trade_date").alias("valuation_date"),
        *(f"valuation.{name}" for name in _RATIO_COLUMNS),
    )


@monthly_table(market_daily_panel, layout=BY_TRADE_MONTH)
def market_monthly_panel(days: DataFrame) -> DataFrame:
    """Aggregate the daily panel by company and month, dating each row by the company's last trade date that month.

    Price statistics use only days with a positive close, since halted days report 0. Prices are not
    split-adjusted. Volume and net buying are summed, and the valuation is as of the last trade date.
    """
    valid_close_date, valid_close = (
        when(col("close_price") > 0, col(name))
        for name in ("trade_date", "close_price")
    )
    return days.groupBy("company_key", trunc("trade_date", "month").alias("month")).agg(
        F.max("trade_date").alias("trade_date"),
        count(valid_close).alias("priced_days"),
        min_by("close_price", valid_close_date).alias("first_close"),
        F.max(valid_close).alias("highest_close"),
        F.min(valid_close).alias("lowest_close"),
        max_by("close_price", valid_close_date).alias("last_close"),
        max_by("market_cap", valid_close_date).alias("market_cap"),
        *(F.sum(name).alias(name) for name in ("volume", "inst_net", "foreign_net")),
        count("new_high").alias("new_high_days"),
        *(
            max_by(name, "trade_date").alias(name)
            for name in ("valuation_date", *_RATIO_COLUMNS)
        ),
    )
