"""Stock returns and risk relative to the market. All windows operate on one row per trading day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_samp,
    date_sub,
    exp,
    explode,
    lag,
    lit,
    log1p,
    row_number,
    sequence,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    var_samp,
    when,
)

from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.newest import get_max_row_per_key
from issuerbook.plans.companies.listings import listing_master
from issuerbook.plans.market.splits import has_valid_close, split_adjusted_prices
from issuerbook.plans.research.fundamentals import earnings_surprise
from issuerbook.plans.table import table

# A report's baseline is the last close in the preceding BASE_DAYS calendar days; the event window is the next FOLLOW_UP_DAYS closes.
BASE_DAYS = 7
FOLLOW_UP_DAYS = 20
# Below this return variance, the market is considered flat and beta is null.
_MIN_VARIANCE = 1e-12
_MARKET_DAY_KEY = ["market", "trade_date"]


@table(split_adjusted_prices, listing_master)
def company_returns(prices: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute each close's sequence number, return since the previous close (regardless of gaps) and drawdown.

    `weight` is the market capitalization at the previous close, or null if the share count is unknown.
    """
    company_window = Window.partitionBy("company_key").orderBy("trade_date")
    close = col("close_price")
    previous_close = lag(close).over(company_window)
    return (
        prices.where(has_valid_close())
        .join(listing.select("company_key", "market", "shares"), "company_key")
        .select(
            "company_key",
            *_MARKET_DAY_KEY,
            close,
            row_number().over(company_window).alias("close_no"),
            (close / previous_close - 1).alias("daily_return"),
            when(col("shares") > 0, previous_close * col("shares")).alias("weight"),
            (1 - close / F.max(close).over(company_window)).alias("drawdown"),
        )
    )


@table(company_returns)
def market_returns(returns: DataFrame) -> DataFrame:
    """Compute each market's daily value-weighted return (0 if there are no weights) and its log index."""
    weighted_mean = try_divide(
        F.sum(col("weight") * col("daily_return")), F.sum("weight")
    )
    daily_returns = returns.groupBy(_MARKET_DAY_KEY).agg(
        coalesce(weighted_mean, lit(0.0)).alias("market_return")
    )
    cumulative_window = Window.partitionBy("market").orderBy("trade_date")
    return daily_returns.withColumn(
        "log_index", F.sum(log1p("market_return")).over(cumulative_window)
    )


@table(company_returns, market_returns)
def market_risk(returns: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each company's return count, daily volatility, beta and maximum drawdown."""
    stock_return = col("daily_return")
    market_return = col("market_return")
    market_variance = var_samp(when(stock_return.isNotNull(), market_return))
    return (
        skew_safe_join(returns, markets, _MARKET_DAY_KEY)
        .groupBy("company_key", "market")
        .agg(
            F.count(stock_return).alias("days"),
            stddev_samp(stock_return).alias("volatility"),
            when(
                market_variance >= _MIN_VARIANCE,
                covar_samp(stock_return, market_return) / market_variance,
            ).alias("beta"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


@table(earnings_surprise, company_returns, market_returns)
def earnings_reaction(
    surprises: DataFrame, returns: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute mean absolute and market-relative price growth n closes after a report, by item, period and outcome.

    Reports without a baseline close are excluded. Reports with the same company, date, item, period and outcome
    are pre-aggregated into a count before the join to prices.
    """
    group_key = ["item", "period", "outcome"]
    actual = col("actual")
    forecast = col("forecast")
    outcome = (
        when(actual > forecast, "beat").when(actual < forecast, "miss").otherwise("met")
    )
    report_key = ["company_key", "reported_on", *group_key]
    reports = (
        surprises.withColumns(
            {"outcome": outcome, "reported_on": to_date("reported_at")}
        )
        .groupBy(report_key)
        .count()
    )

    closes = skew_safe_join(returns, markets, _MARKET_DAY_KEY).select(
        "company_key",
        "trade_date",
        "close_no",
        struct("close_price", "log_index").alias("level"),
    )
    lookback_dates = sequence(
        date_sub("reported_on", BASE_DAYS), date_sub("reported_on", 1)
    )
    prior_closes = reports.withColumn("trade_date", explode(lookback_dates)).join(
        closes, ["company_key", "trade_date"]
    )
    baselines = (
        get_max_row_per_key(prior_closes, report_key, ["trade_date"])
        .withColumnRenamed("level", "base")
        .drop("trade_date")
    )
    event_days = baselines.withColumn(
        "day_no", explode(sequence(lit(1), lit(FOLLOW_UP_DAYS)))
    )
    event_closes = event_days.withColumn(
        "close_no", col("close_no") + col("day_no")
    ).join(closes, ["company_key", "close_no"])

    growth = col("level.close_price") / col("base.close_price")
    count = col("count")
    relative_growth = growth / exp(col("level.log_index") - col("base.log_index"))
    return event_closes.groupBy(*group_key, "day_no").agg(
        F.sum(count).alias("events"),
        (F.sum(count * growth) / F.sum(count)).alias("mean_growth"),
        (F.sum(count * relative_growth) / F.sum(count)).alias("mean_relative_growth"),
    )
