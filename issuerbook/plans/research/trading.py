"""Analyses of daily market data. All windows operate on one row per day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lag,
    lead,
    lit,
    percentile_approx,
    product,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from issuerbook.operators.asof import asof_join
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.newest import recency_order
from issuerbook.operators.ranking import with_smaller_count
from issuerbook.operators.reshape import melt
from issuerbook.plans.companies.groups import industry_members, theme_members
from issuerbook.plans.companies.listings import join_company_key, tracked_companies
from issuerbook.plans.financials.cells import usable_cells
from issuerbook.plans.market.downloads import (
    company_valuations,
    daily_valuations,
    investor_volume,
)
from issuerbook.plans.market.prices import price_history
from issuerbook.plans.market.splits import has_valid_close, split_adjusted_prices
from issuerbook.plans.table import table
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.vocabulary import TRAILING, UNDATED
from issuerbook.workspace import staged

_SEPARATE_EPS = "주당순이익(EPS,개별)"
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_HOLDING_DAYS = 20
_QUINTILES = 5


@table(investor_volume, industry_members)
def investor_flows_by_industry(volumes: DataFrame, members: DataFrame) -> DataFrame:
    """Sum the value of institutional and foreign net buying per industry and day, with running totals."""
    investor_types = ("inst", "foreign")
    daily_flows = (
        volumes.where(col("close_price").isNotNull())
        .join(members.select("code", "portal_industry"), "code")
        .groupBy("portal_industry", "trade_date")
        .agg(
            count("*").alias("companies"),
            *(
                F.sum(zeroifnull(f"{investor}_net") * col("close_price")).alias(
                    f"{investor}_value"
                )
                for investor in investor_types
            ),
        )
    )
    cumulative_window = Window.partitionBy("portal_industry").orderBy("trade_date")
    return daily_flows.withColumns(
        {
            f"{investor}_running": F.sum(f"{investor}_value").over(cumulative_window)
            for investor in investor_types
        }
    )


@table(price_history, FACT_CELLS)
def point_in_time_per(prices: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the point-in-time P/E ratio from each close and the latest trailing EPS fetched before that day."""
    is_trailing_eps = (
        (col("period") == TRAILING)
        & (col("item") == _SEPARATE_EPS)
        & (col("date_text") != UNDATED)
    )
    prices_with_eps = asof_join(
        prices.select("code", "company_key", "trade_date", "close_price"),
        usable_cells(cells, "indicator").where(is_trailing_eps),
        ["code"],
        "trade_date",
        known_from=date_add(col("fetched_at").cast("date"), 1),
        fact=struct("date_text", *recency_order(), "value"),
    )
    close = col("close_price")
    eps = col("known.value")
    return prices_with_eps.select(
        "company_key",
        "trade_date",
        close,
        eps.alias("eps"),
        col("known.date_text").alias("eps_date_text"),
        when((close > 0) & (eps > 0), close / eps).alias("per"),
    )


@table(price_history, theme_members)
def theme_daily_returns(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each theme's equal-weighted daily gross return and its index level (base 100)."""
    close = col("close_price")
    gross_return = close / lag(close).over(
        Window.partitionBy("code").orderBy("trade_date")
    )
    stock_returns = (
        prices.where(close > 0)
        .select("code", "trade_date", gross_return.alias("factor"))
        .dropna()
    )
    theme_returns = (
        skew_safe_join(
            members.select("code", "theme").dropna().distinct(), stock_returns, ["code"]
        )
        .groupBy("theme", "trade_date")
        .agg(
            count("*").alias("members"),
            count_if(col("factor") > 1).alias("advancers"),
            avg("factor").alias("mean_factor"),
        )
    )
    cumulative_window = Window.partitionBy("theme").orderBy("trade_date")
    return theme_returns.withColumn(
        "index_level", 100 * product("mean_factor").over(cumulative_window)
    )


@table(daily_valuations, tracked_companies)
def approx_valuation_quantiles(valuations: DataFrame, tracked: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of positive P/E and P/B ratios per market and day. A ratio of 0 means missing."""
    ratios = melt(
        join_company_key(valuations, tracked, "market"),
        ["market", "trade_date"],
        ["per", "pbr"],
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        ratios.where(col("value") > 0)
        .groupBy("market", "trade_date", "measure")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


@table(company_valuations, split_adjusted_prices)
def value_backtest(valuations: DataFrame, prices: DataFrame) -> DataFrame:
    """Backtest daily P/E and P/B quintiles, where quintile 1 is the cheapest.

    Each stock is bought at its first close after the valuation date and held for 20 more closes. Tied ratios share
    a quintile. A company with too few subsequent closes still counts in its quintile, but its growth is null.
    """
    company_window = Window.partitionBy("company_key").orderBy("trade_date")
    close = col("close_price")
    # Make each close effective from the previous close's date, so the as-of join finds the next close.
    holdings = prices.where(has_valid_close()).select(
        "company_key",
        coalesce(
            lag("trade_date").over(company_window),
            lit(date.min.isoformat()).cast("date"),
        ).alias("next_from"),
        struct(
            "trade_date",
            (lead(close, _HOLDING_DAYS).over(company_window) / close).alias("growth"),
        ).alias("holding"),
    )
    daily_ratios = valuations.select(
        "company_key",
        "trade_date",
        *(F.round(name, 6).alias(name) for name in ("per", "pbr")),
    )
    with_holdings = asof_join(
        daily_ratios,
        holdings,
        ["company_key"],
        "trade_date",
        col("next_from"),
        col("holding"),
    )
    ratios = melt(
        with_holdings.withColumn("growth", col("known.growth")),
        ["trade_date", "growth"],
        ["per", "pbr"],
    )
    ranked = with_smaller_count(
        staged(ratios.where(col("value") > 0)), ["measure", "trade_date"], "value"
    )
    quintile = (
        call_function("div", _QUINTILES * col("smaller"), col("group_size")).cast("int")
        + 1
    )
    quintile_stats = ranked.groupBy(
        "measure", "trade_date", quintile.alias("quintile")
    ).agg(
        count("*").alias("companies"),
        count("growth").alias("priced"),
        avg("growth").alias("mean_growth"),
    )
    day_window = Window.partitionBy("measure", "trade_date")
    overall_growth = try_divide(
        F.sum(col("mean_growth") * col("priced")).over(day_window),
        F.sum("priced").over(day_window),
    )
    return quintile_stats.withColumn(
        "relative_growth", try_divide("mean_growth", overall_growth)
    )
