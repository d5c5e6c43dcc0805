"""Read-only analysis jobs. They use published tables where available and publish nothing."""

from pyspark.sql import DataFrame, SparkSession

from issuerbook.jobs.run import Run
from issuerbook.plans.companies import listings
from issuerbook.plans.research import (
    fundamentals,
    industries,
    peers,
    risk,
    supply,
    trading,
)
from issuerbook.workspace import tidy


@tidy
def value_screen(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rank companies by price-earnings ratio within their industry, and compare it with industry and historical values."""
    run = Run(spark, landing, warehouse)
    run.stage(listings.listing_master)
    return run.derive(fundamentals.value_screen)


@tidy
def earnings_surprise(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each reported figure with the last forecast collected before it appeared."""
    return Run(spark, landing, warehouse).derive(fundamentals.earnings_surprise)


@tidy
def quarterly_growth(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Compute year-on-year revenue growth and trailing four-quarter revenue on the main reporting basis."""
    return Run(spark, landing, warehouse).derive(fundamentals.quarterly_growth)


@tidy
def investor_flows_by_industry(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Sum the value of institutional and foreign net buying per industry and day."""
    return Run(spark, landing, warehouse).derive(trading.investor_flows_by_industry)


@tidy
def point_in_time_per(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Compute daily price-earnings ratios from point-in-time trailing earnings, avoiding look-ahead bias."""
    return Run(spark, landing, warehouse).derive(trading.point_in_time_per)


@tidy
def theme_daily_returns(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each theme's equal-weighted daily return and cumulative index."""
    return Run(spark, landing, warehouse).derive(trading.theme_daily_returns)


@tidy
def approx_valuation_quantiles(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Compute approximate daily quantiles of price-earnings and price-book ratios in each market."""
    return Run(spark, landing, warehouse).derive(trading.approx_valuation_quantiles)


@tidy
def value_backtest(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Assign companies to daily quintiles by price-earnings and price-book ratio, and measure their forward returns."""
    return Run(spark, landing, warehouse).derive(trading.value_backtest)


@tidy
def market_risk(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Measure each company's volatility, maximum drawdown and beta against its market's value-weighted return."""
    run = Run(spark, landing, warehouse)
    run.stage(risk.company_returns)
    return run.derive(risk.market_risk)


@tidy
def earnings_reaction(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Measure market-relative returns for twenty trading days after earnings beat, met or missed the forecast."""
    run = Run(spark, landing, warehouse)
    run.stage(risk.company_returns)
    return run.derive(risk.earnings_reaction)


@tidy
def industry_fundamentals(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate quarterly revenue, margin, growth and concentration at all five levels of the standard classification."""
    return Run(spark, landing, warehouse).derive(industries.industry_fundamentals)


@tidy
def industry_supply_links(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Infer potential supply links between industries by matching companies' raw materials to others' products."""
    return Run(spark, landing, warehouse).derive(supply.industry_supply_links)


@tidy
def theme_families(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Group themes into connected components (families) based on overlapping membership."""
    return Run(spark, landing, warehouse).derive(peers.theme_families)


@tidy
def industry_from_products(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Train a classifier on product lists to predict the portal industry of unclassified companies."""
    return Run(spark, landing, warehouse).derive(peers.industry_from_products)


@tidy
def peer_clusters(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster companies into peer groups by long-term valuation and profitability."""
    return Run(spark, landing, warehouse).derive(peers.peer_clusters)
