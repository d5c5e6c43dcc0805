"""Read-only jobs that parse pages in the landing zone to preview what a refresh would merge."""

from pyspark.sql import DataFrame, SparkSession

from issuerbook.jobs.run import Run
from issuerbook.plans.pages import figures, groups, products, texts


def page_statement_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the income, balance-sheet and cash-flow grids of statement pages into cells."""
    return Run(spark, landing).derive(figures.page_statement_cells)


def page_ratio_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the annual and quarterly grids of ratio pages into cells."""
    return Run(spark, landing).derive(figures.page_ratio_cells)


def page_invest_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the indicator grid of investment pages into cells."""
    return Run(spark, landing).derive(figures.page_invest_cells)


def page_highlight_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the financial-highlight grids of company pages into cells."""
    return Run(spark, landing).derive(figures.page_highlight_cells)


def page_cost_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the overhead and cost-of-sales grids of company pages into cells."""
    return Run(spark, landing).derive(figures.page_cost_cells)


def page_earnings_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the earnings grid of quote pages into annual and quarterly cells."""
    return Run(spark, landing).derive(figures.page_earnings_cells)


def page_indicator_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the grids, five-year averages and summary of indicator pages into cells."""
    return Run(spark, landing).derive(figures.page_indicator_cells)


def page_product_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the sales-mix and market-share grids of company pages into cells."""
    return Run(spark, landing).derive(products.page_product_cells)


def page_export_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the export grids of company pages into one cell per date and sales channel."""
    return Run(spark, landing).derive(products.page_export_cells)


def page_profiles(spark: SparkSession, landing: str) -> DataFrame:
    """Extract the business summary and sectors from company pages."""
    return Run(spark, landing).derive(texts.page_profiles)


def page_descriptions(spark: SparkSession, landing: str) -> DataFrame:
    """Extract topic, date and text from description pages."""
    return Run(spark, landing).derive(texts.page_descriptions)


def page_quote_texts(spark: SparkSession, landing: str) -> DataFrame:
    """Extract the explanation and the industry's price-earnings ratio from quote pages."""
    return Run(spark, landing).derive(texts.page_quote_texts)


def page_group_links(spark: SparkSession, landing: str) -> DataFrame:
    """Extract the names and URLs of themes and industries from list pages."""
    return Run(spark, landing).derive(groups.page_group_links)


def page_group_members(spark: SparkSession, landing: str) -> DataFrame:
    """Extract the group name and members from each theme and industry page."""
    return Run(spark, landing).derive(groups.page_group_members)
