"""Jobs that merge ingested financial data into history tables and publish the downstream tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from issuerbook.jobs.run import Run
from issuerbook.jobs.upkeep import start_run_with_listing
from issuerbook.operators.newest import POSITION_COLUMNS
from issuerbook.plans.companies import groups, listings
from issuerbook.plans.financials import (
    combined,
    earnings,
    highlights,
    indicators,
    monthly,
    products,
    ratios,
    statements,
)
from issuerbook.workspace import tidy


@tidy
def statements_update(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge valid statement cells into the statement history and drop companies that are no longer tracked."""
    return (
        start_run_with_listing(spark, landing, warehouse)
        .publish(statements.statement_history)
        .drop(*POSITION_COLUMNS)
    )


@tidy
def statements_wide(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Pivot the statement history to one row of headline accounts per company, accounting basis, period and date."""
    return Run(spark, landing, warehouse).derive(statements.statements_wide)


@tidy
def earnings_series(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge earnings summaries into their unscaled history and republish the series of actuals and forecasts."""
    run = Run(spark, landing, warehouse)
    run.publish(earnings.earnings_history)
    return run.publish(earnings.earnings_series)


@tidy
def main_statement(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish each company's main accounting basis, which other jobs use to select one of the two bases."""
    return Run(spark, landing, warehouse).publish(earnings.main_statement).drop("code")


@tidy
def earnings_latest(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish one row per company with its latest, previous and forecast annual and quarterly earnings."""
    return Run(spark, landing, warehouse).publish(earnings.earnings_latest)


@tidy
def ratios_update(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge valid ratio cells, with cleaned item names, into the raw ratio history."""
    return (
        Run(spark, landing, warehouse)
        .publish(ratios.ratio_history)
        .drop(*POSITION_COLUMNS)
    )


@tidy
def ratio_series(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish the ratios as a wide series on the main basis, shifting prior-year items to the date they cover."""
    return Run(spark, landing, warehouse).publish(ratios.ratio_series)


@tidy
def ratio_latest(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish one row per company with the ratios for its latest quarters and years."""
    return Run(spark, landing, warehouse).publish(ratios.ratio_latest)


@tidy
def invest_series(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge investment indicators into their history and republish the series on the main basis."""
    run = Run(spark, landing, warehouse)
    run.publish(ratios.invest_history)
    return run.publish(ratios.invest_series)


@tidy
def financial_highlights(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge highlights into their raw history and republish the long and wide tables on the main basis."""
    run = Run(spark, landing, warehouse)
    run.publish(highlights.highlight_history)
    run.publish(highlights.highlights_long)
    return run.publish(highlights.financial_highlights)


@tidy
def cost_ratios(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge cost ratios for both accounting bases into their history and republish those on the main basis."""
    run = Run(spark, landing, warehouse)
    run.publish(highlights.cost_history)
    return run.publish(highlights.cost_ratios)


@tidy
def sales_mix(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge incoming sales grids, keeping each company's latest share of sales per product."""
    shares_df = start_run_with_listing(spark, landing, warehouse).publish(
        products.sales_mix
    )
    return shares_df.select(
        "company_key", "product", "code", "name", "share", "as_of_text"
    )


@tidy
def market_share(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge incoming market shares, keeping the latest record per company and product."""
    shares_df = start_run_with_listing(spark, landing, warehouse).publish(
        products.market_share
    )
    return shares_df.select(
        "company_key", "product", "code", "name", "share", "fetched_at"
    )


@tidy
def export_domestic_mix(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    keep_equal_values: bool = False
) -> DataFrame:
    """Merge export grids for both accounting bases into their history and republish the shares on the main basis."""
    run = Run(spark, landing, warehouse)
    run.merge(
        products.export_history,
        run.derive(products.export_cells, keep_equal_values=keep_equal_values),
    )
    return run.publish(products.export_domestic_mix)


@tidy
def indicator_tables_update(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge indicator grids into their history and republish it pivoted to one column per indicator."""
    run = Run(spark, landing, warehouse)
    run.publish(indicators.indicator_history)
    return run.publish(indicators.indicator_tables)


@tidy
def indicator_snapshots(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Write the five-year and summary snapshots for the batch's dates, overwriting existing ones for those dates."""
    run = Run(spark, landing, warehouse)
    snapshots_df = run.store(
        indicators.indicator_snapshots,
        run.derive(indicators.indicator_snapshots),
        cleared=(),
    )
    run.publish(indicators.newest_snapshot_values)
    return snapshots_df.drop("page_id")


@tidy
def indicator_series(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish the indicator series, excluding partial-year values labelled as annual."""
    return (
        Run(spark, landing, warehouse).publish(indicators.indicator_series).drop("code")
    )


@tidy
def trimmed_means(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Compute trimmed means of each company's indicators over the full history and the latest ten periods."""
    return Run(spark, landing, warehouse).derive(indicators.trimmed_means)


@tidy
def long_term_indicators(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish one row per company from all five-year snapshots, long-term means and the latest indicators."""
    return Run(spark, landing, warehouse).publish(indicators.long_term_indicators)


@tidy
def roe_decomposition(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    averaged: bool = False
) -> DataFrame:
    """Return each company's current return on equity and its three factors, derived from all summary snapshots."""
    table = (
        indicators.mean_roe_decomposition if averaged else indicators.roe_decomposition
    )
    return Run(spark, landing, warehouse).derive(table)


@tidy
def combined_numbers(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Republish the screening table, which joins company details with the latest metrics from all providers."""
    run = Run(spark, landing, warehouse)
    if not run.is_stored(combined.combined_numbers):
        run.stage(listings.listing_master)
        run.together(
            *(partial(run.stage, table) for table in combined.combined_numbers.inputs)
        )
    return run.publish(combined.combined_numbers)


@tidy
def screening_history(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain point-in-time screening metrics for each month end, so historical screens avoid look-ahead bias.

    Each batch recomputes the companies it has cells for and updates those whose industry ratio it changes.
    A late-arriving batch corrects its own month and later months. The table is partitioned by month.
    """
    run = Run(spark, landing, warehouse)

    def ingest_reference_tables() -> None:
        run.take_in(listings.listing_master)
        run.together(
            *(
                partial(run.take_in, table)
                for table in (listings.filing_companies, groups.industry_members)
            )
        )

    histories = (
        monthly.monthly_cells,
        monthly.monthly_industry_readings,
        monthly.fetch_months,
    )
    run.together(
        ingest_reference_tables,
        *(partial(run.take_in, history) for history in histories)
    )
    run.publish_together(monthly.screening_states, monthly.monthly_industry_per)
    return run.publish(monthly.screening_history).drop("portal_industry")
