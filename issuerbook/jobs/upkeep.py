"""Shared pre- and post-job steps that keep a persistent warehouse consistent."""

from functools import partial

from pyspark.sql import SparkSession

from issuerbook.jobs import pivots
from issuerbook.jobs.run import Run
from issuerbook.plans.companies import groups, listings, master, texts
from issuerbook.plans.financials import (
    combined,
    earnings,
    highlights,
    indicators,
    products,
    ratios,
)
from issuerbook.plans.market import panel
from issuerbook.plans.table import Table

MASTER_TABLES = (
    master.company_master,
    master.companies_per_industry,
    master.standard_classification,
)
BULLET_TABLES = (*texts.PIECE_TABLES, *texts.DETAIL_TABLES)

# Published tables derived from other tables, in topological order (dependencies first).
_DERIVED_TABLES = (
    groups.themes_per_company,
    groups.industry_per,
    *MASTER_TABLES,
    *BULLET_TABLES,
    master.company_overview,
    earnings.earnings_series,
    earnings.main_statement,
    earnings.earnings_latest,
    ratios.ratio_series,
    ratios.ratio_latest,
    ratios.invest_series,
    highlights.highlights_long,
    highlights.financial_highlights,
    highlights.cost_ratios,
    products.export_domestic_mix,
    indicators.indicator_tables,
    indicators.indicator_series,
    indicators.newest_snapshot_values,
    indicators.long_term_indicators,
    combined.combined_numbers,
    panel.month_end_valuations,
    panel.market_daily_panel,
    panel.market_monthly_panel,
)


def start_run_with_listing(
    spark: SparkSession, landing: str, warehouse: str | None
) -> Run:
    """Create a run and ingest the company lists, if any have landed.

    Merges keep only listed companies, so a stale listing would drop the rows of newly listed ones.
    """
    run = Run(spark, landing, warehouse)
    run.take_in(listings.listing_master)
    return run


def take_in_master_data(run: Run, but: Table | None = None) -> None:
    """Ingest any landed filings, memberships and texts, excluding the table `but`. The listing must be up to date."""
    chains = [
        [listings.filing_companies],
        [groups.theme_members, groups.themes_per_company],
        [groups.industry_members],
        [texts.company_explanations],
        [texts.company_profiles],
        [texts.company_descriptions],
    ]
    run.together(
        *(partial(run.take_in, *tables) for tables in chains if but not in tables)
    )


def carry_through(run: Run, *required: Table) -> None:
    """Refresh the stored tables whose inputs have changed, and always publish the `required` tables."""

    def publish_if_needed(table: Table) -> None:
        if table in required or run.is_outdated(table):
            run.publish(table)

    run.each_when_ready(publish_if_needed, _DERIVED_TABLES)
    pivots.update_wide_tables(run)
