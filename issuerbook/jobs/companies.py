"""Jobs that maintain the company master data."""

from pyspark.sql import DataFrame, SparkSession

from issuerbook.jobs.run import Run
from issuerbook.jobs.upkeep import (
    BULLET_TABLES,
    MASTER_TABLES,
    carry_through,
    start_run_with_listing,
    take_in_master_data,
)
from issuerbook.operators.newest import POSITION_COLUMNS
from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.companies import groups, listings, master, texts
from issuerbook.workspace import tidy


@tidy
def listing_master(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the listing master from the exchange and filing lists. All other jobs use it to look up company keys."""
    return (
        Run(spark, landing, warehouse)
        .publish(listings.listing_master)
        .drop("filing_row_id")
    )


@tidy
def filing_companies(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table of listed corporations from the filing agency's successful responses."""
    return Run(spark, landing, warehouse).publish(listings.filing_companies)


@tidy
def sector_listing(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the data vendor's sector and product table for listed common shares."""
    return Run(spark, landing, warehouse).publish(listings.sector_listing)


@tidy
def theme_members(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the mapping of listed companies to investment themes, applying manual overrides."""
    return Run(spark, landing, warehouse).publish(groups.theme_members)


@tidy
def themes_per_company(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild each company's concatenated theme list for the company master."""
    return Run(spark, landing, warehouse).publish(groups.themes_per_company)


@tidy
def industry_members(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the mapping of listed companies to the portal's industries."""
    return Run(spark, landing, warehouse).publish(groups.industry_members)


@tidy
def industry_per(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge incoming ratio observations and rebuild each industry's price-earnings ratio."""
    run = Run(spark, landing, warehouse)
    run.publish(groups.industry_ratio_readings)
    return run.publish(groups.industry_per)


@tidy
def company_explanations(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert incoming explanations, keeping the latest record per listed company."""
    return (
        start_run_with_listing(spark, landing, warehouse)
        .publish(texts.company_explanations)
        .drop("code", *POSITION_COLUMNS)
    )


@tidy
def company_profiles(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert incoming business summaries and sectors, keeping the latest record per listed company."""
    return (
        start_run_with_listing(spark, landing, warehouse)
        .publish(texts.company_profiles)
        .drop(*POSITION_COLUMNS)
    )


@tidy
def company_descriptions(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert incoming descriptions, keeping the latest record per listed company and topic."""
    return (
        start_run_with_listing(spark, landing, warehouse)
        .publish(texts.company_descriptions)
        .drop(*POSITION_COLUMNS)
    )


@tidy
def description_pieces(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `product_pieces` and `raw_material_pieces` (one row per bullet) and return their union."""
    return union_by_name(
        Run(spark, landing, warehouse).publish_together(*texts.PIECE_TABLES)
    )


@tidy
def description_details(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `product_details` and `raw_material_details` (name and detail per bullet) and return their union."""
    return union_by_name(
        Run(spark, landing, warehouse).publish_together(*texts.DETAIL_TABLES)
    )


@tidy
def company_master(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the company master from listing, group, text and filing data, with one corrected row per company."""
    return Run(spark, landing, warehouse).publish(master.company_master)


@tidy
def companies_per_industry(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the concatenated list of member companies for each exchange industry."""
    return Run(spark, landing, warehouse).publish(master.companies_per_industry)


@tidy
def standard_classification(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the mapping of companies to the five-level standard industry classification."""
    return Run(spark, landing, warehouse).publish(master.standard_classification)


@tidy
def company_overview(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the master, industry member lists and classification from the same inputs, then derive the overview."""
    run = Run(spark, landing, warehouse)
    run.stage(listings.listing_master)
    run.publish_together(*MASTER_TABLES)
    return run.publish(master.company_overview)


@tidy
def master_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest any landed lists and texts, rebuild the overview and its upstream tables, and return the overview."""
    run = Run(spark, landing, warehouse)
    run.take_in(listings.listing_master, listings.sector_listing)
    take_in_master_data(run)
    carry_through(run, *BULLET_TABLES, *MASTER_TABLES, master.company_overview)
    return run.read(master.company_overview)
