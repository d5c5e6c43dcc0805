"""The portal's investment themes and industries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from issuerbook.functions.numbers import number
from issuerbook.operators.concat import concat_in_order
from issuerbook.operators.newest import PROVENANCE_COLUMNS, get_latest_records
from issuerbook.plans.companies.listings import (
    IDENTITY_COLUMNS,
    join_company_key,
    listing_master,
    with_correction,
)
from issuerbook.plans.table import company_table, history, table
from issuerbook.sources.landing import CODE_LISTS, FACT_CELLS, GROUP_MEMBERS
from issuerbook.sources.layout import UNPARTITIONED
from issuerbook.vocabulary import OTHER_INDUSTRY


@company_table(GROUP_MEMBERS, listing_master, CODE_LISTS, layout=UNPARTITIONED)
def theme_members(
    members: DataFrame, listing: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return the theme memberships of listed companies, including duplicates, with manual corrections applied."""
    # Join the corrections to the listing first, so the memberships need only one join.
    companies = with_correction(listing, code_lists, "fix_theme")
    themes = join_company_key(
        members.where(col("kind") == "theme"),
        companies,
        "name",
        "correction",
        unmerged=True,
    )
    theme = coalesce("correction", "group_name").alias("theme")
    return themes.select(
        "row_id",
        *IDENTITY_COLUMNS,
        theme,
        col("group_note").alias("theme_note"),
        "note"
    )


@company_table(theme_members)
def themes_per_company(members: DataFrame) -> DataFrame:
    """Concatenate each company's themes in crawl order."""
    concatenated = concat_in_order(
        members.where(col("theme").isNotNull()), IDENTITY_COLUMNS, "theme", "row_id"
    )
    return concatenated.withColumnsRenamed(
        {"joined": "themes", "row_count": "theme_count"}
    )


@company_table(GROUP_MEMBERS, listing_master)
def industry_members(members: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the distinct industry memberships of listed companies, each with its first row ID in the crawl."""
    memberships = (
        members.where((col("kind") == "industry") & col("group_name").isNotNull())
        .groupBy("code", col("group_name").alias("portal_industry"))
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return join_company_key(memberships, listing, "name").select(
        "company_key", "portal_industry", "code", "name", "first_row_id"
    )


@company_table(industry_members)
def main_industries(members: DataFrame) -> DataFrame:
    """Return each company's first industry in crawl order."""
    return members.groupBy("code").agg(
        min_by("portal_industry", "first_row_id").alias("portal_industry")
    )


@table(FACT_CELLS)
def delivered_industry_ratios(cells: DataFrame) -> DataFrame:
    """Parse the industry price-earnings ratio reported with each company, or null if it is missing."""
    ratio_cells = cells.where(col("feed") == "industry_per")
    return ratio_cells.select(
        "code", number("value_text").alias("industry_per"), *PROVENANCE_COLUMNS
    )


@history(delivered_industry_ratios)
def industry_ratio_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per company, even if null, because a market ratio from an older fetch is stale."""
    return get_latest_records(readings, ["code"])


@table(industry_members, industry_ratio_readings, key="portal_industry")
def industry_per(members: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each industry's price-earnings ratio, taken from its first member."""
    first_members = (
        members.where(col("portal_industry") != OTHER_INDUSTRY)
        .groupBy("portal_industry")
        .agg(min_by("code", "first_row_id").alias("code"))
    )
    return first_members.join(readings, "code", "left").select(
        "portal_industry", "code", "industry_per"
    )
