"""Financial ratios and investment indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from issuerbook.functions.basis import plain_basis
from issuerbook.functions.dates import year_before
from issuerbook.functions.text import (
    NO_BREAK_SPACE,
    after_last,
    matches,
    remove_substrings,
    trim,
)
from issuerbook.operators.newest import PROVENANCE_COLUMNS, get_latest_records
from issuerbook.operators.reshape import (
    percent_to_fraction,
    spread,
    suffixed_aggregates,
    with_recency_rank,
)
from issuerbook.plans.companies.listings import active_companies
from issuerbook.plans.companies.master import standard_classification
from issuerbook.plans.financials.cells import usable_cells
from issuerbook.plans.financials.earnings import main_statement, filter_main_basis
from issuerbook.plans.table import company_table, history, table
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR
from issuerbook.vocabulary import (
    ANNUAL,
    INVEST_ITEMS,
    PRIOR_YEAR_MARK,
    QUARTER,
    RATIO_ITEMS,
)

RATIO_KEY = ("code", "basis_header", "period", "item", "date_text")
# Maps each output column suffix to its (period, recency rank). The latest annual value is year-to-date.
LATEST_RATIO_ROWS = {
    "quarter": (QUARTER, 1),
    "year_ago": (QUARTER, 5),
    "ytd": (ANNUAL, 1),
    "annual": (ANNUAL, 2),
}


def ratio_item() -> Column:
    """Strip the sub-item indentation prefix from `item`."""
    return trim(after_last(trim("item"), NO_BREAK_SPACE))


@table(FACT_CELLS)
def ratio_cells(cells: DataFrame) -> DataFrame:
    """Select the valid ratio cells from a batch."""
    return usable_cells(cells, "ratio").select(
        "code",
        col("basis").alias("basis_header"),
        "period",
        ratio_item().alias("item"),
        "date_text",
        "value",
        *PROVENANCE_COLUMNS,
    )


@history(ratio_cells, layout=BY_COMPANY_AND_YEAR)
def ratio_history(cells: DataFrame) -> DataFrame:
    """Keep the latest unscaled value of each ratio for all codes."""
    return get_latest_records(cells, RATIO_KEY)


@company_table(ratio_history)
def dated_ratios(ratios: DataFrame) -> DataFrame:
    """Select non-zero ratios and shift prior-year items back one year.

    A shifted item may have the same key as the originally reported value.
    """
    item = col("item")
    date_text = col("date_text")
    is_prior_year = item.contains(PRIOR_YEAR_MARK)
    return ratios.where(
        (col("value") != 0) & matches(date_text, "[0-9]{4}/[0-9]{2}")
    ).select(
        "code",
        "basis_header",
        "period",
        when(is_prior_year, trim(remove_substrings(item, PRIOR_YEAR_MARK)))
        .otherwise(item)
        .alias("item"),
        when(is_prior_year, year_before(date_text))
        .otherwise(date_text)
        .alias("date_text"),
        "value",
    )


@company_table(dated_ratios, main_statement)
def main_ratios(ratios: DataFrame, main: DataFrame) -> DataFrame:
    """Filter ratios to each company's main reporting basis and deduplicate them."""
    main_basis_rows = filter_main_basis(
        ratios.withColumn("basis", plain_basis("basis_header")), main
    )
    return main_basis_rows.select(
        "company_key", "period", "date_text", "basis", "item", "value"
    ).distinct()


@company_table(main_ratios)
def ratio_series(ratios: DataFrame) -> DataFrame:
    """Pivot ratios to wide format, averaging the original and prior-year comparative values where they differ."""
    pivoted = spread(
        ratios, ["company_key", "period", "date_text", "basis"], RATIO_ITEMS
    )
    return percent_to_fraction(pivoted, ["debt_ratio", "operating_margin", "roe"])


@company_table(ratio_series)
def ratio_latest(series: DataFrame) -> DataFrame:
    """Build one row per company with ratios for the latest and fifth-latest quarters, YTD and the last full year."""
    periods = series.where(col("period").isin(QUARTER, ANNUAL)).repartition(
        "company_key"
    )
    agg_exprs = [
        expr
        for suffix, (period, rank) in LATEST_RATIO_ROWS.items()
        for expr in suffixed_aggregates(
            RATIO_ITEMS.values(),
            suffix,
            (col("period") == period) & (col("age") == rank),
        )
    ]
    return (
        with_recency_rank(periods, ["company_key", "period"])
        .groupBy("company_key", "basis")
        .agg(*agg_exprs)
    )


@table(FACT_CELLS)
def invest_cells(cells: DataFrame) -> DataFrame:
    """Select the valid investment-indicator cells from a batch."""
    basis_header = col("basis").alias("basis_header")
    return usable_cells(cells, "invest").select(
        "code", basis_header, "item", "date_text", "value", *PROVENANCE_COLUMNS
    )


@history(invest_cells, layout=BY_COMPANY_AND_YEAR)
def invest_history(cells: DataFrame) -> DataFrame:
    """Keep the latest investment indicator value for each code, reporting basis, item and date."""
    return get_latest_records(cells, ["code", "basis_header", "item", "date_text"])


@company_table(invest_history, main_statement)
def main_invest_indicators(indicators: DataFrame, main: DataFrame) -> DataFrame:
    """Filter investment indicators to each company's main reporting basis."""
    main_basis_rows = filter_main_basis(
        indicators.withColumn("basis", plain_basis("basis_header")), main
    )
    return main_basis_rows.select(
        "company_key", "basis_header", "date_text", "basis", "item", "value"
    )


@company_table(main_invest_indicators, active_companies, standard_classification)
def invest_series(
    indicators: DataFrame, companies: DataFrame, classification: DataFrame
) -> DataFrame:
    """Pivot investment indicators to wide format and left-join details for companies covered by the overview."""
    pivoted = spread(
        indicators, ["company_key", "basis_header", "date_text", "basis"], INVEST_ITEMS
    )
    company_details = companies.select(
        "company_key", "name", "market", "industry"
    ).join(classification.select("company_key", "class1"), "company_key")
    return percent_to_fraction(pivoted, ["payout_ratio"]).join(
        company_details, "company_key", "left"
    )
