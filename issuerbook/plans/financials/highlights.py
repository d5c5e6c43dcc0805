"""Financial highlights and cost ratios from the company pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from issuerbook.functions.basis import plain_basis
from issuerbook.functions.dates import dashed, forecast_flag
from issuerbook.functions.numbers import scale_if_percent
from issuerbook.functions.text import after_last, remove_substrings
from issuerbook.operators.newest import (
    PROVENANCE_COLUMNS,
    get_latest_records,
    get_latest_fetch,
)
from issuerbook.operators.reshape import percent_to_fraction, spread, pivot_latest_fetch
from issuerbook.plans.financials.cells import usable_cells
from issuerbook.plans.financials.earnings import main_statement, filter_main_basis
from issuerbook.plans.table import cell_history, company_table, history, table
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR
from issuerbook.vocabulary import (
    COST_ITEMS,
    FORECAST_MARK,
    HIGHLIGHT_ITEMS,
    PROVISIONAL_MARK,
)

HIGHLIGHT_ROW_KEY = ("company_key", "period", "date_text", "flag")
_COST_ROW_KEY = ("code", "basis", "date_text")
# Unit suffixes in item names: KRW, multiple and percent.
UNITS = ("(원)", "(배)", "(%)")


@table(FACT_CELLS)
def highlight_cells(cells: DataFrame) -> DataFrame:
    """Select the valid highlight cells from a batch."""
    return usable_cells(cells, "highlight").drop("item_order")


@history(highlight_cells, layout=BY_COMPANY_AND_YEAR)
def highlight_history(cells: DataFrame) -> DataFrame:
    """Keep the latest value of each highlight on both reporting bases.

    Dates retain their markers, so actuals do not overwrite forecasts.
    """
    return get_latest_records(cells, ["code", "basis", "period", "item", "date_text"])


@company_table(highlight_history, main_statement)
def highlights_long(highlights: DataFrame, main: DataFrame) -> DataFrame:
    """Return one row per highlight on the main reporting basis.

    Converts percentages to fractions and strips unit suffixes from items and markers from dates.
    """
    date_text = col("date_text")
    date_without_notes = when(
        date_text.contains(PROVISIONAL_MARK), after_last(date_text, "\n")
    ).otherwise(date_text)
    return filter_main_basis(
        highlights.withColumn("basis", plain_basis("basis")), main
    ).select(
        "company_key",
        "period",
        remove_substrings(date_without_notes, FORECAST_MARK, PROVISIONAL_MARK).alias(
            "date_text"
        ),
        forecast_flag(date_text, FORECAST_MARK, PROVISIONAL_MARK).alias("flag"),
        remove_substrings("item", *UNITS).alias("item"),
        scale_if_percent(col("item").contains("%")).alias("value"),
    )


@company_table(highlights_long)
def financial_highlights(highlights: DataFrame) -> DataFrame:
    """Pivot highlights to wide format, with separate rows for forecast and provisional values."""
    return spread(highlights, HIGHLIGHT_ROW_KEY, HIGHLIGHT_ITEMS)


@table(FACT_CELLS)
def cost_cells(cells: DataFrame) -> DataFrame:
    """Select the valid cost-ratio cells from a batch and normalize their basis labels and dates."""
    ratios = usable_cells(cells, "cost").where(
        col("item").isin(*COST_ITEMS) & plain_basis("basis").isNotNull()
    )
    return ratios.select(
        "code",
        plain_basis("basis").alias("basis"),
        dashed("date_text").alias("date_text"),
        "item",
        "value",
        *PROVENANCE_COLUMNS,
    )


@cell_history(cost_cells, layout=BY_COMPANY_AND_YEAR)
def cost_history(cells: DataFrame) -> DataFrame:
    """Keep the cells from the latest fetch for each code, reporting basis and date."""
    return get_latest_fetch(cells, _COST_ROW_KEY)


@company_table(cost_history, main_statement)
def cost_ratios(cells: DataFrame, main: DataFrame) -> DataFrame:
    """Return cost of sales and overhead as fractions of revenue, per date on the main reporting basis."""
    pivoted = percent_to_fraction(
        pivot_latest_fetch(cells, _COST_ROW_KEY, COST_ITEMS), COST_ITEMS.values()
    )
    return filter_main_basis(pivoted, main).select(
        "company_key", "date_text", "basis", *COST_ITEMS.values()
    )
