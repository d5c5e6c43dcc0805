"""Income statements, balance sheets and cash-flow statements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from issuerbook.operators.newest import PROVENANCE_COLUMNS, get_latest_records
from issuerbook.operators.reshape import spread
from issuerbook.plans.companies.listings import join_company_key, tracked_companies
from issuerbook.plans.financials.cells import usable_cells
from issuerbook.plans.table import history, table
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR
from issuerbook.vocabulary import STATEMENT_ITEMS

# An account name can appear twice in a statement, so the key includes its row position (`item_order`).
FIGURE_KEY = ("code", "basis", "period", "statement", "item_order", "item", "date_text")


@table(FACT_CELLS)
def statement_cells(cells: DataFrame) -> DataFrame:
    """Select the valid statement cells from a batch."""
    return usable_cells(cells, "statement").select(
        *FIGURE_KEY, "value", *PROVENANCE_COLUMNS
    )


@history(statement_cells, tracked_companies, layout=BY_COMPANY_AND_YEAR)
def statement_history(cells: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keep the latest value of each statement line item for tracked companies."""
    return join_company_key(
        get_latest_records(cells, FIGURE_KEY), tracked, unmerged=True
    )


@table(statement_history)
def statements_wide(figures: DataFrame) -> DataFrame:
    """Pivot the main accounts to wide format, averaging any account that appears at multiple row positions."""
    group_keys = ["company_key", "basis", "period", "date_text"]
    return spread(
        figures, group_keys, STATEMENT_ITEMS, also=[count("*").alias("source_rows")]
    )
