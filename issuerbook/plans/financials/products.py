"""Product-level metrics: sales mix, market share, and domestic versus export sales.

The sales and export grids are processed per fetch, so a fetch must not be split across batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, struct, when

from issuerbook.functions.basis import plain_basis
from issuerbook.functions.dates import dashed
from issuerbook.functions.text import is_blank
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.newest import (
    PROVENANCE_COLUMNS,
    get_max_row_per_key,
    first_landed_order,
    get_latest_records,
    get_latest_fetch,
)
from issuerbook.operators.reshape import pivot_latest_fetch
from issuerbook.plans.companies.listings import join_company_key, listing_master
from issuerbook.plans.financials.cells import with_parsed_value
from issuerbook.plans.financials.earnings import main_statement, filter_main_basis
from issuerbook.plans.table import cell_history, company_table, history, table
from issuerbook.sources.landing import PRODUCT_CELLS
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR
from issuerbook.vocabulary import DOMESTIC, EXPORT

# Label of the minor-products subtotal. The rows below it are its breakdown and would double-count its sales.
_MINOR_PRODUCTS = "기타(계)"
_MARKET_TOTAL = "전체"
_CHANNELS = {DOMESTIC: "domestic_share", EXPORT: "export_share"}
_FETCH_KEY = ("code", "fetched_at")
_EXPORT_ROW_KEY = ("code", "basis", "date_text", "sales_type", "product")


@table(PRODUCT_CELLS)
def delivered_sales_shares(cells: DataFrame) -> DataFrame:
    """Extract the sales shares for each fetch's latest date, stopping before the minor-products subtotal."""
    grid = with_parsed_value(
        cells.where((col("feed") == "sales_mix") & col("date_text").isNotNull())
    )
    has_share = col("product").isNotNull() & col("value").isNotNull()
    # Invert the line number so that the max struct gives the latest date and its first subtotal row, if any.
    subtotal_sort_key = when(
        has_share & (col("product") == _MINOR_PRODUCTS), bitwise_not("line_no")
    )
    latest_dates = (
        grid.groupBy(*_FETCH_KEY)
        .agg(
            F.max(struct("date_text", subtotal_sort_key.alias("subtotal"))).alias(
                "latest"
            )
        )
        .select(
            *_FETCH_KEY,
            "latest.date_text",
            bitwise_not("latest.subtotal").alias("subtotal_line"),
        )
    )
    return (
        skew_safe_join(grid.where(has_share), latest_dates, [*_FETCH_KEY, "date_text"])
        .where(col("subtotal_line").isNull() | (col("line_no") < col("subtotal_line")))
        .withColumns({"share": col("value") / 100, "as_of_text": col("date_text")})
        .select("product", "code", "share", "as_of_text", *PROVENANCE_COLUMNS)
    )


@history(delivered_sales_shares, listing_master)
def sales_mix(shares: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep the latest sales share for each listed company and product."""
    return join_company_key(
        get_latest_records(shares, ["code", "product"]), listing, "name", unmerged=True
    )


@table(PRODUCT_CELLS)
def delivered_market_shares(cells: DataFrame) -> DataFrame:
    """Extract the market shares from a batch, excluding blank values and the total row."""
    products = with_parsed_value(
        cells.where((col("feed") == "market_share") & (col("product") != _MARKET_TOTAL))
    )
    share = (col("value") / 100).alias("share")
    return products.where(col("value").isNotNull()).select(
        "product", "code", share, *PROVENANCE_COLUMNS
    )


@history(delivered_market_shares, listing_master)
def market_share(shares: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep the latest market share for each listed company and product."""
    return join_company_key(
        get_latest_records(shares, ["code", "product"]), listing, "name", unmerged=True
    )


@table(PRODUCT_CELLS)
def export_cells(cells: DataFrame, keep_equal_values: bool = False) -> DataFrame:
    """Extract the domestic and export shares from a batch.

    Repeated values in a product's row are deduplicated, keeping the latest date, unless
    `keep_equal_values` is set. If every value in a fetch is blank, its products are kept with shares of 0.
    """
    has_labels = (
        col("product").isNotNull()
        & col("date_text").isNotNull()
        & col("channel").isin(*_CHANNELS)
    )
    grid = cells.where(
        (col("feed") == "export") & has_labels & plain_basis("basis").isNotNull()
    ).select(
        "code",
        plain_basis("basis").alias("basis"),
        "date_text",
        when(is_blank("sales_type"), col("product"))
        .otherwise(col("sales_type"))
        .alias("sales_type"),
        "product",
        "channel",
        when(~is_blank("value_text"), col("value_text")).alias("value_text"),
        *PROVENANCE_COLUMNS,
    )
    if not keep_equal_values:
        dedup_key = [*_FETCH_KEY, "basis", "sales_type", "product", "value_text"]
        grid = get_max_row_per_key(
            grid, dedup_key, ["date_text", *first_landed_order()]
        )
    # Each window partition holds just one page's grid, already deduplicated unless `keep_equal_values` is set.
    all_blank = count("value_text").over(Window.partitionBy(*_FETCH_KEY)) == 0
    share = when(all_blank, 0.0).otherwise(col("value") / 100)
    return (
        with_parsed_value(grid)
        .withColumns({"value": share, "date_text": dashed("date_text")})
        .where(col("value").isNotNull())
        .select(*_EXPORT_ROW_KEY, "channel", "value", *PROVENANCE_COLUMNS)
    )


@cell_history(export_cells, layout=BY_COMPANY_AND_YEAR)
def export_history(cells: DataFrame) -> DataFrame:
    """Keep the cells from the latest fetch for each product and date, on both reporting bases."""
    return get_latest_fetch(cells, _EXPORT_ROW_KEY)


@company_table(export_history, main_statement)
def export_domestic_mix(cells: DataFrame, main: DataFrame) -> DataFrame:
    """Pivot domestic and export shares to columns, per product and date on the main reporting basis."""
    pivoted = pivot_latest_fetch(cells, _EXPORT_ROW_KEY, _CHANNELS, label="channel")
    return filter_main_basis(pivoted, main).select(
        "company_key",
        "date_text",
        "sales_type",
        "product",
        "basis",
        *_CHANNELS.values(),
    )
