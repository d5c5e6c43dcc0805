"""Parse the product grids on company pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, lit, shiftright, transform, when

from issuerbook.functions import html
from issuerbook.functions.control import flat_map, let, record
from issuerbook.functions.text import plain_spaces
from issuerbook.plans.pages.figures import BASIS_LETTERS
from issuerbook.plans.pages.grids import (
    Cell,
    Grid,
    map_grid_cells,
    flat_map_grids,
    sections,
    skip,
)
from issuerbook.plans.pages.reading import reader
from issuerbook.plans.table import table
from issuerbook.sources.landing import LANDED_PAGES
from issuerbook.vocabulary import DOMESTIC, EXPORT

_PRODUCT_SELECTOR = "#divProduct"
_SHARE_GRIDS = {
    "div.ul_col2_l": {"feed": "sales_mix"},
    "div.ul_col2_r": {"feed": "market_share"},
}
_EXPORT_GRIDS = {
    f"#corpExport_{letter}": {"basis": basis} for letter, basis in BASIS_LETTERS.items()
}


def _product_name(element: Column) -> Column:
    return plain_spaces(html.text(element))


@reader("corp", [_PRODUCT_SELECTOR])
def shares(page: Column) -> Column:
    """Parse the sales-mix and market-share grids. Market share uses only each product's first cell and has no date."""

    def parse_dates(grid: Grid) -> Column:
        null_dates = array(lit(None).cast("string"))
        return when(grid.labels["feed"] == "sales_mix", grid.after_corner()).otherwise(
            null_dates
        )

    def to_row(cell: Cell) -> Column:
        return record(
            feed=cell.grid.labels["feed"],
            line_no=cell.item_order,
            column_no=cell.column_no,
            product=cell.item,
            date_text=cell.date_text,
            value_text=cell.value_text,
        )

    return let(
        html.first(page, _PRODUCT_SELECTOR),
        lambda element: map_grid_cells(
            sections(element, _SHARE_GRIDS),
            to_row,
            dates=parse_dates,
            item=_product_name,
        ),
    )


@reader("corp", _EXPORT_GRIDS)
def exports(page: Column) -> Column:
    """Parse the export grids, where each date header spans a domestic column and an export column."""

    def split_row(row: Column) -> Column:
        return record(
            sales_type=html.text(html.first(row, "td.clf")),
            product=_product_name(html.first(row, "td.l")),
            cells=html.every(row, "td.r"),
        )

    def parse_grid(grid: Grid) -> Column:
        dates = skip(grid.headers, 2)

        def parse_row(row: Column, line_no: Column) -> Column:
            def to_row(cell: Column, index: Column) -> Column:
                column_no = shiftright(index, 1)
                return record(
                    basis=grid.labels["basis"],
                    line_no=line_no,
                    column_no=column_no,
                    channel=when(index % 2 == 0, DOMESTIC).otherwise(EXPORT),
                    sales_type=row["sales_type"],
                    product=row["product"],
                    date_text=dates[column_no],
                    value_text=html.text(cell),
                )

            return transform(F.slice(row["cells"], 1, 2 * array_size(dates)), to_row)

        rows = transform(grid.body_rows(), split_row)
        return flat_map(
            F.filter(
                rows,
                lambda row: row["sales_type"].isNotNull() & row["product"].isNotNull(),
            ),
            parse_row,
        )

    return flat_map_grids(
        sections(page, _EXPORT_GRIDS), parse_grid, header_row="tr.th2row_f"
    )


@table(LANDED_PAGES)
def page_product_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the sales-mix and market-share grids."""
    return shares.rows(pages)


@table(LANDED_PAGES)
def page_export_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the export grids, one per product, date and sales channel."""
    return exports.rows(pages)
