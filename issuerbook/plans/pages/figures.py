"""Parse the figure grids on statement, ratio, investment, company, quote and indicator pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    forall,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from issuerbook.functions import html
from issuerbook.functions.control import flat_map, let, recode, record
from issuerbook.functions.dates import year_before
from issuerbook.functions.text import after_last, remove_substrings, replace, trim
from issuerbook.plans.pages.grids import (
    Cell,
    Grid,
    map_grid_cells,
    section,
    sections,
    skip,
)
from issuerbook.plans.pages.reading import PAGE_COLUMNS, reader
from issuerbook.plans.table import table
from issuerbook.sources.landing import LANDED_PAGES
from issuerbook.vocabulary import (
    ANNUAL,
    CONSOLIDATED,
    FORECAST_MARK,
    QUARTER,
    STANDALONE,
    TRAILING,
)

# Mappings from the codes in element ids and URLs to labels.
BASIS_LETTERS = {"D": CONSOLIDATED, "B": STANDALONE}
_PERIOD_LETTERS = {"Y": ANNUAL, "Q": QUARTER}
_STATEMENTS = {
    "divSonik": "손익계산서",
    "divDaecha": "재무상태표",
    "divCash": "현금흐름표",
}
_COST_STRIPS = {"01": "판관비율", "02": "매출원가율"}
_INDICATOR_PERIODS = {
    "indexTable1": TRAILING,
    "indexTable2": ANNUAL,
    "indexTable3": QUARTER,
}
_INDICATOR_BOXES = {"item-data2": "five_year", "item-data1": "summary"}

_STATEMENT_GRIDS = {
    f"#{prefix}{letter}": {"statement": statement, "period": period}
    for prefix, statement in _STATEMENTS.items()
    for letter, period in _PERIOD_LETTERS.items()
}
_HIGHLIGHT_GRIDS = {
    f"#highlight_{basis_letter}_{period_letter}": {"basis": basis, "period": period}
    for basis_letter, basis in BASIS_LETTERS.items()
    for period_letter, period in _PERIOD_LETTERS.items()
}
_COST_GRIDS = {
    f"#panguan{letter}_{suffix}": {"basis": basis, "item": item}
    for letter, basis in BASIS_LETTERS.items()
    for suffix, item in _COST_STRIPS.items()
}
_INDICATOR_GRIDS = {
    f"#{name}": {"container": name, "period": period}
    for name, period in _INDICATOR_PERIODS.items()
}
_GRID_SELECTOR = "div.um_table"
_EARNINGS_SELECTOR = "div.cop_analysis"

# Static page text: the caption of a row's expand button, the headers of the prior-year and
# year-over-year change columns, and the last word of the tooltip on an estimate's date.
_EXPAND_BUTTON_TEXT = "계산에 참여한 계정 펼치기"
_YEAR_AGO = "전년동기"
_YEAR_AGO_CHANGE = "전년동기(%)"
_ESTIMATE_TOOLTIP = "추정치"
_EARNINGS_CAPTIONS = 3


def _account_name(label: Column) -> Column:
    return trim(remove_substrings(html.text(label), _EXPAND_BUTTON_TEXT))


@reader("statement", _STATEMENT_GRIDS)
def statements(page: Column) -> Column:
    """Parse the statement grids, excluding the year-over-year change column and the trailing footnote row.

    The prior-year column's date is derived from the preceding header. If that fails, the grid is skipped.
    """
    basis = recode(regexp_extract("url", "[?&]report=([^&#]*)", 1), BASIS_LETTERS)

    def parse_dates(grid: Grid) -> Column:
        resolved_dates = transform(
            grid.after_corner(),
            lambda header, index: when(
                header == _YEAR_AGO, year_before(grid.headers[index])
            ).otherwise(header),
        )
        return let(resolved_dates, lambda dates: when(forall(dates, isnotnull), dates))

    def parse_cells(basis: Column) -> Column:
        def to_row(cell: Cell) -> Column:
            is_figure = (cell.item_order < cell.row_count - 1) & (
                cell.date_text != _YEAR_AGO_CHANGE
            )
            labels = cell.grid.labels
            return when(
                is_figure,
                cell.labelled(
                    basis=basis, period=labels["period"], statement=labels["statement"]
                ),
            )

        cells = map_grid_cells(
            sections(page, _STATEMENT_GRIDS),
            to_row,
            dates=parse_dates,
            item=_account_name,
        )
        return when(basis.isNotNull(), cells)

    return let(basis, parse_cells)


@reader("ratio", [_GRID_SELECTOR])
def ratios(page: Column) -> Column:
    """Parse the ratio grids, annual first and quarterly second. A grid's first header is the accounting basis."""

    def parse_containers(containers: Column) -> Column:
        grid_sections = [
            section(get(containers, i), period=period)
            for i, period in enumerate([ANNUAL, QUARTER])
        ]
        return map_grid_cells(
            grid_sections,
            lambda cell: cell.labelled(
                basis=cell.grid.headers[0], period=cell.grid.labels["period"]
            ),
            item=_account_name,
        )

    return let(html.every(page, _GRID_SELECTOR), parse_containers)


@reader("invest", [_GRID_SELECTOR])
def invest_indicators(page: Column) -> Column:
    """Parse the investment indicator grid.

    The first header is the accounting basis. When a row label has a tooltip, the item name is in its `dt` element.
    """
    return map_grid_cells(
        [section(html.first(page, _GRID_SELECTOR))],
        lambda cell: cell.labelled(basis=cell.grid.headers[0]),
        item=lambda label: html.text(coalesce(html.first(label, "dt"), label)),
    )


@reader("main", _HIGHLIGHT_GRIDS)
def highlights(page: Column) -> Column:
    """Parse the highlight grids, stripping tooltip text from headers and row labels.

    In a row label, the tooltip follows the unit's closing parenthesis and contains a parenthesis of its own.
    """
    return map_grid_cells(
        sections(page, _HIGHLIGHT_GRIDS),
        lambda cell: cell.labelled(
            basis=cell.grid.labels["basis"], period=cell.grid.labels["period"]
        ),
        dates=lambda grid: transform(
            grid.headers, lambda header: trim(after_last(header, _ESTIMATE_TOOLTIP))
        ),
        item=lambda label: regexp_replace(
            html.text(label), r"(?s)\A(?=[^(]*+\([^(]*+\()([^)]*+\)).*", "$1"
        ),
        header_row="tr.td_gapcolor2",
    )


@reader("corp", _COST_GRIDS)
def costs(page: Column) -> Column:
    """Parse the cost ratio grids. Each has a single row, and its element id identifies the ratio."""

    def to_row(cell: Cell) -> Column:
        ratio_cell = cell._replace(item=cell.grid.labels["item"])
        return when(
            cell.item_order == 0, ratio_cell.labelled(basis=cell.grid.labels["basis"])
        )

    return map_grid_cells(sections(page, _COST_GRIDS), to_row, item=lambda label: label)


@reader("quote", [_EARNINGS_SELECTOR])
def earnings(page: Column) -> Column:
    """Parse the earnings grid.

    The header lists the captions, the annual dates, the quarterly dates, and then the basis of each date.
    Both date sequences end with a forecast, which is the only way to find the boundary between them.
    """

    def parse_columns(grid: Grid) -> Column:
        headers = skip(grid.headers, _EARNINGS_CAPTIONS)
        boundaries = array_compact(
            transform(
                headers, lambda text, i: when(text.contains(FORECAST_MARK), i + 1)
            )
        )
        annual_count = get(boundaries, 0)
        date_count = get(boundaries, 1)

        def parse_column(date: Column, index: Column) -> Column:
            period = when(index < annual_count, ANNUAL).otherwise(QUARTER)
            return record(
                date=date, basis=get(headers, date_count + index), period=period
            )

        return transform(F.slice(headers, 1, date_count), parse_column)

    def to_row(cell: Cell) -> Column:
        column = cell.date_text
        return cell._replace(date_text=column["date"]).labelled(
            basis=column["basis"], period=column["period"]
        )

    return map_grid_cells(
        [section(html.first(page, _EARNINGS_SELECTOR))], to_row, dates=parse_columns
    )


@reader("indicator", [*_INDICATOR_GRIDS, *(f"div.{name}" for name in _INDICATOR_BOXES)])
def indicators(page: Column) -> Column:
    """Parse the three indicator grids and the two key-value boxes, pairing each box's `th` and `td` by position."""

    def to_row(cell: Cell) -> Column:
        labels = cell.grid.labels
        return cell.labelled(
            container=labels["container"], feed="indicator", period=labels["period"]
        )

    def parse_box(box: Column) -> Column:
        pairs = zip_with(
            html.every(box["element"], "th"),
            html.every(box["element"], "td"),
            lambda th, td: array(th, td),
        )
        complete_pairs = transform(
            F.filter(pairs, lambda pair: forall(pair, isnotnull)), html.texts
        )
        null_string = lit(None).cast("string")
        labels = {
            "container": box["container"],
            "feed": box["feed"],
            "period": null_string,
        }
        return transform(
            complete_pairs,
            lambda pair, index: record(
                **labels,
                item_order=index,
                column_no=0,
                item=pair[0],
                date_text=null_string,
                value_text=pair[1],
            ),
        )

    series = map_grid_cells(
        sections(page, _INDICATOR_GRIDS),
        to_row,
        dates=lambda grid: transform(
            grid.after_corner(), lambda header: replace(header, ".", "년")
        ),
    )
    boxes = [
        record(container=name, feed=feed, element=html.first(page, f"div.{name}"))
        for name, feed in _INDICATOR_BOXES.items()
    ]
    return concat(
        F.filter(series, lambda cell: cell["value_text"] != "N/A"),
        flat_map(array(*boxes), parse_box),
    )


@table(LANDED_PAGES)
def page_statement_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the six grids on each statement page."""
    return statements.rows(pages)


@table(LANDED_PAGES)
def page_ratio_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the annual and quarterly grids on each ratio page."""
    return ratios.rows(pages)


@table(LANDED_PAGES)
def page_invest_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the first grid on each investment page."""
    return invest_indicators.rows(pages)


@table(LANDED_PAGES)
def page_highlight_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the four highlight grids on each company page."""
    return highlights.rows(pages)


@table(LANDED_PAGES)
def page_cost_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the SG&A and cost-of-sales ratio grids on each company page."""
    return costs.rows(pages).select(
        *PAGE_COLUMNS, "basis", "item", "column_no", "date_text", "value_text"
    )


@table(LANDED_PAGES)
def page_earnings_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the earnings grid on each quote page."""
    return earnings.rows(pages)


@table(LANDED_PAGES)
def page_indicator_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of the three grids and of the five-year and summary boxes on each indicator page."""
    return indicators.rows(pages)
