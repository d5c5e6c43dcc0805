"""Helpers for parsing grids. A grid is an HTML table with dates in its header and one label per body row."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, isnotnull, size, transform

from issuerbook.functions import html
from issuerbook.functions.control import flat_map, let, record


class Grid(NamedTuple):
    """An HTML table with the `labels` of its page section and the text of its `headers`."""

    labels: Column
    table: Column
    headers: Column

    def after_corner(self) -> Column:
        return skip(self.headers, 1)

    def body_rows(self) -> Column:
        return flat_map(
            html.children(self.table, "tbody"), lambda body: html.children(body, "tr")
        )


class Cell(NamedTuple):
    """A body cell paired with its column's date. `item_order` is its zero-based row index, out of `row_count` rows."""

    grid: Grid
    row_count: Column
    item_order: Column
    column_no: Column
    item: Column
    date_text: Column
    value_text: Column

    def labelled(self, **labels: Column | str) -> Column:
        """Build a struct of the given labels and the cell's position, item, date and value text."""
        return record(
            **labels, **{name: getattr(self, name) for name in self._fields[2:]}
        )


def section(element: Column, **labels: str) -> Column:
    """Build a struct of the given labels and the first table in `element`."""
    return record(**labels, table=html.first(element, "table"))


def sections(
    page: Column, labels_by_selector: Mapping[str, Mapping[str, str]]
) -> list[Column]:
    """Build a `section` for each selector."""
    return [
        section(html.first(page, selector), **labels)
        for selector, labels in labels_by_selector.items()
    ]


def skip(array: Column | str, count: int) -> Column:
    """Drop the first `count` elements of an array."""
    return F.slice(array, count + 1, array_size(array))


def flat_map_grids(
    grids: Sequence[Column],
    parse_grid: Callable[[Grid], Column],
    header_row: str = "thead",
) -> Column:
    """Apply `parse_grid` to each `section` in `grids` that is on the page, then flatten the rows and drop nulls.

    `header_row` is the selector of the element that contains the headers.
    """

    def parse_section(grid_section: Column) -> Column:
        headers = html.texts(
            html.every(html.first(grid_section["table"], header_row), "th")
        )
        return let(
            headers,
            lambda header_texts: parse_grid(
                Grid(grid_section, grid_section["table"], header_texts)
            ),
        )

    return F.filter(flat_map(F.array(*grids), parse_section), isnotnull)


def map_grid_cells(
    grids: Sequence[Column],
    to_row: Callable[[Cell], Column],
    *,
    dates: Callable[[Grid], Column] = Grid.after_corner,
    item: Callable[[Column], Column] = html.text,
    header_row: str = "thead",
) -> Column:
    """Apply `to_row` to each cell of the body rows that have a label and data cells, dropping null results.

    `item` extracts the item name from a row's label. Short rows are not padded, cells beyond the last date are
    ignored, and a grid is skipped if `dates` returns null.
    """

    def split_row(row: Column) -> Column:
        return record(label=html.first_child(row, "th"), cells=html.children(row, "td"))

    def parse_grid(grid: Grid) -> Column:
        rows = F.filter(
            transform(grid.body_rows(), split_row),
            lambda row: row["label"].isNotNull() & (size(row["cells"]) > 0),
        )
        return let(
            record(rows=rows, dates=dates(grid)),
            lambda body: parse_body(grid, body["rows"], body["dates"]),
        )

    def parse_body(grid: Grid, rows: Column, date_texts: Column) -> Column:
        def parse_row(row: Column, item_order: Column) -> Column:
            def parse_cell(name: Column, td: Column, index: Column) -> Column:
                return to_row(
                    Cell(
                        grid,
                        size(rows),
                        item_order,
                        index,
                        name,
                        date_texts[index],
                        html.text(td),
                    )
                )

            cells = F.slice(row["cells"], 1, array_size(date_texts))
            return let(
                item(row["label"]),
                lambda name: transform(cells, lambda td, i: parse_cell(name, td, i)),
            )

        return flat_map(rows, parse_row)

    return flat_map_grids(grids, parse_grid, header_row)
