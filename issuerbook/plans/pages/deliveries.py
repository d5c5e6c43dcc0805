"""Conform parsed pages to the raw table schemas, so merges can treat them like any other delivery.

Each parsed row keeps its `page_id`, and its `row_id` encodes its position in the source grid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftleft

from issuerbook.operators.ranking import with_smaller_count
from issuerbook.plans.pages import figures, groups, products, texts
from issuerbook.plans.pages.reading import apply_readers
from issuerbook.plans.table import table
from issuerbook.sources.landing import (
    COMPANY_TEXTS,
    FACT_CELLS,
    GROUP_MEMBERS,
    LANDED_PAGES,
)
from issuerbook.sources.layout import partitioned_by
from issuerbook.vocabulary import EXPORT
from issuerbook.workspace import staged

# Readers keyed by feed. The indicator and product share readers emit several feeds, so they set `feed` themselves.
READERS = {
    "statement": figures.statements,
    "ratio": figures.ratios,
    "invest": figures.invest_indicators,
    "highlight": figures.highlights,
    "cost": figures.costs,
    "earnings": figures.earnings,
    "indicator": figures.indicators,
    "shares": products.shares,
    "export": products.exports,
    "profile": texts.profiles,
    "description": texts.descriptions,
    "quote": texts.quotes,
}


def parse_pages(pages: DataFrame, *reader_names: str) -> DataFrame:
    """Apply the named `READERS` in one pass, adding the `feed` and `row_id` needed to `conform` to the raw tables."""
    parsed = apply_readers(pages, {name: READERS[name] for name in reader_names})

    def coalesce_existing(*columns: str, default: Column) -> Column:
        return coalesce(*(name for name in columns if name in parsed.columns), default)

    # Both indexes are 32-bit integers, so the packed `row_id` sorts by (row, column) for any grid.
    row_index = coalesce_existing("item_order", "line_no", default=lit(0)).cast(
        "bigint"
    )
    is_export = coalesce_existing("channel", default=lit("")) == EXPORT
    column_index = 2 * coalesce_existing("column_no", default=lit(0)).cast(
        "bigint"
    ) + is_export.cast("int")
    return parsed.withColumns(
        {
            "feed": coalesce_existing("feed", default=col("reader")),
            "row_id": shiftleft(row_index, 32) + column_index,
        }
    )


def fact_cells(pages: DataFrame, *feeds: str) -> DataFrame:
    """Parse the figure cells of the given feeds. Indicator pages also produce the five-year and summary feeds."""
    return FACT_CELLS.conform(parse_pages(pages, *feeds))


@table(LANDED_PAGES, layout=partitioned_by("feed", gathered=False))
def page_figure_cells(pages: DataFrame) -> DataFrame:
    """Parse the figure cells of every feed that a full refresh merges."""
    return fact_cells(pages, "statement", "ratio", "invest", "earnings", "indicator")


def company_texts(pages: DataFrame, *feeds: str) -> DataFrame:
    """Parse the given text feeds: business summaries, descriptions by topic, or both."""
    return COMPANY_TEXTS.conform(parse_pages(pages, *feeds))


def explanations(pages: DataFrame) -> DataFrame:
    """Parse explanations from quote pages, dropping empty ones so an error page cannot overwrite the stored text."""
    parsed = texts.quotes.rows(pages).where(col("explanation") != "")
    return COMPANY_TEXTS.conform(
        parsed, feed=lit("explanation"), row_id=lit(0), content=col("explanation")
    )


def industry_ratios(pages: DataFrame) -> DataFrame:
    """Extract the raw industry price-earnings ratio from each quote page with a side panel. It may be non-numeric."""
    parsed = texts.quotes.rows(pages).where(col("value_text").isNotNull())
    return FACT_CELLS.conform(
        parsed, feed=lit("industry_per"), row_id=lit(0), item_order=lit(0)
    )


def group_members(pages: DataFrame) -> DataFrame:
    """Parse the members of all named groups in a crawl, numbering rows across pages in `page_id` order."""
    members = groups.page_group_members(pages, groups.page_group_links(pages))
    with_offsets = with_smaller_count(
        staged(members.where(col("group_name").isNotNull())), [], "page_id"
    )
    return GROUP_MEMBERS.conform(
        with_offsets, kind=col("group_kind"), row_id=col("smaller") + col("member_no")
    )
