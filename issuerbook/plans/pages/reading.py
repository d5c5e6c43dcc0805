"""Page readers, which parse any number of page sections in a single pass.

A reader is a column expression that maps a page's markup to an array of rows. Pages are scanned and preprocessed
once, then routed to the readers for their kind without a shuffle. Building a reader expression takes thousands
of JVM calls, so each is cached and reused across all jobs and micro-batches.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    inline,
    isnotnull,
    lit,
    transform,
    when,
)

from issuerbook.functions import html
from issuerbook.functions.control import evaluate_once, record

PAGE_COLUMNS = ("page_id", "code", "fetched_at")


@dataclass(frozen=True)
class PageReader:
    """A parser for company pages of one `kind`. `sections` holds the selectors of the elements it reads."""

    kind: str
    sections: tuple[str, ...]
    read: Callable[[Column], Column]

    @cached_property
    def found(self) -> Column:
        """The expression that parses the `markup` column into an array of rows."""
        return self.read(col("markup"))

    def rows(self, pages: DataFrame) -> DataFrame:
        return get_company_pages(pages, self.kind).select(
            *PAGE_COLUMNS, inline(self.found)
        )


def reader(
    kind: str, sections: Iterable[str]
) -> Callable[[Callable[[Column], Column]], PageReader]:
    """Return a decorator that wraps a parsing function in a `PageReader`."""
    return lambda read: PageReader(kind, tuple(sections), read)


def is_complete_page() -> Column:
    """Check that a page ends with the closing `html` tag, meaning it was not truncated."""
    return col("html").endswith("</html>")


def get_complete_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return the complete pages of the given kinds, with preprocessed `markup` in place of the raw HTML."""
    complete_pages = pages.where(col("kind").isin(*kinds) & is_complete_page())
    return complete_pages.select(
        *PAGE_COLUMNS, "kind", "url", evaluate_once(_markup()).alias("markup")
    )


def get_company_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return the complete pages of the given kinds that have a company code."""
    return get_complete_pages(pages.where(col("code").isNotNull()), *kinds)


def apply_readers(pages: DataFrame, readers: Mapping[str, PageReader]) -> DataFrame:
    """Apply several readers in one pass and combine their rows under a merged schema.

    The `reader` column names the reader that produced each row. Columns that reader does not produce are null.
    """
    company_pages = get_company_pages(
        pages, *dict.fromkeys(parser.kind for parser in readers.values())
    )
    columns = {
        name: when(col("kind") == parser.kind, parser.found)
        for name, parser in readers.items()
    }
    parsed = company_pages.withColumns(columns)
    schemas = {name: parsed.schema[name].dataType.elementType for name in readers}
    nulls = {
        field.name: lit(None).cast(field.dataType)
        for schema in schemas.values()
        for field in schema
    }

    def align_schema(name: str) -> Column:
        fields = schemas[name].names
        return transform(
            name,
            lambda row: record(
                reader=name, **nulls | {field: row[field] for field in fields}
            ),
        )

    return parsed.select(
        *PAGE_COLUMNS,
        inline(flatten(F.filter(array(*map(align_schema, readers)), isnotnull)))
    )


@cache
def _markup() -> Column:
    return html.markup("html")
