"""Parse the free-text sections of company, description and quote pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    forall,
    get,
    isnotnull,
    length,
    lit,
    size,
    split,
    substring,
    transform,
    when,
)

from issuerbook.functions import html
from issuerbook.functions.control import let, record
from issuerbook.functions.numbers import number
from issuerbook.functions.text import (
    after_first,
    plain_spaces,
    remove_substrings,
    replace,
    trim,
)
from issuerbook.plans.pages.reading import reader
from issuerbook.plans.table import table
from issuerbook.sources.landing import LANDED_PAGES

# Maps each sector line prefix to the output column for the rest of the line.
_SECTOR_SCHEMES = {"KSE": "kse", "KOSDAQ": "kosdaq", "FICS": "fics"}
# Selectors for the summary's bracketed date, its headline, and the two sector lines.
_PROFILE_SELECTORS = (
    "#bizSummaryDate",
    "#bizSummaryHeader",
    "span.stxt1",
    "span.stxt2",
)
_SUMMARY_SELECTOR = "#bizSummaryContent"
_DESCRIPTIONS_SELECTOR = "div.ainfo_com"
_EXPLANATION_SELECTOR = "#summary_info"
_SIDE_PANEL_SELECTOR = "#tab_con1"


@reader("main", [_SUMMARY_SELECTOR])
def profiles(page: Column) -> Column:
    """Parse the company profile into one row, provided it has a date, a headline and at least two paragraphs."""
    lines = html.texts(
        array(*(html.first(page, selector) for selector in _PROFILE_SELECTORS))
    )
    paragraphs = html.texts(html.every(html.first(page, _SUMMARY_SELECTOR), "li"))

    def is_complete(profile: Column) -> Column:
        return (
            profile["lines"][0].isNotNull()
            & profile["lines"][1].isNotNull()
            & (size(profile["paragraphs"]) >= 2)
        )

    def to_row(profile: Column) -> Column:
        date, headline, *sector_lines = (
            profile["lines"][i] for i in range(len(_PROFILE_SELECTORS))
        )
        sectors = {
            name: trim(
                after_first(
                    coalesce(
                        *(
                            when(line.startswith(f"{scheme} "), line)
                            for line in sector_lines
                        )
                    ),
                    " ",
                )
            )
            for scheme, name in _SECTOR_SCHEMES.items()
        }
        content = plain_spaces(array_join(F.slice(profile["paragraphs"], 1, 2), " "))
        return record(
            as_of_text=substring(date, 2, length(date) - 2),
            label=headline,
            content=content,
            **sectors,
        )

    candidate = array(
        record(lines=transform(lines, plain_spaces), paragraphs=paragraphs)
    )
    return transform(F.filter(candidate, is_complete), to_row)


@reader("description", [_DESCRIPTIONS_SELECTOR])
def descriptions(page: Column) -> Column:
    """Parse one row per topic, splitting each heading into topic and date at the first line break or dash."""

    def to_row(topic: Column, line_no: Column) -> Column:
        return let(
            split(remove_substrings(topic[0], "\t", "\r"), "[\n-]", 2),
            lambda heading: record(
                line_no=line_no,
                label=trim(heading[0]),
                as_of_text=replace(trim(get(heading, 1)), ".", "/"),
                content=topic[1],
            ),
        )

    rows = html.every(html.first(page, _DESCRIPTIONS_SELECTOR), "tr")
    topics = transform(
        rows,
        lambda row: html.texts(array(html.first(row, "th"), html.first(row, "td"))),
    )
    return transform(F.filter(topics, lambda topic: forall(topic, isnotnull)), to_row)


@reader("quote", [_EXPLANATION_SELECTOR, _SIDE_PANEL_SELECTOR])
def quotes(page: Column) -> Column:
    """Parse one row with the explanation (empty if missing) and the raw industry ratio (null without a side panel)."""
    paragraphs = html.texts(html.children(html.first(page, _EXPLANATION_SELECTOR), "p"))
    # The last two values in the panel are the industry's ratio and its daily change.
    panel_values = concat(
        lit(["", ""]), html.every(html.first(page, _SIDE_PANEL_SELECTOR), "em")
    )
    explanation = coalesce(array_join(paragraphs, " "), lit(""))
    return array(
        record(
            explanation=explanation, value_text=html.text(element_at(panel_values, -2))
        )
    )


@table(LANDED_PAGES)
def page_profiles(pages: DataFrame) -> DataFrame:
    """Extract the business summary and sectors from each company page that has them."""
    return profiles.rows(pages)


@table(LANDED_PAGES)
def page_descriptions(pages: DataFrame) -> DataFrame:
    """Extract the topic, date and text of each description."""
    return descriptions.rows(pages)


@table(LANDED_PAGES)
def page_quote_texts(pages: DataFrame) -> DataFrame:
    """Extract the explanation (empty if missing) and the industry price-earnings ratio from each quote page."""
    return (
        quotes.rows(pages)
        .withColumn("industry_per", number("value_text"))
        .drop("value_text")
    )
