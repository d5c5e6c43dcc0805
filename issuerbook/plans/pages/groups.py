"""Parse the portal's theme and industry list pages, and the member page of each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from issuerbook.functions import html
from issuerbook.functions.control import let, recode
from issuerbook.functions.text import after_last, before_first, trim
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.plans.pages.grids import skip
from issuerbook.plans.pages.reading import get_complete_pages
from issuerbook.plans.table import table
from issuerbook.sources.landing import LANDED_PAGES

PORTAL_URL = "https://portal.example"
_GROUP_KIND_BY_PAGE = {"theme_list": "theme", "industry_list": "industry"}


def _strip_footnote(element: Column | str) -> Column:
    """Return an element's text before the first asterisk, which the portal uses to start a footnote."""
    return trim(before_first(html.text(element), "*"))


@table(LANDED_PAGES)
def page_group_links(pages: DataFrame, portal: str = PORTAL_URL) -> DataFrame:
    """Extract each group's name and URL from the link in the first cell of its row on a list page."""
    rows = html.every(html.first("markup", "#contentarea_left"), "tr")
    first_cells = transform(rows, lambda row: html.first(row, "td"))
    link_cells = F.filter(
        first_cells, lambda cell: html.first(cell, "a[href]").isNotNull()
    )
    links = get_complete_pages(pages, *_GROUP_KIND_BY_PAGE).select(
        "page_id", "kind", posexplode(link_cells).alias("link_no", "cell")
    )
    return links.select(
        "page_id",
        "link_no",
        recode("kind", _GROUP_KIND_BY_PAGE).alias("group_kind"),
        html.text(html.first("cell", "a[href]")).alias("group_name"),
        concat(lit(portal), html.get_attribute("cell", "a[href]", "href")).alias("url"),
    )


@table(LANDED_PAGES, page_group_links)
def page_group_members(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Extract the members listed on each group page.

    A group page does not contain the group's name, so it is looked up from the first link to the page.
    On a theme page, the first note describes the theme and the rest match the members by position.
    """
    notes = when(col("kind") == "theme", html.every("markup", "p.info_txt")).otherwise(
        array()
    )
    members = arrays_zip(
        html.every("markup", "div.name_area").alias("area"),
        skip("notes", 1).alias("note"),
    )
    member_url = html.get_attribute("member.area", "a", "href")
    parsed = (
        get_complete_pages(pages, *_GROUP_KIND_BY_PAGE.values())
        .withColumn("notes", notes)
        .withColumn("group_note", _strip_footnote(get("notes", 0)))
        .select(
            "page_id",
            "kind",
            "url",
            "group_note",
            posexplode(members).alias("member_no", "member"),
        )
        .where(col("member.area").isNotNull())
        .select(
            "page_id",
            "member_no",
            col("kind").alias("group_kind"),
            "url",
            "group_note",
            let(
                member_url, lambda href: when(href.contains("="), after_last(href, "="))
            ).alias("code"),
            _strip_footnote("member.area").alias("name"),
            _strip_footnote("member.note").alias("note"),
        )
    )
    group_names = links.groupBy("url").agg(
        min_by("group_name", struct("page_id", "link_no")).alias("group_name")
    )
    return skew_safe_join(parsed, group_names, ["url"], "left").select(
        "page_id",
        "member_no",
        "group_kind",
        "group_name",
        "group_note",
        "code",
        "name",
        "note",
    )
