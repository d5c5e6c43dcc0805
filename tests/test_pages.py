"""Test the page jobs against a reference parser that builds a full element tree."""

import random
import re

import pytest

from issuerbook.cli import all_jobs
from issuerbook.jobs.pages import page_descriptions, page_quote_texts
from issuerbook.jobs.quality import pages_to_refetch
from tests import slow_pages
from tests.helpers import (
    assert_same_rows,
    at,
    companies,
    write_landing,
    read_landing,
    values,
)
from tests.made_up_pages import description_page, page

PAGE_JOBS = [name for name in all_jobs() if name.startswith("page_")]

# Synthetic mutations of the sample pages. Each keeps the tags balanced but produces an unusual layout.
HTML_MUTATIONS = [
    (r'<td class="r">[^<]*</td>', ""),
    (r"</td></tr>", '</td><td class="r">7</td><TD CLASS=r>8</TD></tr>'),
    (r'<th scope="row">(?:(?!</th>).)*</th>', ""),
    (r'<th scope="col">[^<]*</th>', ""),
    (r'<th scope="col">2', '<th scope="col">x2'),
    (r'<td class="r">', '<td title="a > b" class="wide r  odd">'),
    (
        r'<td class="r">',
        '<td class="r"><table><tbody><tr><th>in</th><td>ner</td></tr></tbody></table>',
    ),
    (r'<th scope="row">', '<th scope="row"><table><tr><td>(tip)</td></tr></table>'),
    (r'<td class="l">', '<td class="label">'),
    (r"</td>", "&lt;b&gt; &amp;lt; &#x41;&middot;&apos; 1 < 2</td>"),
    (r"</td>", '<script>"</td></tr></table></div>"</script><!-- </td><td>9 --></td>'),
    (r"<table>", "<div><div><br></div></div><table\n  border=0>"),
    (r"</tr>\n<tr>", "</tr></tbody><tbody><tr>"),
    (r' id="', ' data-id="'),
    (r"<em>&#40;E&#41;</em>", ""),
    (r"<li>[^<]*</li>", ""),
    (r"</li>", "<ul><li>nested</li></ul></li>"),
    (r"<h4>", "<div><p>not a child</p></div><img src=x><h4>"),
    (r"<a href=", "<a name="),
    (r"<a href=", "<a>first</a><a class='x' href="),
    (r"\?code=", "/"),
    (r'<p class="info_txt">[^<]*</p>', ""),
    (r"FICS ", "KSE "),
    (r"<br>\n", " - "),
]
# Synthetic tooltips containing every kind of markup that the parsers match.
TOOLTIPS = [
    "<em>tip</em>",
    "<tr><th>a</th><td class=r>1</td></tr>",
    "a <!-- b",
    "<script>",
    "<li><p class=info_txt>x</p>",
    "</table></div><div class='um_table name_area'>",
]


@pytest.fixture(scope="module")
def pages(samples) -> list[dict]:
    """Return each sample page, plus two mutated copies and one copy with a tooltip on every tag."""
    rng = random.Random(2)

    def mutate_html(html: str) -> str:
        for pattern, replacement in rng.sample(HTML_MUTATIONS, 8):
            html = re.sub(
                pattern,
                lambda match, repl=replacement: (
                    repl if rng.random() < 0.3 else match[0]
                ),
                html,
            )
        return html

    def add_tooltips(html: str) -> str:
        return re.sub(
            r"<[a-z]\w*", lambda tag: f'{tag[0]} title="{rng.choice(TOOLTIPS)}"', html
        )

    originals = read_landing(samples / "sf0.01")["landed_pages"]
    copies = [
        {**page, "html": mutate_html(page["html"])}
        for page in originals * 2
        if page["html"]
    ]
    copies += [
        {**page, "html": add_tooltips(page["html"])}
        for page in originals
        if page["html"]
    ]
    return [
        {**page, "page_id": page_id} for page_id, page in enumerate(originals + copies)
    ]


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("pages") / "landing", landed_pages=pages
    )


@pytest.mark.parametrize("name", PAGE_JOBS)
def test_matches_element_tree_parser(spark, pages, folder, name):
    expected = list(getattr(slow_pages, name)(pages))
    assert expected
    assert_same_rows(all_jobs()[name](spark, folder), expected)


def test_handles_deep_nesting_long_tags_and_invalid_entities(spark, tmp_path):
    edge_case_pages = [
        description_page(
            "deep", 1, {"topic": "text"}, before="<div>" * 500 + "</div>" * 500
        ),
        description_page("entity", 1, {"topic": "R&amp;D &#1114112; 5&percnt;"}),
        description_page(
            "long", 1, {"topic": "text"}, attributes=f"title='{'x' * 100_000}'"
        ),
    ]
    parsed_df = page_descriptions(
        spark, write_landing(tmp_path / "landing", landed_pages=edge_case_pages)
    )
    assert values(parsed_df, "code", "content") == [
        ("deep", "text"),
        ("entity", "R&D \ufffd 5%"),
        ("long", "text"),
    ]


def test_ignores_markup_in_tooltips(spark, tmp_path):
    panel = (
        '<div id=tab_con1><em>12.5</em><em>0.3</em><a title="<em>tip</em>">?</a></div>'
    )
    body = (
        f'<a title="a <!-- b">?</a><div id=summary_info><p>makes tea</p></div>{panel}'
    )
    parsed_df = page_quote_texts(
        spark,
        write_landing(tmp_path / "landing", landed_pages=[page("quote", "A", 1, body)]),
    )
    assert values(parsed_df, "explanation", "industry_per") == [("makes tea", 12.5)]


def test_page_is_flagged_for_refetch_when_latest_fetch_has_no_data(spark, tmp_path):
    error_html = "<html>try again later <!-- <div class='ainfo_com'> --></html>"
    failures = {"A": error_html, "B": "<html><div class='ainfo_com'>", "C": None}
    fetches = [description_page(code, 2, {}) for code in "ABD"]
    fetches += [
        {**description_page(code, 3, {}), "html": html}
        for code, html in failures.items()
    ]
    fetches.append({**description_page("D", 1, {}), "html": error_html})
    refetch_df = pages_to_refetch(
        spark,
        write_landing(tmp_path / "landing", landed_pages=fetches, **companies(*"ABCD")),
    )
    assert values(refetch_df, "code", "reason", "last_success_at") == [
        ("A", "no_sections", at(2)),
        ("B", "cut_off", at(2)),
        ("C", "no_page", None),
    ]


def test_dataframes_sharing_parser_expressions_stay_independent_when_joined(
    spark, tmp_path
):
    left_df, right_df = (
        page_descriptions(
            spark,
            write_landing(
                tmp_path / text,
                landed_pages=[description_page("A", 1, {"topic": text})],
            ),
        )
        for text in ("tea", "salt")
    )
    joined_df = left_df.join(
        right_df.select("code", right_df["content"].alias("other")), "code"
    )
    assert values(joined_df, "content", "other") == [("tea", "salt")]
