"""Tests for column functions against manually verified values. Malformed inputs are synthetic."""

import math
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, regexp_replace, size

from issuerbook.functions import dates, html, numbers, text
from issuerbook.functions.basis import plain_basis
from issuerbook.functions.html_tokens import tokenised
from tests.helpers import make_df


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input to its expected output."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = make_df(
            spark, f"x {input_type}", [(case,) for case in cases]
        ).repartition(2)
        assert dict(input_df.select("x", column_fn(col("x"))).collect()) == cases

    return assert_cases


def test_number_parsing(check):
    valid = {
        "1,234": 1234,
        "12.5%": 12.5,
        "-7": -7,
        " 3 ": 3,
        "+.5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "\xa04\n": 4,
        "8 %": 8,
    }
    invalid = [
        "",
        "1 2",
        None,
        *"- N/A 1d 1f NaN inf (35) 1_0 １２ 1.2.3 1e999 -1e999 0x1".split(),
    ]
    check(numbers.number, valid | dict.fromkeys(invalid))


def test_number_parsing_matches_python_on_all_short_strings(check):
    def parse_with_python(raw: str) -> float | None:
        cleaned = re.sub("[,%]", "", raw).strip()
        try:
            return float(cleaned) if math.isfinite(float(cleaned)) else None
        except ValueError:
            return None

    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("09,%.-+ed ", repeat=length)
    ]
    check(
        numbers.number,
        {raw: parse_with_python(raw) for raw in [*inputs, "9" * 40, "9" * 400]},
    )


def test_integer_conversion(check):
    check(
        numbers.truncated,
        {2.9: 2, -2.9: -2, -(2.0**63): -(2**63), 2.0**63: None, None: None},
        "double",
    )
    check(numbers.whole, {3.0: 3, 3.5: None, 1e30: None}, "double")


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1, 2, 4, 10], 3),
        ([5, 5, 5], 5),
        ([1, 2], None),
        ([None], None),
        ([None, 3, 4, 8], 4),
        ([-1e30, 1, 2, 1e20], 1.5),
    ],
)
def test_trimmed_mean(spark, values, mean):
    assert (
        make_df(spark, "x double", [(value,) for value in values])
        .agg(numbers.trimmed_mean("x"))
        .first()[0]
        == mean
    )


def test_text_functions(check):
    check(text.trim, {"\xa0\t a b\r\n": "a b", "\u3000a": "\u3000a", None: None})
    check(text.is_blank, {" \xa0": True, None: True, "a": False})
    check(lambda x: text.after_first(x, "("), {"a(b(c": "b(c", "a(": "", "a": None})
    check(
        lambda x: text.zero_pad(x, 6),
        {"7": "000007", "123456": "123456", "1234567": "1234567"},
    )
    check(lambda x: text.matches(x, "[0-9]+"), {"12": True, "12\n": False})


def test_date_parsing(check):
    invalid = [
        "2023/02/29",
        "2024/2/9",
        "2024-02-09",
        "0000/01/01",
        "2024/13/01",
        " 2024/02/09",
        None,
    ]
    check(dates.day, {"2024/02/29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_period_end(check):
    february = [
        "2024/02",
        "2024.02(E)",
        " 2024-02\n",
        "24년02월",
        "잠정\n수치\n2024/02(P)",
    ]
    invalid = ["월", "2024/13", "0000/01", "2024년02월", "2024/02/01", "２０２４/02"]
    check(
        dates.period_end,
        dict.fromkeys(february, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_year_month_conversions(check):
    check(dates.year_before, {"2024/06": "2023/06", "2000.12": "1999/12", "IFRS": None})
    check(dates.dashed, {"2024/06": "2024-06", "2024.06": "2024-06", "a.b/c": "a.b-c"})
    check(dates.month_number, {"2024/01": 24289, "2023/12": 24288, "2023/13": None})


def test_basis_normalisation(check):
    consolidated = dict.fromkeys(
        ["연결", "IFRS연결", "IFRS 연결", "GAAP(연결)"], "연결"
    )
    separate = dict.fromkeys(["별도", "개별", "IFRS(별도)", "GAAP 개별"], "개별")
    check(
        plain_basis,
        consolidated
        | separate
        | dict.fromkeys(["K-IFRS연결", "GAAP별도", " 연결", None]),
    )


def test_elements_end_at_matching_end_tag(check):
    nested = "<div>" * 500 + "1" + "</div>" * 500
    check(
        lambda x: regexp_replace(html.first(html.markup(x), "#a"), r" @-?\d+", ""),
        {
            "<div id=a><div>1</div>2</div>3": "<div>1</div>2",
            "<SPAN title='id=a'>1</SPAN><h3 ID = 'a'></H3>": "",
            '<div id="ab">1</div><div data-id="a">2</div><div id="A">3</div>': None,
            "<div id='a'>never closed": "never closed",
            f"{nested}<div id=a>{nested}2</DIV>3": f"{nested}2",
            f"<div title='{'x' * 100_000}' id=a>1</div>2": "1",
            f"<div {'x=1 ' * 50_000} id=a>1</div>2": "1",
            "</div></div><div id=a><b>1<span>2</div>3": "<b>1<span>2",
            "<i title='<p id=a>'></i><div id=a><i title='</div>'>1</i></div>2": "<i title='&lt;/div&gt;'>1</i>",
            "<td id=a><table><td>1</td></table>2<td>3": "<table><td>1</td></table>2",
            "": None,
        },
    )


def test_tokeniser_keeps_opening_angle_bracket_only_at_tag_start(check):
    check(
        tokenised,
        {
            '<a title="<em>tip</em>" id=x>1</a>': '<a title="&lt;em&gt;tip&lt;/em&gt;" id=x>1</a>',
            "<a title='a <!-- b'>1</a><!-- <a title=' -->2": "<a title='a &lt;!-- b'>1</a>2",
            '<a title="<script>">1</a>': '<a title="&lt;script&gt;">1</a>',
            '<SCRIPT src="</script>">"<!--"</script >1<style>a>b{}</style>': "1",
            "<!-- <script> -->1<!-->2<!DOCTYPE html><?xml?>3<!-- open": "123",
            "<textarea title='>'><td><!--</textarea><td>": "<textarea title='&gt;'>&lt;td&gt;&lt;!--</textarea><td>",
            "<title>open <b>1</b><styled>2</styled>": "<title>open <b>1</b><styled>2</styled>",
            "1 < 2 <3 <a x=<b>": "1 &lt; 2 &lt;3 <a x=&lt;b>",
            "": "",
            None: None,
        },
    )


def test_handles_omitted_end_tags(check):
    check(
        lambda x: html.texts(html.children(html.markup(x), "td")),
        {"<th>a<td>1<td><b>2<td>3</tr>": ["1", "2", "3"]},
    )
    check(
        lambda x: html.texts(html.every(html.markup(x), "li")),
        {"<ul><li>a<li>b<ol><li>c</ol></ul>d": ["a", "bc", "c"]},
    )


def test_html_text_extraction(check):
    cases = {
        "a<!-- <b> -->b<style>p{}</style>": "ab",
        "&nbsp;&lt;i&gt; R&D&#33;": "<i> R&D!",
    }
    cases |= {
        "R&amp;D &#1114112; &#x41;": "R&D \ufffd A",
        "&lpar;E&rpar; 5&percnt; &amp;lpar;": "(E) 5% &lpar;",
    }
    cases |= {
        "a&nbsp b&#150;&unknown; &": "a\xa0 b–&unknown; &",
        "&LT;b&GT;": "<b>",
        "null": "null",
        None: None,
    }
    check(lambda x: html.text(html.markup(x)), cases)


def test_html_attribute_extraction(check):
    cases = {
        "<a x='>' href='/q?a=1&amp;b=2'>": "/q?a=1&b=2",
        "<a href=/q>": "/q",
        "<a>1</a><a href=x>": None,
    }
    cases |= {"<a href='<b>'>": "<b>"}
    check(lambda x: html.get_attribute(html.markup(x), "a", "href"), cases)


def test_parses_large_pages_without_truncation(check):
    page = (
        "<div id=a><table><tbody>"
        + "<tr><td><div>1</div></td></tr>" * 100_000
        + "</tbody></table></div>"
    )
    check(
        lambda x: size(
            html.children(html.first(html.first(html.markup(x), "#a"), "tbody"), "tr")
        ),
        {page: 100_000},
    )


def test_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="selector"):
        html.first("x", "div > p")
