"""Builders for minimal synthetic HTML pages used in tests."""

from tests.helpers import at


def page(kind: str, code: str | None, day: int, body: str, **columns) -> dict:
    return {
        "kind": kind,
        "code": code,
        "fetched_at": at(day),
        "url": kind,
        "html": f"<html>{body}</html>",
        **columns,
    }


def grid(
    headers: list[str], row_label: str, values: list[str], header_class: str = ""
) -> str:
    header_cells = "".join(f"<th>{text}</th>" for text in headers)
    data_cells = "".join(f"<td>{text}</td>" for text in values)
    body = f"<tbody><tr><th>{row_label}</th>{data_cells}</tr></tbody>"
    return f"<table><thead><tr class='{header_class}'>{header_cells}</tr></thead>{body}</table>"


def earnings_page(code: str, day: int, revenue: str, basis: str = "IFRS연결") -> dict:
    headers = ["", "", "", "2024.12", "2025.12(E)", "2025.03(E)", *[basis] * 3]
    return page(
        "quote",
        code,
        day,
        f"<div class=cop_analysis>{grid(headers, '매출액', [revenue])}</div>",
    )


def ratio_page(code: str, day: int, debt_ratio: str) -> dict:
    return page(
        "ratio",
        code,
        day,
        f"<div class=um_table>{grid(['연결', '2024/12'], '부채비율', [debt_ratio])}</div>",
    )


def industry_ratio_page(code: str, day: int, ratio_text: str) -> dict:
    return page(
        "quote", code, day, f"<div id=tab_con1><em>{ratio_text}</em><em>+1%</em></div>"
    )


def description_page(
    code: str, day: int, topics: dict[str, str], before: str = "", attributes: str = ""
) -> dict:
    rows = "".join(
        f"<tr><th>{topic}</th><td>{content}</td></tr>"
        for topic, content in topics.items()
    )
    return page(
        "description",
        code,
        day,
        f"<div {attributes} class='ainfo_com'>{before}<table>{rows}</table></div>",
    )


def profile_page(code: str, day: int, headline: str, revenue: str = "-") -> dict:
    summary = (
        f"<span id=bizSummaryDate>[today]</span><h3 id=bizSummaryHeader>{headline}</h3>"
    )
    summary += "<ul id=bizSummaryContent><li>a<li>b</ul>"
    highlights = grid(["2024/12"], "매출액", [revenue], header_class="td_gapcolor2")
    return page("main", code, day, f"{summary}<div id=highlight_D_Y>{highlights}</div>")
