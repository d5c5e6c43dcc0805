"""Slow, simple DOM-based reference parsers used to verify the Spark HTML expressions."""

import re
from html.parser import HTMLParser
from urllib.parse import parse_qs, urlparse

WHITESPACE_CHARS = " \t\r\n\xa0"
BASES = {"D": "연결", "B": "별도"}
PERIODS = {"Y": "연간", "Q": "분기"}


class Element:
    def __init__(self, tag="", attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.content = []

    def __bool__(self):
        return bool(self.tag)

    def children(self, tag=None):
        return [
            node
            for node in self.content
            if isinstance(node, Element) and tag in (None, node.tag)
        ]

    def every(self, selector):
        return [
            match
            for child in self.children()
            for match in [child] * child.fits(selector) + child.every(selector)
        ]

    def first(self, selector):
        return next(iter(self.every(selector)), Element())

    def fits(self, selector):
        if selector.startswith("#"):
            return self.attributes.get("id") == selector[1:]
        tag, _, name = selector.partition(".")
        return self.tag == tag and (
            not name or name in (self.attributes.get("class") or "").split()
        )

    def raw_text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            node if isinstance(node, str) else node.raw_text() for node in self.content
        )

    @property
    def text(self):
        return self.raw_text().strip(WHITESPACE_CHARS)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element("root")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        element = Element(tag, attributes, self.open)
        self.open.content.append(element)
        if tag not in ("br", "meta", "img", "hr", "input"):
            self.open = element

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        self.open = element.parent if element else self.open

    def handle_data(self, data):
        self.open.content.append(data)


def whole(pages, *kinds, needs_code=True):
    for page in pages:
        if (
            page["kind"] in kinds
            and (page["html"] or "").endswith("</html>")
            and (page["code"] or not needs_code)
        ):
            yield page, {
                name: page[name] for name in ("page_id", "code", "fetched_at")
            }, TreeBuilder(page["html"]).root


def headers(element, row="thead"):
    return [th.text for th in element.first("table").first(row).every("th")]


def body_rows(element):
    return [
        row
        for body in element.first("table").children("tbody")
        for row in body.children("tr")
    ]


def extract_data_rows(element):
    rows = [(row.children("th"), row.children("td")) for row in body_rows(element)]
    return [(labels[0], cells) for labels, cells in rows if labels and cells]


def cells(rows, dates, name=lambda label: label.text):
    return [
        {
            "item_order": item_order,
            "column_no": column_no,
            "item": name(label),
            "date_text": date,
            "value_text": cell.text,
        }
        for item_order, (label, row) in enumerate(rows)
        for column_no, (date, cell) in enumerate(zip(dates, row))
    ]


def account(label):
    return label.text.replace("계산에 참여한 계정 펼치기", "").strip(WHITESPACE_CHARS)


def page_statement_cells(pages):
    statements = {
        "divSonik": "손익계산서",
        "divDaecha": "재무상태표",
        "divCash": "현금흐름표",
    }
    for page, metadata, root in whole(pages, "statement"):
        basis = BASES.get(parse_qs(urlparse(page["url"]).query).get("report", [""])[0])
        for prefix, statement in statements.items():
            for period_code, period in PERIODS.items():
                table = root.first(f"#{prefix}{period_code}")
                header_pairs = list(zip(headers(table), headers(table)[1:]))
                if not basis or any(
                    curr == "전년동기" and not re.match("[0-9]{4}", prev)
                    for prev, curr in header_pairs
                ):
                    continue
                dates = [
                    f"{int(prev[:4]) - 1}/{prev[-2:]}" if curr == "전년동기" else curr
                    for prev, curr in header_pairs
                ]
                for cell in cells(extract_data_rows(table)[:-1], dates, account):
                    if cell["date_text"] != "전년동기(%)":
                        yield {
                            **metadata,
                            "basis": basis,
                            "period": period,
                            "statement": statement,
                            **cell,
                        }


def page_ratio_cells(pages):
    for _, metadata, root in whole(pages, "ratio"):
        for period, table in zip(PERIODS.values(), root.every("div.um_table")):
            for cell in cells(extract_data_rows(table), headers(table)[1:], account):
                yield {**metadata, "basis": headers(table)[0], "period": period, **cell}


def page_invest_cells(pages):
    for _, metadata, root in whole(pages, "invest"):
        table = root.first("div.um_table")
        for cell in cells(
            extract_data_rows(table),
            headers(table)[1:],
            lambda label: (label.first("dt") or label).text,
        ):
            yield {**metadata, "basis": headers(table)[0], **cell}


def page_highlight_cells(pages):
    def parse_item_name(label):
        return (
            "".join(label.text.partition(")")[:2])
            if label.text.count("(") > 1
            else label.text
        )

    for _, metadata, root in whole(pages, "main"):
        for basis_code, basis in BASES.items():
            for period_code, period in PERIODS.items():
                table = root.first(f"#highlight_{basis_code}_{period_code}")
                dates = [
                    date.split("추정치")[-1].strip(WHITESPACE_CHARS)
                    for date in headers(table, "tr.td_gapcolor2")
                ]
                for cell in cells(extract_data_rows(table), dates, parse_item_name):
                    yield {**metadata, "basis": basis, "period": period, **cell}


def page_cost_cells(pages):
    for _, metadata, root in whole(pages, "corp"):
        for basis_code, basis in BASES.items():
            for suffix, item in {"01": "판관비율", "02": "매출원가율"}.items():
                table = root.first(f"#panguan{basis_code}_{suffix}")
                for cell in cells(extract_data_rows(table)[:1], headers(table)[1:]):
                    del cell["item"], cell["item_order"]
                    yield {**metadata, "basis": basis, "item": item, **cell}


def page_earnings_cells(pages):
    for _, metadata, root in whole(pages, "quote"):
        table = root.first("div.cop_analysis")
        column_headers = headers(table)[3:]
        section_ends = [
            index + 1 for index, header in enumerate(column_headers) if "(E)" in header
        ]
        if len(section_ends) < 2:
            continue
        basis_by_column = dict(enumerate(column_headers[section_ends[1] :]))
        for cell in cells(extract_data_rows(table), column_headers[: section_ends[1]]):
            period = "연간" if cell["column_no"] < section_ends[0] else "분기"
            yield {
                **metadata,
                "basis": basis_by_column.get(cell["column_no"]),
                "period": period,
                **cell,
            }


def page_indicator_cells(pages):
    for _, metadata, root in whole(pages, "indicator"):
        for container, period in {
            "indexTable1": "연환산",
            "indexTable2": "연간",
            "indexTable3": "분기",
        }.items():
            table = root.first(f"#{container}")
            for cell in cells(
                extract_data_rows(table),
                [date.replace(".", "년") for date in headers(table)[1:]],
            ):
                if cell["value_text"] != "N/A":
                    yield {
                        **metadata,
                        "container": container,
                        "feed": "indicator",
                        "period": period,
                        **cell,
                    }
        for container, feed in {
            "item-data2": "five_year",
            "item-data1": "summary",
        }.items():
            panel = root.first(f"div.{container}")
            for cell in cells(
                [(th, [td]) for th, td in zip(panel.every("th"), panel.every("td"))],
                [None],
            ):
                yield {
                    **metadata,
                    "container": container,
                    "feed": feed,
                    "period": None,
                    **cell,
                }


def page_product_cells(pages):
    for _, metadata, root in whole(pages, "corp"):
        left, right = (
            root.first("#divProduct").first(f"div.ul_col2_{side}") for side in "lr"
        )
        for feed, table, dates in (
            ("sales_mix", left, headers(left)[1:]),
            ("market_share", right, [None]),
        ):
            for cell in cells(
                extract_data_rows(table),
                dates,
                lambda label: label.text.replace("\xa0", " "),
            ):
                column_names = (
                    "line_no",
                    "column_no",
                    "product",
                    "date_text",
                    "value_text",
                )
                yield {
                    **metadata,
                    "feed": feed,
                    **dict(zip(column_names, cell.values())),
                }


def page_export_cells(pages):
    for _, metadata, root in whole(pages, "corp"):
        for basis_code, basis in BASES.items():
            table = root.first(f"#corpExport_{basis_code}")
            dates = headers(table, "tr.th2row_f")[2:]
            columns = [
                (column_no, date, channel)
                for column_no, date in enumerate(dates)
                for channel in ("내수", "수출")
            ]
            for line_no, row in enumerate(
                row
                for row in body_rows(table)
                if row.first("td.clf") and row.first("td.l")
            ):
                for (column_no, date, channel), cell in zip(columns, row.every("td.r")):
                    yield {
                        **metadata,
                        "basis": basis,
                        "line_no": line_no,
                        "column_no": column_no,
                        "channel": channel,
                        "sales_type": row.first("td.clf").text,
                        "product": row.first("td.l").text.replace("\xa0", " "),
                        "date_text": date,
                        "value_text": cell.text,
                    }


def page_profiles(pages):
    def extract_text(element):
        return element.text.replace("\xa0", " ")

    for _, metadata, root in whole(pages, "main"):
        date, header = root.first("#bizSummaryDate"), root.first("#bizSummaryHeader")
        paragraphs = root.first("#bizSummaryContent").every("li")
        if date and header and len(paragraphs) >= 2:
            lines = [
                extract_text(root.first(f"span.stxt{suffix}")) for suffix in (2, 1)
            ]
            sectors = {
                line.split(" ")[0]: line.split(" ", 1)[1].strip(WHITESPACE_CHARS)
                for line in lines
                if " " in line
            }
            yield {
                **metadata,
                "as_of_text": extract_text(date)[1:-1],
                "label": extract_text(header),
                "content": " ".join(map(extract_text, paragraphs[:2])),
                **{
                    scheme.lower(): sectors.get(scheme)
                    for scheme in ("KSE", "KOSDAQ", "FICS")
                },
            }


def page_descriptions(pages):
    for _, metadata, root in whole(pages, "description"):
        rows = [
            row
            for row in root.first("div.ainfo_com").every("tr")
            if row.first("th") and row.first("td")
        ]
        for line_no, row in enumerate(rows):
            label, *date = re.split(
                "[\n-]", re.sub("[\t\r]", "", row.first("th").text), maxsplit=1
            )
            as_of = date[0].strip(WHITESPACE_CHARS).replace(".", "/") if date else None
            content = row.first("td").text
            yield {
                **metadata,
                "line_no": line_no,
                "label": label.strip(WHITESPACE_CHARS),
                "as_of_text": as_of,
                "content": content,
            }


def page_quote_texts(pages):
    for _, metadata, root in whole(pages, "quote"):
        texts = [
            re.sub("[,%]", "", em.text).strip(WHITESPACE_CHARS)
            for em in root.first("#tab_con1").every("em")
        ]
        is_number = len(texts) > 1 and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", texts[-2], re.ASCII
        )
        explanation = " ".join(
            p.text for p in root.first("#summary_info").children("p")
        )
        yield {
            **metadata,
            "explanation": explanation,
            "industry_per": float(texts[-2]) if is_number else None,
        }


def extract_raw_industry_ratios(pages):
    for _, metadata, root in whole(pages, "quote"):
        if panel := root.first("#tab_con1"):
            yield {
                **metadata,
                "value_text": "".join(em.text for em in panel.every("em")[-2:-1]),
            }


def page_group_links(pages):
    for page, _, root in whole(pages, "theme_list", "industry_list", needs_code=False):
        rows = root.first("#contentarea_left").every("tr")
        links_per_row = [
            [a for a in row.first("td").every("a") if "href" in a.attributes]
            for row in rows
        ]
        for link_no, (link, *_) in enumerate(filter(None, links_per_row)):
            yield {
                "page_id": page["page_id"],
                "link_no": link_no,
                "group_kind": page["kind"].removesuffix("_list"),
                "group_name": link.text,
                "url": "https://portal.example" + link.attributes["href"],
            }


def page_group_members(pages):
    def extract_text(element):
        return element.text.split("*")[0].strip(WHITESPACE_CHARS)

    links = sorted(
        page_group_links(pages),
        key=lambda link: (link["page_id"], link["link_no"]),
        reverse=True,
    )
    group_name_by_url = {link["url"]: link["group_name"] for link in links}
    for page, _, root in whole(pages, "theme", "industry", needs_code=False):
        notes = (
            dict(enumerate(map(extract_text, root.every("p.info_txt"))))
            if page["kind"] == "theme"
            else {}
        )
        for member_no, member in enumerate(root.every("div.name_area")):
            href = member.first("a").attributes.get("href") or ""
            yield {
                "page_id": page["page_id"],
                "member_no": member_no,
                "group_kind": page["kind"],
                "group_name": group_name_by_url.get(page["url"]),
                "group_note": notes.get(0),
                "code": href.split("=")[-1] if "=" in href else None,
                "name": extract_text(member),
                "note": notes.get(member_no + 1),
            }
