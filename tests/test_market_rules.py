"""Tests for stock splits, the daily panel, the backtest and supply links. Expected values are calculated by hand."""

from datetime import date, timedelta

import pytest

from issuerbook.jobs import research
from tests.helpers import at, companies, write_landing, values


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_price_bar(
    code: str, fetch_offset: int, day_offset: int, close_price: float | None
) -> dict:
    return {
        "code": code,
        "run_name": "r",
        "fetched_at": at(1) + timedelta(fetch_offset),
        "trade_date": day(day_offset),
        "close_price": close_price,
    }


def line(folder: str, text: str, file_name: str = "data.csv") -> dict:
    return {
        "folder": folder,
        "file_name": file_name,
        "fetched_at": at(1),
        "line_no": 1,
        "line": text,
    }


def valuation(code: str, day_offset: int, per: float, name: str = "name") -> dict:
    return line(
        "valuation", f"{day(day_offset):%Y/%m/%d},{code},{name},-,1,1,{per},1,-,1,1,1,1"
    )


def test_backtest_buys_after_valuation_date_and_assigns_ties_to_same_quintile(
    spark, tmp_path
):
    ratios = {"A": 5, "B": 5.0000001, "C": 9, "D": 12, "E": -3}
    last_closes = {"A": 300, "C": 100}
    bars = [
        make_price_bar(code, 0, n, {0: 1, 21: last_close}.get(n, 100))
        for code, last_close in last_closes.items()
        for n in range(22)
    ]
    bars += [make_price_bar("B", 0, n, 100) for n in range(21)]
    lines = [valuation(code, 0, per) for code, per in ratios.items()]
    quintiles_df = research.value_backtest(
        spark,
        write_landing(
            tmp_path / "landing",
            price_runs=bars,
            download_lines=lines,
            **companies(*ratios),
        ),
    )
    assert values(
        quintiles_df,
        "measure",
        "quintile",
        "companies",
        "priced",
        "mean_growth",
        "relative_growth",
    ) == [
        ("per", 1, 2, 1, 3, 1.5),
        ("per", 3, 1, 1, 1, 0.5),
        ("per", 4, 1, 0, None, None),
    ]


def test_supply_links_exclude_company_self_matches(spark, tmp_path):
    descriptions = [
        ("A", "주요제품", "▷ steel ▷ steel ▷ wire"),
        ("A", "원재료", "▷ steel"),
        ("B", "원재료", "▷ wire ▷ steel ▷ Steel"),
    ]
    descriptions += [("C", "원재료", "▷ wire"), ("D", "주요제품", "▷ wire")]
    texts = [
        {
            "feed": "description",
            "fetched_at": at(1),
            "code": code,
            "label": label,
            "content": content,
        }
        for code, label, content in descriptions
    ]
    members = [
        {"kind": "industry", "code": code, "group_name": name}
        for code, name in [("A", "mills"), ("A", "cars"), ("B", "cars"), ("C", "cars")]
    ]
    landing_dir = write_landing(
        tmp_path / "landing",
        company_texts=texts,
        group_members=members,
        **companies(*"ABCD"),
    )
    assert sorted(
        map(tuple, research.industry_supply_links(spark, landing_dir).collect())
    ) == [
        ("cars", "cars", 3, 2, 1, 2, "wire"),
        ("mills", "cars", 3, 2, 1, 2, "wire"),
    ]
