"""Test the less obvious business rules on datasets small enough to verify by hand."""

import pytest

from issuerbook.jobs import companies as company_jobs
from issuerbook.jobs import financials, quality, research
from tests.helpers import at, cell, companies, write_landing, values


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the given raw rows. Company A is listed and tracked by default."""

    def run_job(job, options=None, **tables):
        landing_dir = write_landing(
            tmp_path_factory.mktemp("rules") / "landing", **companies("A") | tables
        )
        return job(spark, landing_dir, **options or {})

    return run_job


def make_consolidated_basis_cell() -> dict:
    return cell("earnings", "A", 1, "매출액", "1", "2024.12", basis="IFRS연결")


def product(
    feed: str,
    day: int,
    line_no: int,
    name: str,
    value_text: str,
    date_text: str,
    **overrides,
) -> dict:
    fields = {
        "line_no": line_no,
        "product": name,
        "date_text": date_text,
        "value_text": value_text,
    }
    return {
        "feed": feed,
        "code": "A",
        "fetched_at": at(day),
        "basis": "연결",
        **fields,
        **overrides,
    }


def test_industry_codes_are_zero_padded_without_truncation(run):
    # The long run of zeros is a synthetic case: a backtracking regex would take minutes on it.
    padded_codes = {
        " 7.0": "000007",
        "000": "000000",
        "001234567": "1234567",
        "7.5": None,
        "0" * 200_000 + "x": None,
    }
    company_tables = companies(*"01234")
    for row in company_tables["listing_sheets"]:
        row["industry_code"] = list(padded_codes)[int(row["code"])]
    listing_df = run(company_jobs.listing_master, **company_tables)
    assert values(listing_df, "code", "industry_code") == list(
        zip("01234", padded_codes.values())
    )


def test_prior_year_value_is_averaged_with_originally_reported_value(run):
    cells = [
        make_consolidated_basis_cell(),
        cell("ratio", "A", 1, "매출액", "4", "2023/12", basis="IFRS(연결)"),
        cell("ratio", "A", 1, "└\xa0매출액 (-1Y)", "6", "2024/12", basis="IFRS(연결)"),
        cell("ratio", "A", 1, "매출액", "100", "2023/12", basis="IFRS(별도)"),
    ]
    assert values(
        run(financials.ratio_series, fact_cells=cells), "date_text", "revenue"
    ) == [("2023/12", 5)]
    assert values(
        run(quality.ratio_conflicts, fact_cells=cells), "min_value", "max_value"
    ) == [(4, 6)]


@pytest.mark.parametrize(
    ("fiscal_month", "kept"),
    [
        ("12월", ["22년03월", "23년12월"]),
        ("06월", ["22년03월", "24년06월"]),
        (None, ["22년03월"]),
    ],
)
def test_fiscal_month_filter_applies_only_to_latest_two_years(run, fiscal_month, kept):
    cells = [
        cell("indicator", "A", 1, "PER (배)", "1", date_text)
        for date_text in ("22년03월", "23년12월", "24년06월")
    ]
    series_df = run(
        financials.indicator_series,
        fact_cells=cells,
        **companies("A", fiscal_month=fiscal_month),
    )
    assert values(series_df, "date_text") == [(date_text,) for date_text in kept]


def test_forecast_requires_an_actual_of_the_same_period_type(run):
    cells = [
        cell("earnings", "A", 1, "매출액", "1", "2021.12"),
        cell("earnings", "A", 1, "매출액", "2", "2024.12"),
        cell("earnings", "A", 1, "매출액", "3", "2025.12(E)"),
        cell("earnings", "A", 1, "매출액", "4", "2025.03(E)", period="분기"),
        cell("earnings", "B", 1, "매출액", "5", "2025.12(E)"),
    ]
    latest_df = run(financials.earnings_latest, fact_cells=cells, **companies("A", "B"))
    assert values(
        latest_df, "revenue_ly", "revenue_y", "revenue_y_e", "revenue_q_e"
    ) == [(1, 2, 3, None)]


def test_sales_mix_excludes_lines_after_subtotal(run):
    names = ["valves", "기타(계)", "scrap"]
    cells = [
        product("sales_mix", 2, line_no, name, "40", "2024/12")
        for line_no, name in enumerate(names)
    ]
    cells += [
        product("sales_mix", 2, 0, "valves", "99", "2023/12"),
        product("sales_mix", 1, 5, "film", "7", "2022/12"),
    ]
    mix_df = run(financials.sales_mix, product_cells=cells)
    assert values(mix_df, "product", "share") == [("film", 0.07), ("valves", 0.4)]


@pytest.mark.parametrize(
    ("texts", "keep_equal_values", "expected"),
    [
        (["50", "50"], False, [("2024-12", 0.5)]),
        (["50", "50"], True, [("2023-12", 0.5), ("2024-12", 0.5)]),
        (["50", " "], False, [("2023-12", 0.5)]),
        ([None, " "], False, [("2024-12", 0)]),
    ],
)
def test_equal_and_blank_export_shares(run, texts, keep_equal_values, expected):
    dates = ("2023/12", "2024/12")
    cells = [
        product("export", 1, 0, "film", *value_and_date, channel="수출")
        for value_and_date in zip(texts, dates)
    ]
    options = {"keep_equal_values": keep_equal_values}
    mix_df = run(
        financials.export_domestic_mix,
        options,
        product_cells=cells,
        fact_cells=[make_consolidated_basis_cell()],
    )
    assert values(mix_df, "date_text", "export_share") == expected


@pytest.mark.parametrize(
    ("averaged", "expected"), [(False, (0.15, 5, 1.5, 4)), (True, (0.15, 5, 1.5, 3))]
)
def test_roe_formula_is_parsed_into_factors(run, averaged, expected):
    formulas = [
        "15.0%=(5.0%)*(1.50)*(2.00)",
        "15.0%=(5.0%)*(1.50)*(2.00)",
        "(-)=(N/A)* (1.5) *(4)",
        "9%=(9%)",
    ]
    cells = [
        cell("summary", "A", day, "ROE = ROS * S/A * A/E", text)
        for day, text in enumerate(formulas, start=1)
    ]
    factors_df = run(
        financials.roe_decomposition, {"averaged": averaged}, fact_cells=cells
    )
    assert values(factors_df, "roe_r", "ros_r", "sa_r", "ae_r") == [expected]


def test_bullets_are_parsed_into_names_and_details(run):
    content = "▷ steel: 40% ▷ copper(30%) ▷ x"
    texts = [
        {
            "feed": "description",
            "code": "A",
            "fetched_at": at(1),
            "label": "원재료",
            "content": content,
        }
    ]
    pieces_df = run(company_jobs.description_pieces, company_texts=texts)
    details_df = run(company_jobs.description_details, company_texts=texts)
    assert values(pieces_df, "piece_no", "piece") == [
        (1, "steel: 40%"),
        (2, "copper(30%)"),
        (3, "x"),
    ]
    assert values(details_df, "item_name", "detail") == [
        ("copper", "30%)"),
        ("steel", "40%"),
    ]


def test_reverting_to_earlier_value_creates_new_version(run):
    fetches = [
        (1, 9, "1,000"),
        (1, 9, "7"),
        (1, 10, "1000"),
        (1, 11, "2"),
        (1, 12, "2"),
        (2, 9, "2"),
        (3, 9, "1000"),
    ]
    cells = [
        cell("statement", "A", 1, "자산", text, "2024/12", fetched_at=at(*time))
        for *time, text in fetches
    ]
    assert values(
        run(quality.statement_versions, fact_cells=cells),
        "version_no",
        "value",
        "valid_to",
    ) == [
        (1, 1000, at(1, 11)),
        (2, 2, at(3)),
        (3, 1000, None),
    ]
    daily_stats = values(
        run(quality.merge_statistics, fact_cells=cells),
        "fetch_day",
        "inserted",
        "changed",
        "unchanged",
    )
    assert [counts for _, *counts in daily_stats] == [[1, 1, 2], [0, 0, 1], [0, 1, 0]]


def test_quarterly_growth_uses_calendar_offsets(run):
    revenues = {
        "2023/12": "10",
        "2024/03": "1",
        "2024/06": "2",
        "2024/09": "3",
        "2024/12": "20",
        "2025/06": "5",
    }
    cells = [
        cell("statement", "A", 1, "매출액", text, month, period="분기")
        for month, text in revenues.items()
    ]
    growth_df = run(
        research.quarterly_growth, fact_cells=[*cells, make_consolidated_basis_cell()]
    )
    assert values(growth_df, "date_text", "growth_factor", "trailing_revenue")[-3:] == [
        ("2024/09", None, 16),
        ("2024/12", 2, 26),
        ("2025/06", 2.5, None),
    ]


def test_latest_earnings_include_date_and_basis_of_each_figure(run):
    reports = [
        ("A", "2024.12", "IFRS연결"),
        ("A", "2024.12", "IFRS별도"),
        ("A", "2023.12", "IFRS연결"),
    ]
    reports += [
        ("B", "2025.12(E)", "IFRS연결"),
        ("B", "2024.12", "IFRS연결"),
        ("B", "2021.12", "GAAP연결"),
    ]
    cells = [
        cell("earnings", code, 1, "매출액", "1", date_text, basis=basis)
        for code, date_text, basis in reports
    ]
    latest_df = run(financials.earnings_latest, fact_cells=cells, **companies("A", "B"))
    label_columns = (
        "date_text_y",
        "basis_header_y",
        "date_text_ly",
        "basis_header_ly",
        "date_text_y_e",
    )
    assert values(latest_df, "company_key", *label_columns) == [
        ("KOSPIA", "2024.12", "IFRS연결", "2024.12", "IFRS별도", None),
        ("KOSPIB", "2024.12", "IFRS연결", "2021.12", "GAAP연결", "2025.12"),
    ]
