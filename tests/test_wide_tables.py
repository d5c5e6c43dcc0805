"""Tests for wide tables with data-dependent schemas."""

import random
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from issuerbook.jobs import financials, quality, wide
from issuerbook.jobs.companies import company_overview
from issuerbook.plans.financials import dynamic
from issuerbook.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    cell,
    companies,
    data_files,
    write_landing,
    collect_rows,
    run_spec_query,
    values,
)


def test_known_items_match_fixed_schema_tables(spark, samples, warehouse):
    landing = str(samples / "sf0.01")
    wide.publish_dynamic_wide_tables(spark, landing, warehouse)
    for table, query_name, column_mapping in [
        (
            "wide_ratios",
            "ratio_series",
            {"roe": "ROE", "annualized_income": "순이익 (연율화)"},
        ),
        (
            "wide_earnings",
            "earnings_series",
            {"eps": "EPS", "payout_ratio": "배당성향", "roe": "ROE"},
        ),
        (
            "wide_invest",
            "invest_series",
            {"dividends": "배당금 (억원)", "payout_ratio": "배당성향 (현금,%)"},
        ),
        (
            "wide_highlights",
            "financial_highlights",
            {"debt_ratio": "부채비율", "per": "PER"},
        ),
        (
            "wide_latest",
            "ratio_latest",
            {"roe_year_ago": "ROE _전년분기", "revenue_ytd": "매출액 _분기누적"},
        ),
        (
            "wide_latest",
            "earnings_latest",
            {"net_margin_y": "순이익률_Y", "revenue_q_e": "매출액_Q (E)"},
        ),
        (
            "wide_latest",
            "long_term_indicators",
            {"roe_last_y": "ROE_최근Y", "bps_last_q": "BPS (지분법)_최근Q"},
        ),
    ]:
        wide_df = Warehouse(spark, warehouse).read(table)
        actual_df = wide_df.select(
            "company_key",
            *(
                col(f"`{wide_column}`").alias(name)
                for name, wide_column in column_mapping.items()
            ),
        )
        expected_rows = [
            row
            for row in run_spec_query(query_name, landing)
            if any(row[name] is not None for name in column_mapping)
        ]
        assert_same_rows(
            actual_df.dropna(thresh=2),
            [{name: row[name] for name in actual_df.columns} for row in expected_rows],
        )


def test_unknown_items_become_columns(spark, tmp_path, warehouse):
    # Synthetic items that cover column-naming edge cases.
    items = ["예대율", "이익률(연율화)", "a.b`c", "roe", "ROE", "period"]
    cells = [cell("ratio", "A", 1, item, "50", "2024/12") for item in items]
    cells += [
        cell("earnings", "A", 1, item, "7", "2024.12")
        for item in ("EPS(원)", "EPS(달러)")
    ]
    cells.append(cell("earnings", "untracked", 1, "PER(배)", "7", "2024.12"))
    landing = write_landing(tmp_path / "landing", fact_cells=cells, **companies("A"))
    latest_df = wide.publish_dynamic_wide_tables(spark, landing, warehouse)

    (ratios,) = collect_rows(
        Warehouse(spark, warehouse)
        .read("wide_ratios")
        .drop("company_key", "date_text", "basis")
    )
    assert ratios.pop("period") == "연간"
    assert ratios == {
        "예대율": 0.5,
        "이익률 (연율화)": 50,
        "a.b`c": 50,
        "roe": 50,
        "ROE #5": 0.5,
        "period #6": 50,
    }
    assert [name for name in latest_df.columns if "분기누적" not in name] == [
        "company_key",
        "EPS_Y",
        "EPS (달러)_Y",
    ]


def test_thousands_of_items_are_split_across_tables(spark, tmp_path, warehouse):
    expected = {f"item {i}": i for i in range(2001)}
    cells = [
        cell("earnings", "A", 1, item, str(value), "2024.12")
        for item, value in expected.items()
    ]
    landing = write_landing(tmp_path / "many", fact_cells=cells, **companies("A"))
    (latest_row,) = collect_rows(
        wide.publish_dynamic_wide_tables(spark, landing, warehouse)
    )
    assert latest_row == {"company_key": "KOSPIA"} | {
        f"{item}_Y": value for item, value in expected.items()
    }

    def read_published_items() -> dict:
        store = Warehouse(spark, warehouse)
        rows = [
            row
            for name in store.tables()
            if name.startswith("wide_earnings")
            for row in collect_rows(store.read(name))
        ]
        assert all(len(row) < 1.2 * dynamic.ITEMS_PER_TABLE for row in rows)
        return {
            name: value
            for row in rows
            for name, value in row.items()
            if name.startswith("item")
        }

    assert read_published_items() == expected
    wide.publish_dynamic_wide_tables(
        spark,
        write_landing(tmp_path / "few", fact_cells=cells[:1], **companies("A")),
        warehouse,
    )
    assert read_published_items() == {"item 0": 0}


def test_indicators_with_same_first_word_get_separate_columns(
    spark, tmp_path, warehouse, writes
):
    cells = [
        cell("indicator", "A", 1, item, value, "24년12월")
        for item, value in [("주당 배당금", "100"), ("주당 매출액", "9000")]
    ]
    landing = write_landing(tmp_path / "landing", fact_cells=cells, **companies("A"))
    financials.indicator_tables_update(spark, landing, warehouse)
    writes.clear()
    latest_df = wide.publish_dynamic_wide_tables(spark, landing, warehouse)
    assert collect_rows(latest_df) == [
        {"company_key": "KOSPIA", "주당 매출액_최근Y": 9000, "주당배당금_최근Y": 100}
    ]
    pivoted_tables = [
        Path(path).parts[-3] for path, plan in writes if "주당 매출액" in plan
    ]
    assert sorted(pivoted_tables) == ["wide_indicators", "wide_latest"]


def test_item_directory_maps_every_sample_item_to_its_table_and_column(
    spark, samples, warehouse
):
    landing = str(samples / "sf0.01")
    directory_df = wide.item_directory(spark, landing, warehouse)
    store = Warehouse(spark, warehouse)
    assert_same_rows(
        directory_df.drop("table_name", "column_name"),
        run_spec_query("numbered_items", landing),
    )
    locations = values(directory_df, "table_name", "column_name")
    assert len({(table, column.casefold()) for table, column in locations}) == len(
        locations
    )
    for table in {table for table, _ in locations}:
        published_columns = set(store.read(table).columns) - set(dynamic.ROW_COLUMNS)
        assert published_columns and published_columns <= {
            column for item_table, column in locations if item_table == table
        }


def test_new_items_preserve_existing_columns_and_replay_is_idempotent(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(dynamic, "ITEMS_PER_TABLE", 3)
    # Synthetic items. Those in the second batch sort first, were fetched earlier, and collide with existing names.
    first_batch = [("A", "PER(배)"), ("untracked", "zeta"), ("A", "EPS(원)")]
    second_batch = [
        ("A", "EPS"),
        ("A", "EPS #4"),
        ("A", " "),
        ("A", "Per(x)"),
        ("A", "zeta"),
        ("B", "PER(배)"),
    ]
    cells = [
        cell("earnings", code, 9 - i, item, str(i), f"{2001 + i}.12", row_id=i)
        for i, (code, item) in enumerate(first_batch + second_batch)
    ]
    company_tables = companies("A")
    columns = ("position", "item", "table_name", "column_name", "codes")
    initial_df = wide.item_directory(
        spark,
        write_landing(tmp_path / "first", fact_cells=cells[:3], **company_tables),
        warehouse,
    )
    assert Warehouse(spark, warehouse).read("wide_earnings").drop(
        *dynamic.ROW_COLUMNS
    ).columns == ["PER", "EPS"]

    second_landing = write_landing(
        tmp_path / "later", fact_cells=cells[3:], **company_tables
    )
    updated_rows = values(
        wide.item_directory(spark, second_landing, warehouse), *columns
    )
    assert [row[:-1] for row in updated_rows[:3]] == values(initial_df, *columns[:-1])
    assert updated_rows == [
        (1, "PER(배)", "wide_earnings", "PER", 2),
        (2, "zeta", "wide_earnings", "zeta", 2),
        (3, "EPS(원)", "wide_earnings", "EPS", 1),
        (4, "EPS", "wide_earnings_2", "EPS #4", 1),
        (5, "EPS #4", "wide_earnings_2", "EPS #4 #5", 1),
        (6, " ", "wide_earnings_2", "#6", 1),
        (7, "Per(x)", "wide_earnings_3", "Per (x)", 1),
    ]
    store = Warehouse(spark, warehouse)
    assert values(store.read("wide_earnings"), "PER", "zeta", "EPS") == [
        (None, None, 2),
        (None, 7, None),
        (0, None, None),
    ]
    assert values(store.read("wide_earnings_3"), "Per (x)") == [(6,)]

    files_before = data_files(warehouse)
    assert (
        values(wide.item_directory(spark, second_landing, warehouse), *columns)
        == updated_rows
    )
    assert data_files(warehouse) == files_before


def test_earnings_slices_drop_all_null_columns(spark, tmp_path, warehouse):
    cells = [
        cell("earnings", "A", 1, "매출액", "0", "2024.12"),
        cell("earnings", "A", 1, "EPS(원)", "3", "2025.12(E)"),
    ]
    cells += [
        cell("earnings", "A", 1, "매출액", "5", "2024.12", period=f"junk {i}")
        for i in range(50)
    ]
    quality.empty_column_report(
        spark,
        write_landing(tmp_path / "landing", fact_cells=cells, **companies("A")),
        warehouse,
    )
    store = Warehouse(spark, warehouse)
    actuals_df = store.read("earnings_annual_actuals")
    forecasts_df = store.read("earnings_annual_forecasts")
    assert [name for name, dtype in actuals_df.dtypes if dtype == "double"] == [
        "revenue"
    ]
    assert [name for name, dtype in forecasts_df.dtypes if dtype == "double"] == ["eps"]
    assert len(store.tables()) == 5
    assert (
        values(store.read("earnings_other_periods"), "measure", "value")
        == [("revenue", 5)] * 50
    )


def test_overview_dictionary_encodes_large_industry_company_list(
    spark, tmp_path, warehouse
):
    codes = [f"{i:06d}" for i in range(200)]
    rng = random.Random(10)
    company_tables = companies(*codes)
    for row in company_tables["listing_sheets"]:
        # Use long synthetic names so that even a short company list exceeds Parquet's default dictionary size.
        row |= {"industry": "all", "name": rng.randbytes(3000).hex()}
    filings = [
        {"corp_code": code, "stock_code": code, "status": "000", "induty_code": "123"}
        for code in codes
    ]
    overview_df = company_overview(
        spark,
        write_landing(tmp_path / "landing", filings=filings, **company_tables),
        warehouse,
    )
    assert overview_df.agg(F.sum(length("industry_companies"))).first()[0] == 200 * (
        200 * 6002 - 2
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(warehouse, "company_overview").rglob("*.parquet")
        )
        < 20e6
    )
