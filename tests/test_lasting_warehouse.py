"""Tests for incremental refreshes of a persistent warehouse. Expected values are calculated by hand."""

import pytest

from issuerbook.jobs import financials, refresh
from issuerbook.jobs.run import Run
from issuerbook.jobs.upkeep import _DERIVED_TABLES
from issuerbook.sources.warehouse import Warehouse
from issuerbook.vocabulary import TOPICS
from tests.helpers import assert_same_rows, at, cell, companies, write_landing, values
from tests.made_up_pages import (
    description_page,
    earnings_page,
    industry_ratio_page,
    page,
    profile_page,
    ratio_page,
)


def lists(*codes: str) -> dict[str, list[dict]]:
    """Build complete company reference tables, giving each company a classification and its own industry group."""
    return companies(*codes) | {
        "filings": [
            {
                "corp_code": code,
                "stock_code": code,
                "status": "000",
                "induty_code": "123",
            }
            for code in codes
        ],
        "group_members": [
            {"kind": "industry", "group_name": f"industry {code}", "code": code}
            for code in codes
        ],
    }


def figures(code: str, industry_per: str, first_id: int = 0) -> list[dict]:
    """Build one cell for each feed required by the screening table, with the ratio cell last."""
    cells = [
        cell("earnings", code, 1, "매출액", "100", "2024.12", basis="IFRS연결"),
        cell("statement", code, 1, "자산", "7", "2024/12"),
        cell("invest", code, 1, "PER", "9", "2024/12"),
        cell("indicator", code, 1, "PER (배)", "8", "24년12월"),
        cell("summary", code, 1, "PER", "6"),
        cell("industry_per", code, 1, "업종PER", industry_per),
        cell("ratio", code, 1, "부채비율", "50", "2024/12"),
    ]
    return [{**row, "row_id": row_id} for row_id, row in enumerate(cells, first_id)]


def make_issuer_batch(code: str, seed: int) -> dict[str, list[dict]]:
    metadata = {"row_id": seed, "code": code, "fetched_at": at(1)}
    pages = [
        earnings_page(code, 2, f"{seed}00"),
        profile_page(code, 2, f"about {code}", revenue=str(seed)),
    ]
    return {
        "fact_cells": figures(code, f"1{seed}", first_id=10 * seed),
        "product_cells": [
            {
                **metadata,
                "feed": "market_share",
                "product": "tea",
                "value_text": f"{seed}0",
            }
        ],
        "company_texts": [
            {**metadata, "feed": "explanation", "content": f"explains {code}"}
        ],
        "landed_pages": [
            {**row, "page_id": 10 * seed + offset} for offset, row in enumerate(pages)
        ],
    }


# For each refresh job, maps (table, *columns) to the expected rows after both batches.
EXPECTED_AFTER_TWO_BATCHES = {
    "full_refresh": {
        ("combined_numbers", "code", "revenue_y", "industry_per", "explanation"): [
            ("A", 200, 12, "explains A"),
            ("B", 300, 13, "explains B"),
        ],
        ("statement_history", "code", "value"): [("A", 7), ("B", 7)],
    },
    "company_page_refresh": {
        ("company_master", "headline", "explanation"): [
            ("about A", "explains A"),
            ("about B", "explains B"),
        ],
        ("financial_highlights", "company_key", "revenue"): [
            ("KOSPIA", 2),
            ("KOSPIB", 3),
        ],
        ("market_share", "code", "share"): [("A", 0.2), ("B", 0.3)],
    },
    "ratios_refresh": {
        ("ratio_latest", "company_key", "debt_ratio_ytd"): [
            ("KOSPIA", 0.5),
            ("KOSPIB", 0.5),
        ]
    },
    "invest_refresh": {
        ("invest_series", "name", "per"): [("name A", 9), ("name B", 9)]
    },
    "industry_per_refresh": {
        ("industry_per", "code", "industry_per"): [("A", 12), ("B", 13)]
    },
}


@pytest.mark.parametrize("name", EXPECTED_AFTER_TWO_BATCHES)
def test_incremental_load_matches_single_batch_load(
    spark, tmp_path_factory, side_by_side, name
):
    def check_job(job_name: str) -> None:
        base_dir = tmp_path_factory.mktemp(job_name)
        batch_a = make_issuer_batch("A", 2)
        batch_b = make_issuer_batch("B", 3)
        combined_batch = {table: batch_a[table] + batch_b[table] for table in batch_a}
        # The second batch adds a company. By the third, none of the earlier data remains in the landing zone
        # except the code lists.
        incremental_batches = [
            lists("A") | batch_a,
            lists("A", "B") | batch_b,
            {"code_lists": lists("A", "B")["code_lists"]},
        ]

        def load_batches(store_name: str, batches: list[dict]) -> Warehouse:
            for batch_no, tables in enumerate(batches):
                getattr(refresh, job_name)(
                    spark,
                    write_landing(base_dir / f"{store_name}{batch_no}", **tables),
                    str(base_dir / store_name),
                )
            return Warehouse(spark, base_dir / store_name)

        incremental_store, single_batch_store = Run(spark, str(base_dir)).together(
            lambda: load_batches("apart", incremental_batches),
            lambda: load_batches("together", [lists("A", "B") | combined_batch]),
        )
        for (table, *columns), expected in EXPECTED_AFTER_TWO_BATCHES[job_name].items():
            assert values(incremental_store.read(table), *columns) == expected
        for table in set(single_batch_store.tables()) - {"page_figure_cells"}:
            assert_same_rows(
                incremental_store.read(table), single_batch_store.read(table)
            )

    side_by_side(check_job, name)


def test_standalone_merge_picks_up_new_listing(spark, tmp_path, warehouse):
    for codes in ("A", "AB"):
        cells = [cell("statement", code, 1, "자산", "1", "2024/12") for code in codes]
        financials.statements_update(
            spark,
            write_landing(tmp_path / codes, fact_cells=cells, **companies(*codes)),
            warehouse,
        )
    later_landing = write_landing(
        tmp_path / "later", code_lists=companies("A", "B")["code_lists"]
    )
    assert values(
        financials.statements_update(spark, later_landing, warehouse), "code"
    ) == [("A",), ("B",)]


def test_page_updates_propagate_to_screening_table(spark, tmp_path, warehouse):
    # B has no ratio until its page is ingested. C's page switches it to an accounting basis with no ratio data.
    cells = figures("A", "11") + figures("B", "12", 10)[:-1] + figures("C", "13", 20)
    pages = [
        earnings_page("A", 2, "150"),
        ratio_page("B", 2, "30"),
        earnings_page("C", 2, "1", "IFRS별도"),
    ]
    first_landing = write_landing(
        tmp_path / "first", fact_cells=cells, landed_pages=pages, **lists(*"ABC")
    )
    columns = (
        "company_key",
        "status",
        "revenue_y",
        "revenue_y_before",
        "debt_ratio_ytd",
        "industry_per",
    )
    assert values(
        refresh.screening_refresh(spark, first_landing, warehouse), *columns
    ) == [
        ("KOSPIA", "kept", 150, 100, 0.5, 11),
        ("KOSPIB", "added", 100, None, 0.3, 12),
        ("KOSPIC", "dropped", None, 100, None, None),
    ]

    pages = [
        {**row, "page_id": 10 + n}
        for n, row in enumerate(
            [earnings_page("B", 3, "170"), ratio_page("A", 3, "20")]
        )
    ]
    second_landing = write_landing(
        tmp_path / "second", landed_pages=pages, code_lists=lists(*"ABC")["code_lists"]
    )
    for job, debt_ratio in [
        (refresh.earnings_refresh, 0.5),
        (refresh.ratios_refresh, 0.2),
    ]:
        job(spark, second_landing, warehouse)
        screening_df = Warehouse(spark, warehouse).read("combined_numbers")
        assert values(screening_df, "code", "revenue_y", "debt_ratio_ytd") == [
            ("A", 150, debt_ratio),
            ("B", 170, 0.3),
        ]


def test_page_updates_propagate_to_overview(spark, tmp_path, warehouse):
    topics = dict.fromkeys(TOPICS, "text") | {
        "주요제품": "▷ tea: green ▷ rice",
        "원재료": "▷ leaves ▷ (none)",
    }
    first_landing = write_landing(
        tmp_path / "first",
        landed_pages=[description_page("A", 1, topics), profile_page("A", 1, "old")],
        **lists(*"AB"),
    )
    columns = (
        "code",
        "headline",
        "environment",
        "product_pieces",
        "product_items",
        "material_pieces",
        "material_items",
    )
    assert values(
        refresh.overview_refresh(spark, first_landing, warehouse), *columns
    ) == [
        ("A", "old", "text", 2, 2, 2, 1),
        ("B", None, None, 0, 0, 0, 0),
    ]

    pages = [
        {**description_page("A", 2, {"주요제품": "▷ salt"}), "page_id": 10},
        {**profile_page("A", 2, "new"), "page_id": 11},
    ]
    second_landing = write_landing(
        tmp_path / "second", landed_pages=pages, code_lists=lists(*"AB")["code_lists"]
    )
    for job, headline in [
        (refresh.descriptions_refresh, "old"),
        (refresh.company_page_refresh, "new"),
    ]:
        job(spark, second_landing, warehouse)
        store = Warehouse(spark, warehouse)
        assert values(store.read("company_overview"), "headline", "product_detail") == [
            (None, None),
            (headline, "▷ salt"),
        ]
    assert values(store.read("product_pieces"), "piece") == [("salt",)]
    assert values(store.read("product_details"), "item_name") == [("salt",)]


def test_company_page_refresh_creates_overview_when_requested(
    spark, tmp_path, warehouse
):
    landing_dir = write_landing(
        tmp_path / "landing", landed_pages=[profile_page("A", 1, "new")], **lists("A")
    )
    refresh.company_page_refresh(spark, landing_dir, warehouse, overview=True)
    assert values(Warehouse(spark, warehouse).read("company_overview"), "headline") == [
        ("new",)
    ]


def test_industry_ratio_is_nulled_by_newer_non_numeric_value_but_not_by_error_page(
    spark, tmp_path
):
    pages = [industry_ratio_page(code, 1, "12.5") for code in "AB"]
    pages += [
        industry_ratio_page("A", 2, "N/A"),
        page("quote", "B", 2, "try again later"),
    ]
    ratios_df = refresh.industry_per_refresh(
        spark, write_landing(tmp_path / "landing", landed_pages=pages, **lists(*"AB"))
    )
    assert values(ratios_df, "code", "industry_per") == [("A", None), ("B", 12.5)]


def test_preserves_crawl_order_with_large_page_ids(spark, tmp_path, warehouse):
    page_ids = {"late": 2**62, "middle": 2**40 + 1, "early": 2**39 - 1}
    links = "".join(
        f"<tr><td><a href='/{name}'>{name}</a></td></tr>" for name in page_ids
    )
    member = "<div class=name_area><a href='?code=A'>A</a></div>"
    pages = [
        page(
            "theme_list",
            None,
            1,
            f"<div id=contentarea_left><table>{links}</table></div>",
        )
    ]
    pages += [
        page(
            "theme",
            None,
            1,
            member,
            page_id=page_ids[name],
            url=f"https://portal.example/{name}",
        )
        for name in page_ids
    ]
    refresh.group_refresh(
        spark,
        write_landing(tmp_path / "landing", landed_pages=pages, **companies("A")),
        warehouse,
    )
    assert values(Warehouse(spark, warehouse).read("themes_per_company"), "themes") == [
        ("early, middle, late",)
    ]


def test_derived_tables_are_in_dependency_order():
    for index, table in enumerate(_DERIVED_TABLES):
        assert not any(
            table.reads(later_table) for later_table in _DERIVED_TABLES[index:]
        )
