"""Tests that an incremental refresh rewrites only changed partitions and matches a full rebuild."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from issuerbook.jobs import financials, refresh, wide
from issuerbook.sources.layout import code_bucket
from issuerbook.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    cell,
    companies,
    data_files,
    write_landing,
    read_landing,
    run_spec_query,
    fail_on_write,
    values,
)
from tests.made_up_pages import description_page, earnings_page, ratio_page
from tests.test_lasting_warehouse import figures, lists

CODES = "ABCDEFGHIJKL"
SCREENING_TABLES = (
    "earnings_series",
    "earnings_latest",
    "ratio_series",
    "ratio_latest",
    "combined_numbers",
)


def get_bucket_partition(spark, code: str) -> str:
    return f"bucket={spark.range(1).select(code_bucket(lit(code), 8)).first()[0]}"


def get_rewritten_partitions(
    warehouse: str, files_before: set[Path]
) -> dict[str, set[str]]:
    """Return the partitions that contain new files, keyed by table name."""
    partitions = {}
    for table, _, _, *partition_dirs, _ in (
        file.parts for file in data_files(warehouse) - files_before
    ):
        partitions.setdefault(table, set()).add("/".join(partition_dirs))
    return partitions


def assert_matches_full_rebuild(spark, warehouse: str, landing: str) -> None:
    for name in SCREENING_TABLES:
        assert_same_rows(
            Warehouse(spark, warehouse).read(name), run_spec_query(name, landing)
        )


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory) -> tuple[dict, Path]:
    """Load twelve companies and return the raw tables and warehouse path. A and B share an industry."""
    base_dir = tmp_path_factory.mktemp("first")
    tables = lists(*CODES)
    tables["group_members"][1]["group_name"] = "industry A"
    cells = [row for i, code in enumerate(CODES) for row in figures(code, "11", 10 * i)]
    landing = write_landing(base_dir / "landing", fact_cells=cells, **tables)
    refresh.full_refresh(spark, landing, str(base_dir / "warehouse"))
    return read_landing(landing), base_dir / "warehouse"


@pytest.fixture
def loaded(first_load, warehouse) -> dict:
    tables, source_warehouse = first_load
    shutil.copytree(source_warehouse, warehouse)
    return tables


def test_single_page_refresh_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, warehouse, loaded
):
    files_before = data_files(warehouse)
    bucket = get_bucket_partition(spark, "C")
    # Corrupt the financial data in all other buckets so that the refresh fails if it reads them.
    figure_files = (
        file
        for file in files_before
        if file.parts[0].startswith(("earnings", "ratio", "long", "combined"))
    )
    backups = {
        path: path.read_bytes()
        for file in figure_files
        if bucket not in (path := warehouse / file).parts
    }
    for path in backups:
        path.write_bytes(b"unreadable")
    batch = loaded | {"fact_cells": [], "landed_pages": [earnings_page("C", 2, "150")]}
    refresh.earnings_refresh(
        spark, write_landing(tmp_path / "page", **batch), warehouse
    )
    for path, content in backups.items():
        path.write_bytes(content)

    derived_partitions = dict.fromkeys(
        ["earnings_series", "earnings_latest", "combined_numbers"], {bucket}
    )
    assert (
        get_rewritten_partitions(warehouse, files_before)
        == {"earnings_history": {f"{bucket}/year=2024"}} | derived_partitions
    )
    assert Warehouse(spark, warehouse).version("combined_numbers").changes == ["C"]
    cells = [
        *loaded["fact_cells"],
        cell(
            "earnings", "C", 2, "매출액", "150", "2024.12", basis="IFRS연결", row_id=999
        ),
    ]
    assert_matches_full_rebuild(
        spark,
        warehouse,
        write_landing(tmp_path / "whole", **loaded | {"fact_cells": cells}),
    )


def test_wide_tables_refresh_by_company_and_are_fully_rewritten_only_for_new_columns(
    spark, tmp_path, warehouse, loaded
):
    wide.publish_dynamic_wide_tables(
        spark, write_landing(tmp_path / "first", **loaded), warehouse
    )

    def refresh_and_get_wide_rewrites(*cells: dict) -> dict[str, set[str]]:
        files_before = data_files(warehouse)
        batch = loaded | {"fact_cells": list(cells)}
        refresh.earnings_refresh(
            spark, write_landing(tmp_path / str(len(cells)), **batch), warehouse
        )
        return {
            table: partitions
            for table, partitions in get_rewritten_partitions(
                warehouse, files_before
            ).items()
            if "wide" in table
        }

    restated, unchanged, added = (
        cell(
            "earnings",
            "C",
            day,
            item,
            "150",
            "2024.12",
            basis="IFRS연결",
            row_id=row_id,
        )
        for row_id, (day, item) in enumerate(
            [(2, "매출액"), (3, "매출액"), (3, "code")], start=997
        )
    )
    fact_tables = ["facts_of_wide_earnings", "facts_of_wide_latest"]
    wide_tables = ["wide_earnings", "wide_latest"]
    affected_buckets = {get_bucket_partition(spark, "C")}
    all_buckets = {get_bucket_partition(spark, code) for code in CODES}
    assert refresh_and_get_wide_rewrites(restated) == dict.fromkeys(
        fact_tables + wide_tables, affected_buckets
    )
    assert refresh_and_get_wide_rewrites(unchanged, added) == dict.fromkeys(
        fact_tables, affected_buckets
    ) | dict.fromkeys(wide_tables, all_buckets)

    full_landing = write_landing(
        tmp_path / "whole",
        **loaded | {"fact_cells": [*loaded["fact_cells"], restated, unchanged, added]},
    )
    wide.publish_dynamic_wide_tables(spark, full_landing, str(tmp_path / "rebuilt"))
    for name in wide_tables:
        incremental_df, rebuilt_df = (
            Warehouse(spark, root).read(name)
            for root in (warehouse, tmp_path / "rebuilt")
        )
        assert incremental_df.columns == rebuilt_df.columns and sorted(
            incremental_df.collect()
        ) == sorted(rebuilt_df.collect())


def test_replayed_batch_writes_no_data_and_leaves_no_staging_tables(
    spark, tmp_path, warehouse, loaded
):
    files_before = data_files(warehouse)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staging_dirs_before = set(checkpoint_dir.iterdir())
    result_df = refresh.screening_refresh(
        spark, write_landing(tmp_path / "again", **loaded), warehouse
    )
    assert values(result_df, "status", "revenue_y", "revenue_y_before") == [
        ("kept", 100, 100)
    ] * len(CODES)
    assert (
        data_files(warehouse) == files_before
        and set(checkpoint_dir.iterdir()) == staging_dirs_before
    )


def test_industry_ratio_propagates_to_all_industry_members(
    spark, tmp_path, warehouse, loaded
):
    files_before = data_files(warehouse)
    industry_per_cell = cell("industry_per", "A", 2, "업종PER", "20", row_id=999)
    refresh.industry_per_refresh(
        spark,
        write_landing(
            tmp_path / "reading", **loaded | {"fact_cells": [industry_per_cell]}
        ),
        warehouse,
    )
    assert get_rewritten_partitions(warehouse, files_before)["combined_numbers"] == {
        get_bucket_partition(spark, code) for code in "AB"
    }
    stored_df = Warehouse(spark, warehouse).read("combined_numbers")
    assert values(stored_df, "code", "industry_per") == [
        (code, 20 if code in "AB" else 11) for code in CODES
    ]


def test_refresh_recovers_from_interrupted_run_and_applies_list_changes(
    spark, tmp_path, warehouse, loaded, monkeypatch
):
    lists_only = loaded | {"fact_cells": []}
    interrupted_landing = write_landing(
        tmp_path / "stopped",
        **lists_only | {"landed_pages": [ratio_page("D", 2, "30")]},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_write(patch, "ratio_series")
        refresh.ratios_refresh(spark, interrupted_landing, warehouse)

    # E is no longer tracked, and F moves from KOSPI to KOSDAQ, which changes its company key.
    updated_listings = [
        (
            row | {"sheet": "KOSDAQ"}
            if (row["code"], row["sheet"]) == ("F", "KOSPI")
            else row
        )
        for row in loaded["listing_sheets"]
    ]
    edits = {
        "code_lists": [row for row in loaded["code_lists"] if row["code"] != "E"],
        "listing_sheets": updated_listings,
    }
    refresh.full_refresh(
        spark, write_landing(tmp_path / "edited", **lists_only | edits), warehouse
    )
    assert sorted(Warehouse(spark, warehouse).version("combined_numbers").changes) == [
        "D",
        "E",
        "F",
    ]
    cells = [
        *loaded["fact_cells"],
        cell("ratio", "D", 2, "부채비율", "30", "2024/12", row_id=999),
    ]
    assert_matches_full_rebuild(
        spark,
        warehouse,
        write_landing(tmp_path / "whole", **loaded | edits | {"fact_cells": cells}),
    )


def test_batch_for_all_companies_rewrites_only_changed_year_partitions(
    spark, tmp_path, warehouse
):
    def make_year_cells(year: int) -> list[dict]:
        return [
            cell("ratio", code, 1, "ROE", "5", f"{year}/12", row_id=100 * year + i)
            for i, code in enumerate(CODES)
        ]

    financials.ratios_update(
        spark,
        write_landing(
            tmp_path / "old", fact_cells=make_year_cells(2022) + make_year_cells(2023)
        ),
        warehouse,
    )
    files_before = data_files(warehouse)
    history_df = financials.ratios_update(
        spark,
        write_landing(
            tmp_path / "new", fact_cells=make_year_cells(2023) + make_year_cells(2024)
        ),
        warehouse,
    )
    assert {
        partition.split("/")[1]
        for partition in get_rewritten_partitions(warehouse, files_before)[
            "ratio_history"
        ]
    } == {"year=2024"}
    assert history_df.count() == 3 * len(CODES)


def test_single_description_rewrites_one_bucket_of_description_and_product_tables(
    spark, tmp_path, warehouse
):
    pages = [
        description_page(code, 1, {"주요제품": "▷ tea", "원재료": "▷ leaves"})
        for code in CODES
    ]
    company_tables = companies(*CODES)
    refresh.descriptions_refresh(
        spark,
        write_landing(tmp_path / "all", landed_pages=pages, **company_tables),
        warehouse,
    )
    files_before = data_files(warehouse)
    page = {**description_page("A", 2, {"주요제품": "▷ salt"}), "page_id": 99}
    refresh.descriptions_refresh(
        spark,
        write_landing(tmp_path / "one", landed_pages=[page], **company_tables),
        warehouse,
    )
    tables = ["company_descriptions", "product_pieces", "product_details"]
    assert get_rewritten_partitions(warehouse, files_before) == dict.fromkeys(
        tables, {get_bucket_partition(spark, "A")}
    )
    assert (
        values(Warehouse(spark, warehouse).read("product_pieces"), "piece")
        == [("salt",)] + [("tea",)] * 11
    )


def test_latest_snapshot_values_read_only_new_day_and_handle_overwritten_day(
    spark, tmp_path, warehouse
):
    def load_snapshots(
        batch_name: str, *observations: tuple[str, int, str]
    ) -> list[tuple]:
        cells = [
            cell("summary", code, day, "PER", value)
            for code, day, value in observations
        ]
        financials.indicator_snapshots(
            spark, write_landing(tmp_path / batch_name, fact_cells=cells), warehouse
        )
        return values(
            Warehouse(spark, warehouse).read("newest_snapshot_values"), "code", "value"
        )

    assert load_snapshots(
        "old", ("A", 1, "1"), ("B", 1, "1"), ("A", 2, "2"), ("C", 2, "2")
    ) == [("A", 2), ("B", 1), ("C", 2)]
    # Corrupt the earlier days so that loading the next day fails if it reads them.
    backups = {
        path: path.read_bytes()
        for path in Path(warehouse, "indicator_snapshots").rglob("*.parquet")
    }
    for path in backups:
        path.write_bytes(b"unreadable")
    assert load_snapshots("new", ("B", 3, "3")) == [("A", 2), ("B", 3), ("C", 2)]
    for path, content in backups.items():
        path.write_bytes(content)
    assert load_snapshots("replaced", ("B", 2, "9"), ("D", 2, "9")) == [
        ("A", 1),
        ("B", 3),
        ("D", 9),
    ]
