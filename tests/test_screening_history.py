"""Test that each monthly snapshot matches the screening table as of that fetch month, however the input is batched."""

import zlib
from datetime import datetime

from issuerbook.jobs.financials import screening_history
from issuerbook.plans import specifications
from issuerbook.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    cell,
    data_files,
    connect_duckdb,
    write_landing,
    read_landing,
    executed_plan,
    values,
)
from tests.test_lasting_warehouse import figures, lists
from tests.test_upkeep import get_bucket_partition, get_rewritten_partitions


def compute_snapshots_with_sql(landing_dir, columns: list[str]) -> list[dict]:
    """Run the screening table's SQL spec for each month, over the cells fetched up to and including that month."""
    connection, rows = connect_duckdb(landing_dir), []
    connection.execute(
        "CREATE TABLE dated AS SELECT *, strftime(fetched_at, '%Y-%m') AS fetched_in FROM fact_cells"
    )
    connection.unregister("fact_cells")
    for (month,) in connection.sql("SELECT DISTINCT fetched_in FROM dated").fetchall():
        connection.execute(
            f"CREATE OR REPLACE TABLE fact_cells AS FROM dated WHERE fetched_in <= '{month}'"
        )
        snapshot = connection.sql(specifications.query("combined_numbers")).select(
            *columns[1:]
        )
        rows += [dict(zip(columns, (month, *row))) for row in snapshot.fetchall()]
    return rows


def test_sample_loaded_in_two_batches_matches_monthly_snapshots(
    spark, samples, tmp_path, warehouse
):
    tables = read_landing(samples / "sf0.01")
    for batch_id in (0, 1):
        cells = [
            row
            for row in tables["fact_cells"]
            if zlib.crc32(str(row["row_id"]).encode()) % 2 == batch_id
        ]
        history_df = screening_history(
            spark,
            write_landing(tmp_path / str(batch_id), **tables | {"fact_cells": cells}),
            warehouse,
        )
    expected = compute_snapshots_with_sql(samples / "sf0.01", history_df.columns)
    assert len({row["as_of_month"] for row in expected}) > 3
    assert_same_rows(history_df, expected)


def test_late_arriving_data_updates_only_affected_companies_and_months(
    spark, tmp_path, warehouse
):
    def make_cell_in_month(month: int, row_id: int, *cell_args, **overrides) -> dict:
        feed, code, *rest = cell_args
        return cell(feed, code, 1, *rest, **overrides) | {
            "fetched_at": datetime(2025, month, 5),
            "row_id": row_id,
        }

    tables = lists(*"ABCD")
    tables["group_members"][1]["group_name"] = "industry A"
    cells = [
        row for i, code in enumerate("ABCD") for row in figures(code, "11", 10 * i)
    ]
    # D switches to an accounting basis with no ratios, then switches back. March has only one non-numeric cell.
    cells += [
        make_cell_in_month(
            2, 100, "earnings", "D", "매출액", "1", "2024.12", basis="IFRS별도"
        ),
        make_cell_in_month(3, 101, "cost", "A", "판관비율", "-"),
        make_cell_in_month(
            5, 102, "earnings", "D", "매출액", "400", "2024.12", basis="IFRS연결"
        ),
    ]
    screening_history(
        spark, write_landing(tmp_path / "first", fact_cells=cells, **tables), warehouse
    )
    files_before = data_files(warehouse)

    late_cells = [
        make_cell_in_month(
            3, 200, "earnings", "C", "매출액", "300", "2024.12", basis="IFRS연결"
        ),
        make_cell_in_month(5, 201, "industry_per", "A", "업종PER", "N/A"),
    ]
    late_landing_dir = write_landing(tmp_path / "late", fact_cells=late_cells, **tables)
    history_df = screening_history(spark, late_landing_dir, warehouse)
    baseline = (100, 11)
    expected = {
        "01": {"A": baseline, "B": baseline, "C": baseline, "D": baseline},
        "02": {"A": baseline, "B": baseline, "C": baseline},
        "03": {"A": baseline, "B": baseline, "C": (300, 11)},
        "05": {"A": (100, None), "B": (100, None), "C": (300, 11), "D": (400, 11)},
    }
    assert values(
        history_df, "as_of_month", "company_key", "revenue_y", "industry_per"
    ) == [
        (f"2025-{month}", f"KOSPI{code}", *metrics)
        for month, rows in expected.items()
        for code, metrics in rows.items()
    ]
    assert Warehouse(spark, warehouse).version("screening_states").changes == ["C"]
    assert get_rewritten_partitions(warehouse, files_before)["screening_history"] == {
        f"{get_bucket_partition(spark, code)}/as_of_month=2025-0{month}"
        for code, month in ("C3", "C5", "A5", "B5")
    }
    assert "PartitionFilters: [isnotnull(as_of_month" in executed_plan(
        history_df.where("as_of_month = '2025-02'")
    )

    files_after = data_files(warehouse)
    screening_history(spark, late_landing_dir, warehouse)
    assert data_files(warehouse) == files_after


def test_history_is_empty_without_fact_cells(spark, tmp_path):
    assert (
        screening_history(
            spark, write_landing(tmp_path / "landing", **lists("A"))
        ).collect()
        == []
    )
