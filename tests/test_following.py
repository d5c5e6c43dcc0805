"""Tests that change reports list each change exactly once and read only rewritten partitions."""

import shutil
from pathlib import Path

import pytest

from issuerbook.jobs import financials, refresh
from issuerbook.jobs.following import ChangeReporter
from issuerbook.plans.table import Table
from issuerbook.sources.layout import partitioned_by
from issuerbook.sources.warehouse import Warehouse
from tests.helpers import cell, companies, data_files, make_df, write_landing, values
from tests.made_up_pages import ratio_page


def gained(before, after):
    return after["notes"].exceptAll(before["notes"])


@pytest.fixture
def notes(spark, warehouse):
    """Return a function that overwrites day partitions of a table, and a change reporter for that table."""
    store = Warehouse(spark, warehouse)

    def write(*rows: tuple[int, str]) -> None:
        store.replace(
            "notes",
            make_df(spark, "day int, note string", rows),
            partitioned_by("day"),
            cleared=(),
        )

    return write, ChangeReporter(store, "news", {"notes": Table("notes", write, ())})


def test_report_covers_all_new_writes_and_skips_unchanged_partitions(notes, warehouse):
    write, reporter = notes
    reporter.begin()
    write((1, "a"), (2, "b"))
    reporter.begin()
    assert values(reporter.report(gained), "note") == [("a",), ("b",)]
    write((2, "b"), (2, "c"))
    write((3, "d"))
    # Corrupt the unchanged partition so that the report fails if it reads it.
    (unchanged_file,) = Path(warehouse, "notes").glob("data/*/day=1/*.parquet")
    unchanged_file.write_bytes(b"unreadable")
    assert values(reporter.report(gained), "note") == [("c",), ("d",)]


def test_reports_all_rows_as_new_when_previous_version_is_deleted(
    notes, warehouse, caplog
):
    write, reporter = notes
    write((1, "a"), (2, "b"))
    reporter.begin()
    (superseded_partition,) = Path(warehouse, "notes").glob("data/*/day=2")
    write((2, "c"))
    shutil.rmtree(superseded_partition)
    assert values(reporter.report(gained), "note") == [("a",), ("c",)]
    assert "reported as new" in caplog.text


def test_reports_changes_from_interrupted_run_and_other_jobs_once(
    spark, tmp_path, warehouse, monkeypatch
):
    def interrupt(run) -> None:
        raise InterruptedError

    cells = [cell("ratio", code, 1, "부채비율", "10", "2024/12") for code in "AB"]
    cells.append(cell("statement", "B", 1, "매출액", "7", "2024/12"))
    pages = [ratio_page("A", 2, "20"), ratio_page("B", 2, "10")]
    first_landing = write_landing(
        tmp_path / "first", fact_cells=cells, landed_pages=pages, **companies("A", "B")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "carry_through", interrupt)
        refresh.figure_changes(spark, first_landing, warehouse)
    late_cell = cell("ratio", "C", 3, "ROE", "5", "2023/12", row_id=9)
    financials.ratios_update(
        spark, write_landing(tmp_path / "other", fact_cells=[late_cell]), warehouse
    )

    landing_without_b = write_landing(tmp_path / "next", **companies("A"))
    columns = ("feed", "code", "change", "value_before", "value")
    expected = [
        ("ratio", "A", "restated", 10, 20),
        ("ratio", "C", "added", None, 5),
        ("statement", "B", "removed", 7, None),
    ]
    assert (
        values(refresh.figure_changes(spark, landing_without_b, warehouse), *columns)
        == expected
    )
    files_before_rerun = data_files(warehouse)
    assert (
        values(refresh.figure_changes(spark, landing_without_b, warehouse), *columns)
        == expected
    )
    assert data_files(warehouse) == files_before_rerun
