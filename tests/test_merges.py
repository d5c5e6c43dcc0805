"""Tests that merges produce the same stored tables when batches are split, late, replayed or empty."""

import zlib
from pathlib import Path

import pytest
from issuerbook.jobs import companies as company_jobs
from issuerbook.jobs import changes, financials, quality
from issuerbook.jobs.run import Run
from issuerbook.plans.financials import indicators, statements
from issuerbook.sources.warehouse import CODE_BUCKETS_CONF, Warehouse
from tests.helpers import (
    at,
    cell,
    companies,
    write_landing,
    fail_on_write,
    values,
)

HISTORIES = {
    "statement": statements.statement_history,
    "indicator": indicators.indicator_history,
}


def assign_batch(table: str, row: dict) -> int:
    """Hash a row to batch 0 or 1, ignoring time order. Only product cells stay grouped by fetch."""
    return (
        zlib.crc32(
            str(
                (row["code"], row["fetched_at"]) if table == "product_cells" else row
            ).encode()
        )
        % 2
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (financials.statements_update, "statement"),
        (financials.indicator_tables_update, "indicator"),
    ],
)
def test_merge_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, warehouse, job, feed
):
    codes = [str(n) for n in range(60)]
    table_name = f"{feed}_history"
    dirs_by_version = []
    for day, batch_codes in enumerate([codes, codes[:1]], start=1):
        cells = [
            cell(feed, code, day, "PER", str(day), f"{year}/12")
            for code in batch_codes
            for year in (2001, 2024)
        ]
        job(
            spark,
            write_landing(tmp_path / str(day), fact_cells=cells, **companies(*codes)),
            warehouse,
        )
        dirs_by_version.append(Warehouse(spark, warehouse).version(table_name).folders)
    history_df = Warehouse(spark, warehouse).read(table_name)
    assert values(history_df, "code", "value") == sorted(
        [(code, 1 + (code == "0")) for code in codes] * 2
    )
    unchanged_dirs = [
        bucket_dir
        for bucket, bucket_dir in dirs_by_version[1].items()
        if dirs_by_version[0][bucket] == bucket_dir
    ]
    assert len(unchanged_dirs) == len(dirs_by_version[0]) - 2 > 10

    # Corrupt the unchanged buckets so that the merge fails if it reads them.
    for file in (
        file
        for bucket_dir in unchanged_dirs
        for file in Path(warehouse, table_name, bucket_dir).glob("*.parquet")
    ):
        file.write_bytes(b"unreadable")
    Run(spark, str(tmp_path / "2"), warehouse).publish(HISTORIES[feed])


def test_history_is_rewritten_when_bucket_count_changes(
    spark, tmp_path, warehouse, request
):
    request.addfinalizer(lambda: spark.conf.unset(CODE_BUCKETS_CONF))
    for day, (n_buckets, codes) in enumerate([(16, "ABCDEF"), (2, "A")], start=1):
        spark.conf.set(CODE_BUCKETS_CONF, n_buckets)
        cells = [cell("ratio", code, day, "ROE", str(day), "2024/12") for code in codes]
        history_df = financials.ratios_update(
            spark, write_landing(tmp_path / codes, fact_cells=cells), warehouse
        )
    assert values(history_df, "code", "value") == [
        ("A", 2),
        *((code, 1) for code in "BCDEF"),
    ]
    assert set(Warehouse(spark, warehouse).version("ratio_history").folders) == {
        "0/2024",
        "1/2024",
    }


def test_removes_untracked_company_after_failure_between_list_update_and_merge(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_update(codes: str, batch_name: str):
        cells = [cell("statement", code, 1, "자산", "1", "2024/12") for code in codes]
        return financials.statements_update(
            spark,
            write_landing(tmp_path / batch_name, fact_cells=cells, **companies(*codes)),
            warehouse,
        )

    run_update("AB", "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_write(patch, "statement_history")
        run_update("A", "stopped")
    assert values(run_update("A", "last"), "code") == [("A",)]


@pytest.mark.parametrize("few_companies", [0, 1])
def test_merge_preserves_other_companies_regardless_of_batch_size(
    spark, tmp_path, warehouse, monkeypatch, few_companies
):
    monkeypatch.setattr(changes, "FEW_COMPANIES", few_companies)
    for day, codes in enumerate(["AB", "A"], start=1):
        cells = [
            cell("statement", code, day, "자산", str(day), "2024/12") for code in codes
        ]
        landing_dir = write_landing(
            tmp_path / codes, fact_cells=cells, **companies("A", "B")
        )
        history_df = financials.statements_update(spark, landing_dir, warehouse)
    assert values(history_df, "company_key", "value") == [("KOSPIA", 2), ("KOSPIB", 1)]


def test_removes_untracked_companies_from_statement_history(spark, tmp_path, warehouse):
    reports = [("A", "2024/12"), ("B", "2024/12"), ("B", "2001/12")]
    cells = [
        cell("statement", code, 1, "자산", "1", date_text)
        for code, date_text in reports
    ]
    financials.statements_update(
        spark,
        write_landing(tmp_path / "both", fact_cells=cells, **companies("A", "B")),
        warehouse,
    )
    history_df = financials.statements_update(
        spark, write_landing(tmp_path / "one", **companies("A")), warehouse
    )
    assert values(history_df, "code") == [("A",)]


def test_stores_new_items_without_overwriting_existing_items(
    spark, tmp_path, warehouse
):
    batches = [
        [
            cell("earnings", "A", 1, "매출액", "10", "2024.12(E)"),
            cell("earnings", "A", 1, "영업이익", "1", "2024.12(E)"),
        ],
        [cell("earnings", "A", 2, "매출액", "12", "2024.12")],
        [cell("earnings", "A", 3, "새 항목", "5", "2024.12")],
    ]
    for batch_no, cells in enumerate(batches):
        landing_dir = write_landing(
            tmp_path / str(batch_no), fact_cells=cells, **companies("A")
        )
        series_df = financials.earnings_series(spark, landing_dir, warehouse)
    assert values(series_df, "flag", "revenue", "operating_profit") == [
        ("실적", 12, None)
    ]
    assert values(
        Warehouse(spark, warehouse).read("earnings_history"), "item", "value"
    ) == [("매출액", 12), ("새 항목", 5)]


def test_rerun_overwrites_only_same_day_snapshot(spark, tmp_path, warehouse):
    initial_cells = [
        cell("summary", "A", 1, "PBR", "1"),
        cell("summary", "A", 2, "PER", "20"),
        cell("five_year", "A", 2, "5년PER", "7"),
    ]
    financials.indicator_snapshots(
        spark, write_landing(tmp_path / "first", fact_cells=initial_cells), warehouse
    )
    rerun_landing = write_landing(
        tmp_path / "rerun",
        fact_cells=[cell("summary", "A", 2, "PER", "30")],
        **companies("A"),
    )
    assert values(
        financials.indicator_snapshots(spark, rerun_landing, warehouse), "value"
    ) == [(1,), (7,), (30,)]
    assert values(
        financials.roe_decomposition(spark, rerun_landing, warehouse), "per_r", "pbr_r"
    ) == [(30, 1)]
    assert values(
        financials.long_term_indicators(spark, rerun_landing, warehouse), "per_5y"
    ) == [(7,)]


def test_jobs_read_tables_published_by_upstream_jobs(spark, tmp_path, warehouse):
    company_tables = companies("A", "B")
    company_jobs.listing_master(
        spark, write_landing(tmp_path / "lists", **company_tables), warehouse
    )
    cells = [cell("ratio", "A", 1, "ROE", "5", "2024/12")]
    financials.ratios_update(
        spark, write_landing(tmp_path / "ratios", fact_cells=cells), warehouse
    )
    missing_df = quality.new_codes_to_fetch(
        spark,
        write_landing(tmp_path / "later", code_lists=company_tables["code_lists"]),
        warehouse,
    )
    assert values(missing_df.where("feed = 'ratio'"), "company_key") == [("KOSPIB",)]
