"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from issuerbook.jobs.run import Run
from issuerbook.streaming import jobs, tables
from issuerbook.streaming.merge import start_merge_stream
from tests import slow_pages
from tests.helpers import assert_same_rows, read_landing, run_spec_query

STREAMS = {
    "stream_statement_upsert": "fact_cells",
    "stream_feed_quality": "fact_cells",
    "stream_valuation_files": "download_lines",
    "stream_latest_prices": "price_runs",
    "stream_page_profiles": "landed_pages",
}


def land_part(sample_dir: Path, landing_dir: Path, table: str, part: int) -> None:
    """Write one of three disjoint random splits of a sample table to the landing directory as a new Parquet file."""
    rows = pq.read_table(sample_dir / f"{table}.parquet")
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
    (landing_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.take(shuffled_indices[part::3]),
        landing_dir / f"{table}.parquet" / f"{part}.parquet",
    )


def get_expected_rows(job_name: str, sample_dir: Path) -> list[dict]:
    if job_name != "stream_page_profiles":
        return run_spec_query(job_name, sample_dir)
    profiles = slow_pages.page_profiles(read_landing(sample_dir)["landed_pages"])
    oldest_first = sorted(
        profiles, key=lambda row: (row["fetched_at"], -row["page_id"])
    )
    return list(
        {row["code"]: {"code": row["code"], **row} for row in oldest_first}.values()
    )


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_failure_between_merge_and_checkpoint(
    spark, samples, tmp_path, warehouse, monkeypatch, name
):
    sample_dir = samples / "sf0.01"
    landing_dir = tmp_path / "landing"
    job = getattr(jobs, name)
    original_merge = Run.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError

    land_part(sample_dir, landing_dir, STREAMS[name], 0)
    job(spark, str(landing_dir), warehouse)
    land_part(sample_dir, landing_dir, STREAMS[name], 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "merge", merge_then_fail)
        job(spark, str(landing_dir), warehouse)
    land_part(sample_dir, landing_dir, STREAMS[name], 2)
    for _ in range(2):
        assert_same_rows(
            job(spark, str(landing_dir), warehouse), get_expected_rows(name, sample_dir)
        )


def test_running_stream_processes_new_files_in_separate_micro_batches(
    spark, samples, tmp_path, warehouse
):
    sample_dir = samples / "sf0.001"
    landing_dir = tmp_path / "landing"
    land_part(sample_dir, landing_dir, "price_runs", 0)
    query = start_merge_stream(
        Run(spark, str(landing_dir), warehouse),
        tables.latest_prices,
        every="1 second",
        batch_bytes=1,
    )
    try:
        query.processAllAvailable()
        for part in (1, 2):
            land_part(sample_dir, tmp_path / "written", "price_runs", part)
            relative_path = f"price_runs.parquet/{part}.parquet"
            (landing_dir / relative_path).hardlink_to(
                tmp_path / "written" / relative_path
            )
        query.processAllAvailable()
    finally:
        query.stop()
    run = Run(spark, str(landing_dir), warehouse)
    assert run.warehouse.version("latest_prices").number == 3
    assert_same_rows(
        run.stored(tables.latest_prices),
        run_spec_query("stream_latest_prices", sample_dir),
    )
