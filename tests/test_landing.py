"""Tests for the raw table formats and layouts supported by the landing zone."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from issuerbook.jobs import companies as company_jobs
from issuerbook.jobs import financials
from issuerbook.sources.landing import Landing
from issuerbook.streaming import jobs as streams
from tests.helpers import (
    assert_same_rows,
    at,
    companies,
    write_landing,
    run_spec_query,
    values,
)


def test_reads_listings_from_csv(spark, tmp_path):
    lines = [
        "code,sheet,row_id,industry_code",
        "000020,filing,1,",
        "000020,KOSDAQ,2,32101.0",
        ",KOSPI,3,",
    ]
    (tmp_path / "listing_sheets.csv").write_text("\n".join(lines))
    listing_df = company_jobs.listing_master(spark, str(tmp_path))
    assert values(listing_df, "company_key", "industry_code", "name") == [
        ("KOSDAQ000020", "032101", None)
    ]


def test_accepts_batch_with_missing_column(spark, tmp_path):
    profile = {
        "feed": "profile",
        "code": "A",
        "fetched_at": at(1),
        "kosdaq": "코스닥 제조",
    }
    landing_dir = write_landing(
        tmp_path / "landing", company_texts=[profile], **companies("A")
    )
    parquet_path = Path(landing_dir, "company_texts.parquet")
    pq.write_table(pq.read_table(parquet_path).drop_columns("kse"), parquet_path)
    assert values(
        company_jobs.company_profiles(spark, landing_dir), "exchange_sector"
    ) == [("제조",)]


def test_reads_cells_partitioned_by_feed(spark, samples, tmp_path):
    sample_dir = samples / "sf0.001"
    pq.write_to_dataset(
        pq.read_table(sample_dir / "fact_cells.parquet"),
        tmp_path / "fact_cells.parquet",
        ["feed"],
    )
    for job in (financials.ratios_update, streams.stream_feed_quality):
        assert_same_rows(
            job(spark, str(tmp_path)), run_spec_query(job.__name__, sample_dir)
        )


def test_stream_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_latest_prices(spark, str(tmp_path))


def test_fingerprint_depends_only_on_raw_tables(spark, tmp_path):
    landing_dir = Path(write_landing(tmp_path / "landing"))
    initial_fingerprint = Landing(spark, landing_dir).fingerprint()
    (landing_dir / "notes.txt").write_text("unrelated")
    assert Landing(spark, landing_dir).fingerprint() == initial_fingerprint
    (landing_dir / "code_lists.csv").write_text("row_id\n")
    assert Landing(spark, landing_dir).fingerprint() != initial_fingerprint
