"""Tests for the CLI and for behaviour common to all jobs."""

import pytest

from issuerbook.cli import all_jobs, build_parser, main
from issuerbook.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, write_landing, run_spec_query


def test_cli_runs_job(spark, samples, tmp_path, warehouse):
    landing_dir = str(samples / "sf0.001")
    output_dir = str(tmp_path / "output")
    main(
        [
            "listing_master",
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse,
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_dir), run_spec_query("listing_master", landing_dir)
    )
    assert Warehouse(spark, warehouse).version("listing_master").number == 1


def test_parser_accepts_only_options_supported_by_job():
    assert (
        build_parser()
        .parse_args(["ratios_refresh", "--landing", "x", "--new-codes-only"])
        .new_codes_only
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["ratio_series", "--landing", "x", "--new-codes-only"]
        )


@pytest.fixture(scope="module")
def empty_landing(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty") / "landing")


@pytest.mark.parametrize("name", all_jobs())
def test_empty_input_returns_empty_result(spark, empty_landing, side_by_side, name):
    def check_job(job_name: str) -> None:
        result_df = all_jobs()[job_name](spark, empty_landing)
        if {"table_name", "row_count"} <= set(result_df.columns):
            assert {row[1:] for row in result_df.collect()} == {(0, 0)}
        else:
            assert result_df.collect() == []

    side_by_side(check_job, name)
