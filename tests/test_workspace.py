"""Tests that workspace cleanup removes only staging tables that are no longer referenced."""

from pathlib import Path

import pytest

from issuerbook.jobs import research
from issuerbook.operators.components import find_connected_components
from issuerbook.workspace import staged, tidy, workspace
from tests.helpers import values


@pytest.fixture
def new_folders(spark):
    """Return a function that lists the paths added to the checkpoint directory during the test."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.iterdir())
    return lambda: set(checkpoint_dir.iterdir()) - dirs_before


def get_input_dirs(df) -> set[Path]:
    return {Path(file.removeprefix("file://")).parent for file in df.inputFiles()}


def test_returned_staging_table_is_owned_by_enclosing_workspace(spark, new_folders):
    @tidy
    def stage_doubled_ids():
        return staged(staged(spark.range(2)).selectExpr("2 * id AS id"))

    unmanaged_df = staged(spark.range(1))
    with workspace():
        result_df = stage_doubled_ids()
        assert values(result_df, "id") == [(0,), (2,)]
        assert new_folders() == get_input_dirs(result_df) | get_input_dirs(unmanaged_df)
    assert new_folders() == get_input_dirs(unmanaged_df)


def test_workspace_removes_staging_tables_on_failure(spark, new_folders):
    with pytest.raises(InterruptedError), workspace():
        staged(spark.range(1))
        raise InterruptedError
    assert not new_folders()


def test_connected_components_retains_only_final_iteration(spark, new_folders):
    roots_df = find_connected_components(
        spark.range(20).selectExpr("id AS left", "id + 1 AS right")
    )
    assert values(roots_df, "root") == [(0,)] * 20 and new_folders() == get_input_dirs(
        roots_df
    )


def test_analysis_retains_only_staging_table_backing_its_result(
    spark, samples, new_folders
):
    result_df = research.market_risk(spark, str(samples / "sf0.001"))
    assert (
        len(new_folders()) == 1
        and new_folders() == get_input_dirs(result_df)
        and result_df.collect()
    )
