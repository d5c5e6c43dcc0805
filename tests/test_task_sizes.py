"""Tests that per-task memory use and shuffle size stay bounded as tables grow."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, hour, lit, timestamp_seconds

from issuerbook.jobs import changes, financials, refresh
from issuerbook.jobs.run import Run
from issuerbook.operators.newest import get_latest_records
from issuerbook.plans.financials import monthly
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR, partitioned_by
from issuerbook.sources.warehouse import Warehouse
from issuerbook.workspace import staged
from tests.helpers import (
    at,
    cell,
    companies,
    make_df,
    write_landing,
    executed_plan,
    values,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def write_settings(monkeypatch) -> list[dict[str, str]]:
    """Capture the session configuration of every subsequent Parquet write."""
    captured_settings = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_settings.append(writer._df.sparkSession.conf.getAll)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_settings


def test_write_without_repartition_skips_sort(spark, warehouse, write_settings):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    df = session.range(4).select(
        "id", (col("id") % 2).alias("side"), hour(timestamp_seconds("id")).alias("at")
    )
    stored_df = Warehouse(session, warehouse).replace(
        "cells", df, partitioned_by("side", gathered=False)
    )
    assert values(stored_df, "id", "side", "at") == [(i, i % 2, 9) for i in range(4)]
    (settings,) = write_settings
    assert (
        int(settings.get(MAX_FILE_WRITERS_KEY, 0)) > 2
        and settings["spark.sql.session.timeZone"] == "Asia/Seoul"
    )
    assert (
        session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
        and session.catalog.listTables("global_temp") == []
    )


def test_partitioned_staging_table_skips_sort_and_limits_rows_per_file(
    spark, write_settings
):
    staged_df = staged(
        spark.range(1_000_002, numPartitions=1).withColumn("side", col("id") % 2),
        "side",
    )
    assert len(staged_df.inputFiles()) == 4 and staged_df.count() == 1_000_002
    assert int(write_settings[0].get(MAX_FILE_WRITERS_KEY, 0)) > 2


@pytest.mark.parametrize(("chosen", "used"), [("1g", 8 << 20), ("64KB", 64 << 10)])
def test_publish_caps_split_size_and_preserves_session_config(
    spark, tmp_path, write_settings, chosen, used
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    landing = write_landing(
        tmp_path / "landing", fact_cells=[cell("ratio", "A", 1, "ROE", "1", "2024/12")]
    )
    assert Run(session, landing).publish(monthly.fetch_months).count() == 1
    assert {settings[MAX_PARTITION_BYTES_KEY] for settings in write_settings} == {
        str(used)
    }
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == chosen


def test_bucket_count_scales_with_row_count_regardless_of_compression(
    spark, tmp_path, warehouse
):
    cells_df = spark.range(48_000_000).select(lit("A").alias("code"))
    cells_df.write.parquet(str(tmp_path / "first" / "fact_cells.parquet"))
    assert Run(spark, str(tmp_path / "first"), warehouse).warehouse.n_buckets == 12
    assert (
        Run(spark, write_landing(tmp_path / "later"), warehouse).warehouse.n_buckets
        == 12
    )
    assert Run(spark, str(tmp_path / "nothing")).warehouse.n_buckets == 8


def test_year_extraction_avoids_invalid_casts(spark):
    expected_years = {
        "2024/06": 2024,
        "1999.12(E)": 1999,
        "24년06월": 2024,
        "x 2001 2002": 2001,
        "soon": 0,
        "": 0,
        None: 0,
    }
    strict_expr = BY_COMPANY_AND_YEAR.levels["year"].replace("try_cast", "cast")
    dates_df = make_df(spark, "date_text string", [(text,) for text in expected_years])
    assert (
        dict(dates_df.select("date_text", expr(strict_expr)).collect())
        == expected_years
    )


def test_merge_shuffles_provenance_columns_once(spark):
    rows = [
        ("A", 1.0, at(1), None, 0),
        ("A", 2.0, at(2), 7, 0),
        ("A", 3.0, at(2), None, 5),
        ("A", 4.0, at(2), None, 6),
    ]
    rows += [
        ("B", 5.0, at(1), 8, 0),
        ("B", 6.0, at(1), 7, 3),
        ("B", 7.0, at(1), 7, None),
    ]
    ddl = "code string, value double, fetched_at timestamp_ntz, page_id bigint, row_id bigint"
    merged_df = get_latest_records(staged(make_df(spark, ddl, rows)), ["code"])
    (partial_agg,) = (
        line for line in executed_plan(merged_df).splitlines() if "partial_max" in line
    )
    assert partial_agg.count("row_id#") == partial_agg.count("fetched_at#") == 1
    assert sorted(map(tuple, merged_df.collect())) == [rows[2], rows[5]]


def test_history_merge_diffs_and_rewrites_buckets_without_shuffle(
    spark, tmp_path, warehouse, monkeypatch, writes
):
    diff_plans = []
    original_touched = changes._touched
    monkeypatch.setattr(
        changes,
        "_touched",
        lambda df: diff_plans.append(executed_plan(df)) or original_touched(df),
    )
    for day, codes in enumerate(["ABCDEF", "AG"], start=1):
        cells = [cell("ratio", code, day, "ROE", str(day), "2024/12") for code in codes]
        history_df = financials.ratios_update(
            spark, write_landing(tmp_path / str(day), fact_cells=cells), warehouse
        )
    assert values(history_df, "code", "value") == [
        (code, 1 + (code in "AG")) for code in "ABCDEFG"
    ]
    assert sorted(Warehouse(spark, warehouse).version("ratio_history").changes) == [
        "A",
        "G",
    ]
    assert (
        "Union" in diff_plans[-1]
        and "Exchange hashpartitioning" not in diff_plans[-1] + writes[-1][1]
    )


def test_detects_figure_changes_without_shuffling_history_tables(
    spark, tmp_path, warehouse, writes
):
    feeds = ["highlight", "invest", "ratio", "statement"]
    for day, figures in enumerate(
        [{"A": "1", "B": "1"}, {"A": "2", "B": "1", "C": "3"}], start=1
    ):
        cells = [
            cell(feed, code, day, "ROE", text, "2024/12")
            for feed in feeds
            for code, text in figures.items()
        ]
        landing = write_landing(
            tmp_path / str(day), fact_cells=cells, **companies(*"ABC")
        )
        report_df = refresh.figure_changes(spark, landing, warehouse)
    expected = [
        (feed, *row)
        for feed in feeds
        for row in (("A", "restated", 1, 2), ("C", "added", None, 3))
    ]
    assert (
        values(report_df, "feed", "code", "change", "value_before", "value") == expected
    )
    path, plan = writes[-1]
    assert "/figure_changes/" in path and "Exchange" not in plan
