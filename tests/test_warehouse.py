"""Tests for warehouse guarantees on failed writes, concurrent writers and partitioning."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from issuerbook.session import scratch_path
from issuerbook.sources.layout import Layout, partitioned_by
from issuerbook.sources.warehouse import Warehouse
from issuerbook.workspace import staged
from tests.helpers import make_df, values


def bars(spark, *rows):
    return make_df(spark, "run string, price int", rows)


def test_table_can_be_rebuilt_from_itself(spark, warehouse):
    store = Warehouse(spark, warehouse)
    original_df = store.replace("numbers", spark.range(3))
    store.replace("numbers", original_df.withColumn("id", col("id") + 10))
    assert values(Warehouse(spark, warehouse).read("numbers"), "id") == [
        (10,),
        (11,),
        (12,),
    ]
    assert values(original_df, "id") == [(0,), (1,), (2,)]


def test_failed_write_preserves_previous_version(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.replace("numbers", spark.range(3))
    failing_df = spark.range(100).withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
    )
    with pytest.raises(PySparkException, match="stop"):
        store.replace("numbers", failing_df)
    assert Warehouse(spark, warehouse).read("numbers").count() == 3


def test_stale_writer_fails_after_concurrent_commit(spark, warehouse):
    Warehouse(spark, warehouse).replace("numbers", spark.range(1))
    slow_writer = Warehouse(spark, warehouse)
    fast_writer = Warehouse(spark, warehouse)
    stale_df = slow_writer.read("numbers")
    fast_writer.replace("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        slow_writer.replace("numbers", stale_df)
    assert Warehouse(spark, warehouse).read("numbers").count() == 2


def test_overwrites_only_incoming_and_cleared_partitions(spark, warehouse):
    store = Warehouse(spark, warehouse)
    layout = partitioned_by("run")
    edge_case_names = [
        "",
        "_",
        "007",
        "../up",
        "a=b/c",
        "*",
        "{x}[1]",
        "50%",
        "가을 run",
    ]
    store.replace(
        "bars",
        bars(spark, ("kept", 1), ("gone", 2), *((name, 3) for name in edge_case_names)),
        layout,
    )
    stored_df = store.replace(
        "bars",
        bars(spark, *((name, 4) for name in edge_case_names)),
        layout,
        cleared=["gone"],
    )
    assert values(stored_df, "run", "price") == sorted(
        [("kept", 1), *((name, 4) for name in edge_case_names)]
    )
    assert values(store.read("bars", ["kept", "absent"]), "price") == [(1,)]


def test_file_count_depends_on_table_partitions_not_tasks(spark, warehouse):
    for n_tasks in (2, 40):
        df = spark.range(10_000).repartition(n_tasks, "id")
        stored_df = Warehouse(spark, warehouse).replace(
            "numbers", df, Layout({"fifth": "id % 5"})
        )
        assert len(stored_df.inputFiles()) == 5


def test_empty_tables_preserve_schema(spark, warehouse):
    store = Warehouse(spark, warehouse)
    empty_df = bars(spark)
    for stored_df in (
        store.replace("plain", empty_df),
        store.replace("parted", empty_df, partitioned_by("run")),
    ):
        assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_superseded_directories_are_listed_but_not_deleted(spark, warehouse):
    store = Warehouse(spark, warehouse)
    for runs in ("ab", "b", "b"):
        store.replace(
            "parted",
            bars(spark, *((run, 1) for run in runs)),
            partitioned_by("run"),
            cleared=(),
        )
        store.replace("plain", bars(spark, (runs, 1)))
    for name in ("parted", "plain"):
        active_files = {
            Path(file.removeprefix("file://")) for file in store.read(name).inputFiles()
        }
        superseded_files = {
            file
            for directory in store.superseded(name)
            for file in Path(directory).rglob("*.parquet")
        }
        assert len(store.superseded(name)) == 2
        assert (
            superseded_files
            == set(Path(warehouse, name).rglob("*.parquet")) - active_files
        )


def test_export_writes_standard_csv(spark, warehouse):
    path = Warehouse(spark, warehouse).export_csv(
        "bars", bars(spark, (' a "b", c ', 1)).coalesce(1)
    )
    (file,) = Path(path).glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["run", "price"],
        [' a "b", c ', "1"],
    ]


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse(spark).root.startswith(checkpoint_dir)
    assert all(checkpoint_dir in file for file in staged(spark.range(3)).inputFiles())


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(scratch_path(spark, "test")).parent.is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        scratch_path(spark, "test")


def test_tables_can_be_queried_with_sql(spark, warehouse):
    session = spark.newSession()
    store = Warehouse(session, warehouse)
    store.export_csv("numbers", store.replace("numbers", session.range(3)))
    store.create_views()
    assert store.tables() == ["numbers"]
    assert session.sql("SELECT sum(id) FROM numbers").first()[0] == 3
