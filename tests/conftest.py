"""Shared pytest fixtures, including the local Spark session and the sample landing zones."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from issuerbook.session import create_session

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Reduce compilation and setup overhead, which dominates on tiny samples. Query plans are unaffected.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample landing zones `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def writes(spark, monkeypatch) -> list[tuple[str, str]]:
    """Record the path and physical plan of every subsequent Parquet write."""
    recorded = []

    def spy_on(write):
        def wrapper(writer, target, *args, **kwargs):
            recorded.append(
                (
                    kwargs.get("path", target),
                    writer._df._jdf.queryExecution().executedPlan().toString(),
                )
            )
            write(writer, target, *args, **kwargs)

        return wrapper

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    return recorded


@pytest.fixture(scope="module")
def started_cases(spark):
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run `check(name)` concurrently for all selected cases of a test parametrized by `name`.

    Query planning dominates on small samples, so independent cases finish much sooner in parallel.
    """
    pool, futures = started_cases

    def run_case(check, name: str) -> None:
        test = request.function
        if test not in futures:
            selected = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test
            ]
            futures[test] = {case: pool.submit(check, case) for case in selected}
        futures[test][name].result()

    return run_case
