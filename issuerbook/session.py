"""Spark session setup for the CLI, and the scratch directory for intermediate job data."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above this many groups per task, Spark falls back to sort-based aggregation instead of updating sketches in place.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A task that writes to more partition directories than this falls back to sorting its remaining rows.
_OPEN_FILES = 16
# A cell takes about 5 bytes in Parquet but 200 in a sort, so Spark's default 128 MB split expands to gigabytes per task.
_SPLIT_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
}

_lock = threading.Lock()
# Per session: the reference count of active `small_splits` contexts and the original settings to restore.
_split_overrides: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def create_session(
    name: str = "issuerbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path for working data under `spark.checkpoint.dir`, which every executor reaches.

    Where that is unset, a local session takes a temporary folder. A cluster has to name one, since a
    folder on one machine is neither visible to the others nor safe from that machine's loss.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _local_temp_dir().name).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def unsorted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` with concurrent output writers enabled, so that writing to a few partitions needs no sort.

    The setting is session-scoped, and a write fails if it changes midway. The DataFrame is therefore moved to
    an isolated session, leaving other writes unaffected.
    """
    spark = rows.sparkSession
    view_name = f"issuerbook_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    isolated_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, so that larger cell tables are read by more tasks, not larger ones.

    The settings are session-scoped. Values already below the cap are kept, and the original values are restored
    when the last overlapping context exits.
    """
    with _lock:
        ref_count, original_settings = _split_overrides.get(spark) or (
            0,
            {name: spark.conf.get(name) for name in _SPLIT_SIZE_SETTINGS},
        )
        _split_overrides[spark] = (ref_count + 1, original_settings)
        for name, max_bytes in _SPLIT_SIZE_SETTINGS.items():
            spark.conf.set(name, min(_parse_bytes(original_settings[name]), max_bytes))
    try:
        yield
    finally:
        with _lock:
            ref_count, original_settings = _split_overrides.pop(spark)
            if ref_count > 1:
                _split_overrides[spark] = (ref_count - 1, original_settings)
            else:
                for name, value in original_settings.items():
                    spark.conf.set(name, value)


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as `2000` or `16m`, into bytes."""
    digits, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(digits) << 10 * ["", *"kmgtp"].index(unit)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="issuerbook-", ignore_cleanup_errors=True)
