"""Staging tables for pipeline steps that each shuffle a corpus."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from issuerbook.workspace import staged

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
# Maps each session to its active write count and the config value from before the first write.
_active_writes: dict[SparkSession, tuple[int, str]] = {}


def stage(df: DataFrame) -> DataFrame:
    """Like `staged`, but delete shuffle files right after the write, so only one step's files are on disk at a time."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return staged(df, compression="zstd")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The config is session-wide, so the last concurrent write restores it."""
    with _lock:
        n_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writes[spark] = (n_writes + 1, original_value)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            n_writes, original_value = _active_writes.pop(spark)
            if n_writes > 1:
                _active_writes[spark] = (n_writes - 1, original_value)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
