"""Creation and cleanup of staging tables in shared storage.

`staged` materializes a DataFrame that is read more than once. The staging table belongs to the innermost open
`workspace` and is deleted on exit, unless a result still reads it, in which case ownership passes to the parent
workspace. Only directories created by staging are ever deleted. Tables staged outside a workspace are kept.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from issuerbook.session import scratch_path, unsorted
from issuerbook.sources.bucketing import read_bucketed, write_bucketed

# A task reads whole row groups, which could hold tens of millions of narrow rows without this limit.
_ROWS_PER_FILE = 500_000

_current_workspace: ContextVar["Workspace | None"] = ContextVar(
    "workspace", default=None
)


class Workspace:
    """Tracks the staging tables owned by one pipeline step."""

    def __init__(self, parent: "Workspace | None"):
        self._outer = parent
        self._made: dict[str, SparkSession] = {}

    def keep(self, result: DataFrame) -> DataFrame:
        """Exclude the staging tables that `result` reads from cleanup, passing them to the parent workspace if any."""
        for path in self._read_by(result):
            spark = self._made.pop(path)
            if self._outer:
                self._outer._made[path] = spark
        return result

    def release(self, but: DataFrame | None = None) -> None:
        """Delete the staging tables, except those that the `but` DataFrame reads. Loops call this every iteration."""
        for path in self._made.keys() - (set() if but is None else self._read_by(but)):
            spark = self._made.pop(path)
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )

    def _read_by(self, df: DataFrame) -> set[str]:
        """Return the staging paths that `df` reads, matched by unique directory name as Spark may normalize paths."""
        dir_names = (
            {name for file in df.inputFiles() for name in file.split("/")[:-1]}
            if self._made
            else set()
        )
        return {path for path in self._made if path.rpartition("/")[2] in dir_names}


@contextmanager
def workspace() -> Iterator[Workspace]:
    """Track the tables staged within the block and delete them on exit, even after an error."""
    scope = Workspace(_current_workspace.get())
    token = _current_workspace.set(scope)
    try:
        yield scope
    finally:
        _current_workspace.reset(token)
        scope.release()


def tidy[**P](function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job or operator to clean up its staging tables, except those that its result reads."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with workspace() as scope:
            return scope.keep(function(*args, **kwargs))

    return wrapper


def staged(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet in shared storage so it can be reused without recomputation.

    The staged data survives executor loss, and its actual size lets Spark decide whether to broadcast it.
    Set `partition_by` to a low-cardinality column to enable partition pruning on it.
    """
    spark = df.sparkSession
    path = _allocate_scratch_path(spark)
    if partition_by:
        with unsorted(df) as output_df:
            writer = output_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
            writer.parquet(path, partitionBy=partition_by, compression=compression)
    else:
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def stage_by_code(df: DataFrame, n_buckets: int) -> DataFrame:
    """Like `staged`, but bucket merged rows by code so they can join a clustered table without another shuffle."""
    spark = df.sparkSession
    path = _allocate_scratch_path(spark)
    write_bucketed(
        spark, df.repartition(n_buckets, "code").write, f"{path}/rows", n_buckets
    )
    return read_bucketed(spark, path, ["rows"], df.schema, n_buckets)


def _allocate_scratch_path(spark: SparkSession) -> str:
    path = scratch_path(spark, "staged")
    if owner := _current_workspace.get():
        owner._made[path] = spark
    return path
