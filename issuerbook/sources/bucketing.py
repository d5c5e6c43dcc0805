"""Writing and reading Parquet files that are bucketed by stock code.

Spark reads bucket specifications only from its catalog, so each write and read registers an external table
over the files and drops it once Spark has built the plan. Dropping the table does not affect the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, n_buckets: int
) -> None:
    """Write Parquet files to a new folder, bucketed and sorted by `code`."""
    with _temporary_table(spark) as table:
        writer.bucketBy(n_buckets, "code").sortBy("code").saveAsTable(
            table, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: StructType,
    n_buckets: int,
) -> DataFrame:
    """Read `folders` under `base_path` as a bucketed scan, so that joining or grouping by `code` needs no shuffle."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet OPTIONS (basePath {_sql_literal(base_path)}) "
            f"CLUSTERED BY (code) SORTED BY (code) INTO {n_buckets} BUCKETS "
            f"LOCATION {_sql_literal(base_path + '/{' + ','.join(folders) + '}')}"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"issuerbook_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
