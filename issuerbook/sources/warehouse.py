"""Versioned Parquet tables that can be overwritten while they are being read.

Spark's overwrite mode deletes a table before writing the new data, so a job could neither merge into the
table it reads nor recover from an interrupted write. Instead, every write goes to a new directory and is
committed by creating a small version file that lists the table's data directories:

    <table>/data/write=<id>/[<partition column>=<value>/...]*.parquet
    <table>/versions/<number>.json

Spark discovers the partition columns from the paths, so filters on them benefit from partition pruning.
Nothing is ever deleted. `Warehouse.superseded` lists what a retention policy may remove.
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from issuerbook.session import scratch_path, unsorted
from issuerbook.sources.bucketing import read_bucketed, write_bucketed
from issuerbook.sources.folder import HadoopFolder
from issuerbook.sources.layout import UNPARTITIONED, Layout

CODE_BUCKETS_CONF = "spark.issuerbook.codeBuckets"
WRITE_COLUMN = "write"

Sources = Mapping[str, int | str | None]

_MIN_BUCKETS = 8
_BYTES_PER_BUCKET = 2**30
# One task sorts, groups and writes a whole bucket, and a gigabyte of Parquet can hold 200 million cells.
_ROWS_PER_BUCKET = 4_000_000
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table.

    `folders` maps each partition to its directory. `schema` holds the table's `columns`, followed by any derived
    partition columns. `stamp` is the number of the last version that changed data, and `changes` lists the keys
    changed by this version, if known. `sources` holds the stamps of the inputs the table was built from.
    """

    number: int
    stamp: int
    columns: list[str]
    schema: dict
    layout: dict
    n_buckets: int
    folders: dict[str, str]
    changes: list | None
    sources: Sources

    def partitions_in(self, buckets: Collection[int]) -> list[str]:
        """Return the partitions in the given buckets. The table must be bucketed by company."""
        return [
            partition
            for partition in self.folders
            if int(partition.partition("/")[0]) in buckets
        ]

    def rewritten_since(self, base: "Version") -> set[str]:
        """Return the partitions added, overwritten or dropped since the `base` version."""
        return {
            partition for partition, _ in self.folders.items() ^ base.folders.items()
        }


class Warehouse:
    """The tables under one root folder; without a root, a fresh one under `spark.checkpoint.dir`.

    An instance sees each table as it was when first asked for, plus its own writes. If another
    writer has replaced the table since, writing fails instead of undoing that writer's work.
    `landed_bytes` and `landed_rows` tell how large a new warehouse's first delivery is.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        landed_bytes: Callable[[], int] = int,
        landed_rows: Callable[[], int] = int,
    ):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark, "warehouse")
        self.folder = HadoopFolder(spark, self.root)
        self._landed_bytes = landed_bytes
        self._landed_rows = landed_rows
        self._sizing = threading.Lock()
        self._n_buckets = int(spark.conf.get(CODE_BUCKETS_CONF, None) or 0)
        self._seen: dict[str, Version | None] = {}
        self._opened: dict[tuple, DataFrame] = {}

    @property
    def n_buckets(self) -> int:
        """The bucket count: `CODE_BUCKETS_CONF` if set, otherwise fixed by the initial load's size and row count."""
        with self._sizing:
            if not self._n_buckets:
                if not self.folder.exists("settings/buckets"):
                    buckets_by_rows = self._landed_rows() // _ROWS_PER_BUCKET
                    target_buckets = max(
                        _MIN_BUCKETS,
                        self._landed_bytes() // _BYTES_PER_BUCKET,
                        buckets_by_rows,
                    )
                    max_buckets = int(
                        self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
                    )
                    self.folder.create_text(
                        "settings/buckets", str(min(target_buckets, max_buckets))
                    )
                self._n_buckets = int(self.folder.read_text("settings/buckets"))
        return self._n_buckets

    def version(self, name: str) -> Version | None:
        """Return the table's current version, or None if it has never been written."""
        if name not in self._seen:
            file = self.folder.last_match(f"{name}/versions/*.json")
            self._seen.setdefault(
                name,
                (
                    self.past_version(name, int(file.removesuffix(".json")))
                    if file
                    else None
                ),
            )
        return self._seen[name]

    def past_version(self, name: str, number: int) -> Version | None:
        """Return the version with the given number, or None if its version file no longer exists."""
        file = _version_file(name, number)
        return (
            Version(**json.loads(self.folder.read_text(file)))
            if self.folder.exists(file)
            else None
        )

    def tables(self) -> list[str]:
        """Return the names of all stored tables."""
        return [name for name in self.folder.entries("") if self.version(name)]

    def create_views(self) -> None:
        """Register each stored table as a temporary view of the same name, including its partition columns."""
        for name in self.tables():
            self.scan(name).createOrReplaceTempView(name)

    def has_layout(self, name: str, layout: Layout) -> bool:
        """Return whether the table exists with the given layout and the current bucket count."""
        version = self.version(name)
        return bool(version) and (version.layout, version.n_buckets) == (
            asdict(layout),
            self._buckets_of(layout),
        )

    def partition(self, rows: DataFrame, layout: Layout) -> Column:
        """Return the name of each row's target partition."""
        return layout.partition(rows, self._buckets_of(layout))

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read the table, or only the given partitions. Defaults to the current version."""
        df = self.scan(name, partitions, version)
        return df.drop(*df.columns[len((version or self.version(name)).columns) :])

    def scan(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Like `read`, but include derived partition columns such as `year`."""
        version = version or self.version(name)
        if version is None:
            raise LookupError(f"no table {name} in {self.root}")
        selected = (
            version.folders.keys()
            if partitions is None
            else version.folders.keys() & partitions
        )
        cache_key = (name, version.stamp, frozenset(selected))
        if cache_key not in self._opened:
            self._opened[cache_key] = self._open(
                name, version, sorted(map(version.folders.get, selected))
            )
        return self._opened[cache_key]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = UNPARTITIONED,
        *,
        cleared: Collection[str] | None = None,
        carried: DataFrame | None = None,
        changes: list | None = None,
        sources: Sources | None = None,
        options: Mapping[str, int | str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the full stored table.

        If `cleared` is given, overwrite only those partitions and any that receive rows, keeping the rest.
        `carried` holds existing rows of the table, which are rewritten without a shuffle. `changes` and
        `sources` are recorded in the `Version`, and `options` are passed to the Parquet writer.
        """
        base = self.version(name)
        folder = f"data/{WRITE_COLUMN}={uuid.uuid4().hex}"
        n_buckets = self._buckets_of(layout)
        partitioned_df = layout.for_writing(rows, carried, n_buckets)
        path = self.folder.path(f"{name}/{folder}")
        with (
            nullcontext(partitioned_df) if layout.gathered else unsorted(partitioned_df)
        ) as output_df:
            writer = output_df.write.options(**options or {}).partitionBy(
                layout.names()
            )
            if layout.clustered:
                write_bucketed(self.spark, writer, path, n_buckets)
            else:
                writer.parquet(path)
        retained = base.folders.keys() - cleared if base and cleared is not None else ()
        folders = {
            partition: base.folders[partition] for partition in retained
        } | self._partitions(name, folder, layout)
        number = base.number + 1 if base else 1
        metadata = (
            rows.columns,
            partitioned_df.schema.jsonValue(),
            asdict(layout),
            n_buckets,
        )
        self._commit(
            name, Version(number, number, *metadata, folders, changes, sources or {})
        )
        return self.read(name)

    def confirm(self, name: str, sources: Sources) -> None:
        """Mark the table as up to date with `sources`, making a metadata-only commit if they have changed."""
        base = self.version(name)
        if base.sources != sources:
            self._commit(
                name, replace(base, number=base.number + 1, changes=[], sources=sources)
            )

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Write CSV files with a header to a new directory under `exports/<name>` and return its path.

        Directory names sort chronologically, and a completed export contains a `_SUCCESS` marker.
        """
        path = self.folder.path(f"exports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        rows.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)
        return path

    def superseded(self, name: str) -> list[str]:
        """List data directories not referenced by the current version. Only delete them while no job is running."""
        version = self.version(name)
        referenced = set(version.folders.values()) if version else set()
        ancestors = {
            folder.rsplit("/", n)[0]
            for folder in referenced
            for n in range(1, folder.count("/"))
        } | {"data"}
        existing = {
            f"{parent}/{entry}"
            for parent in ancestors
            for entry in self.folder.entries(f"{name}/{parent}")
        }
        unreferenced = (
            f"{name}/{folder}" for folder in sorted(existing - referenced - ancestors)
        )
        return [
            self.folder.path(folder)
            for folder in unreferenced
            if self.folder.is_folder(folder)
        ]

    def _buckets_of(self, layout: Layout) -> int:
        return self.n_buckets if layout.by_company else 0

    def _commit(self, name: str, version: Version) -> None:
        self.folder.create_text(
            _version_file(name, version.number), json.dumps(vars(version))
        )
        self._seen[name] = version

    def _open(self, name: str, version: Version, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        layout = Layout(**version.layout)
        table_path = self.folder.path(name)
        paths = [f"{table_path}/{folder}" for folder in folders]
        if not (layout.names() and folders):
            return self.spark.read.schema(schema).parquet(*paths)
        read_schema = StructType(list(schema)).add(WRITE_COLUMN, StringType())
        if layout.clustered:
            relative_paths = [folder.removeprefix("data/") for folder in folders]
            df = read_bucketed(
                self.spark,
                f"{table_path}/data",
                relative_paths,
                read_schema,
                version.n_buckets,
            )
        else:
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", f"{table_path}/data")
                .parquet(*paths)
            )
        string_columns = [
            name for name in version.columns if schema[name].dataType == StringType()
        ]
        return layout.as_written(df, string_columns).select(
            [f"`{name.replace('`', '``')}`" for name in schema.names]
        )

    def _partitions(self, name: str, folder: str, layout: Layout) -> dict[str, str]:
        """Map each partition produced by a write to its directory."""
        depth = len(layout.names())
        leaf_dirs = (
            path.rsplit("/", depth)[1:]
            for path in self.folder.matches(f"{name}/{folder}{'/*=*' * depth}")
        )
        return {
            "/".join(
                unquote(segment.partition("=")[2]) for segment in segments
            ): "/".join([folder, *segments])
            for segments in leaf_dirs
        }


def _version_file(name: str, number: int) -> str:
    return f"{name}/versions/{number:010d}.json"
