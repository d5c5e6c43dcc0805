"""Change detection for incremental updates: find the affected companies and the stored rows that changed."""

from collections.abc import Collection
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    lit,
    posexplode,
    transform,
)

from issuerbook.functions.control import literal_array
from issuerbook.plans.table import COMPANY_CODE, Table
from issuerbook.sources.layout import code_bucket, company_code
from issuerbook.sources.warehouse import Warehouse

# Maximum number of companies tracked individually; this many codes take a few megabytes to store and broadcast.
# Larger updates treat every company as affected, which changes the cost but not the result.
FEW_COMPANIES = 200_000


class Scope(NamedTuple):
    """A company filter defined by `codes` and the `buckets` containing them. Defaults to all companies."""

    codes: DataFrame | None = None
    buckets: Collection[int] = ()

    @classmethod
    def of(cls, warehouse: Warehouse, codes: Collection[str | None] | None) -> Self:
        if codes is None or len(codes) > FEW_COMPANIES:
            return cls()
        single_row_df = warehouse.spark.sql("VALUES (0)")
        code_array = literal_array(codes)
        buckets = array_distinct(
            transform(code_array, lambda code: code_bucket(code, warehouse.n_buckets))
        )
        codes_df = broadcast(
            single_row_df.select(explode(code_array).alias("_in_scope"))
        )
        return cls(codes_df, set(single_row_df.select(buckets).first()[0]))

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows for in-scope companies."""
        return rows if self.codes is None else self._joined(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame | None:
        """Return the rows for out-of-scope companies, or None if the scope is unrestricted."""
        return None if self.codes is None else self._joined(rows, "left_anti")

    def partitions(self, warehouse: Warehouse, name: str) -> list[str]:
        """Return the partitions of a stored table that may contain in-scope rows."""
        version = warehouse.version(name)
        if self.codes is None or version.n_buckets != warehouse.n_buckets:
            return list(version.folders)
        return version.partitions_in(self.buckets)

    def read(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Read the in-scope rows of a stored table, pruning all other buckets."""
        return self.within(warehouse.read(name, self.partitions(warehouse, name)))

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            self.codes, company_code(rows).eqNullSafe(col("_in_scope")), how
        )


class ChangeSet(NamedTuple):
    """The partitions and keys affected by a set of rows. `keys` is None if there are too many to track."""

    partitions: set[str]
    keys: list[str | None] | None


def get_change_set(warehouse: Warehouse, table: Table, rows: DataFrame) -> ChangeSet:
    """Return the table partitions and keys that `rows` map to."""
    return _touched(rows.select(_key_and_partition_columns(warehouse, table, rows)))


def diff_rows(
    warehouse: Warehouse, table: Table, old_df: DataFrame, new_df: DataFrame
) -> ChangeSet:
    """Return the partitions and keys whose rows differ, counting duplicates. Co-bucketed inputs avoid a shuffle."""
    key_cols = [COMPANY_CODE] if table.key == COMPANY_CODE else []
    value_cols = [f"value{i}" for i in range(len(new_df.drop(*key_cols).columns))]

    def with_sign(rows: DataFrame, sign: int) -> DataFrame:
        keyed_df = rows.select(
            *_key_and_partition_columns(warehouse, table, new_df), "*", lit(sign)
        ).drop(*key_cols)
        return keyed_df.toDF("key", "partition", *value_cols, "sign")

    # Spark preserves bucketing across a union only if each side has the code column exactly once, under an alias.
    union_df = with_sign(new_df, 1).union(with_sign(old_df, -1))
    net_counts_df = union_df.groupBy("key", "partition", *value_cols).agg(
        F.sum("sign").alias("balance")
    )
    return _touched(net_counts_df.where(col("balance") != 0))


def collect_codes_if_few(rows: DataFrame) -> set[str | None] | None:
    """Collect the distinct company codes, or return None if there are more than `FEW_COMPANIES`."""
    codes = rows.select(company_code(rows)).distinct().take(FEW_COMPANIES + 1)
    return {code for (code,) in codes} if len(codes) <= FEW_COMPANIES else None


def get_changed_keys(
    warehouse: Warehouse, name: str, since_stamp: int
) -> set[str | None] | None:
    """Return the keys changed since the given version stamp, or None if they are unknown or too many to track."""
    keys = set()
    for stamp in range(since_stamp + 1, warehouse.version(name).stamp + 1):
        version = warehouse.past_version(name, stamp)
        if version is None or version.changes is None or len(keys) > FEW_COMPANIES:
            return None
        keys.update(version.changes)
    return keys


def _key_and_partition_columns(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> list[Column]:
    key = (
        company_code(rows)
        if table.key == COMPANY_CODE
        else col(table.key) if table.key else lit(None)
    )
    return [
        key.cast("string").alias("key"),
        warehouse.partition(rows, table.layout).alias("partition"),
    ]


def _touched(addresses: DataFrame) -> ChangeSet:
    """Collect distinct partitions and keys. Keys are capped; partitions (buckets, years, days) don't grow with rows."""
    distinct_df = addresses.select(
        posexplode(array("partition", "key")).alias("is_key", "name")
    ).distinct()
    entries = distinct_df.take(2 * FEW_COMPANIES + 1)
    keys = [name for is_key, name in entries if is_key]
    if len(entries) > 2 * FEW_COMPANIES:
        entries, keys = distinct_df.where(col("is_key") == 0).collect(), None
    within_limit = keys is not None and len(keys) <= FEW_COMPANIES
    return ChangeSet(
        {name for is_key, name in entries if not is_key}, keys if within_limit else None
    )
