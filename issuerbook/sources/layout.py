"""Partitioning and bucketing layouts that let reads and updates prune most of a table's partitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    regexp_replace,
)

from issuerbook.vocabulary import MARKETS

BUCKET = "bucket"
# Spark's partition directory value for both null and the empty string.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def company_code(df: DataFrame) -> Column:
    """Return the stock code: the `code` column if present, otherwise `company_key` without its market prefix."""
    return (
        col("code")
        if "code" in df.columns
        else regexp_replace("company_key", f"^({'|'.join(MARKETS)})", "")
    )


def code_bucket(code: Column, n_buckets: int) -> Column:
    """Return a stock code's bucket ID, which is consistent across tables and matches `bucketBy` and `repartition`."""
    return pmod(F.hash(code), lit(n_buckets))


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme: first by bucket if `by_company` is set, then by `levels`.

    `levels` maps each partition column to its SQL expression, which may just be an existing column.
    A `clustered` table is also written with `bucketBy` and `sortBy`, so Spark can join and aggregate it by
    code without a shuffle. Rows are shuffled by partition before writing unless `gathered` is false.
    Only merged tables are bucketed by company: their rows per company grow with the periods covered, not the loads.
    """

    levels: Mapping[str, str] = field(default_factory=dict)
    by_company: bool = False
    clustered: bool = False
    gathered: bool = True

    def names(self) -> list[str]:
        """Return the partition column names."""
        return [BUCKET] * self.by_company + list(self.levels)

    def folders(self, df: DataFrame, n_buckets: int) -> dict[str, Column]:
        """Return the partition expressions by name. An underscore prefix distinguishes empty strings from null."""
        string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
        partition_exprs = {
            name: (
                regexp_replace(name, r"\A(?=_|\z)", "_")
                if name in string_columns
                else expr(sql_expr)
            )
            for name, sql_expr in self.levels.items()
        }
        return (
            {BUCKET: code_bucket(company_code(df), n_buckets)}
            if self.by_company
            else {}
        ) | partition_exprs

    def partition(self, df: DataFrame, n_buckets: int) -> Column:
        """Return each row's partition name, such as `3/2024`, or an empty string for an unpartitioned table."""
        values = (
            value.cast("string") for value in self.folders(df, n_buckets).values()
        )
        return concat_ws(
            "/", *(coalesce(value, lit(_NULL_PARTITION)) for value in values)
        )

    def for_writing(
        self, df: DataFrame, retained_df: DataFrame | None, n_buckets: int
    ) -> DataFrame:
        """Distribute `df` for writing and add partition columns. Existing rows in `retained_df` skip the shuffle."""
        partition_exprs = self.folders(df, n_buckets)
        if self.by_company:
            df = df.repartition(n_buckets, company_code(df))
        elif self.levels and self.gathered:
            df = (
                df.withColumn("_folder", self.partition(df, 0))
                .hint("rebalance", "_folder")
                .drop("_folder")
            )
        return (df if retained_df is None else df.union(retained_df)).withColumns(
            partition_exprs
        )

    def as_written(self, df: DataFrame, string_columns: list[str]) -> DataFrame:
        """Unescape string partition columns by stripping the underscore prefix added by `folders`."""
        return df.withColumns(
            {
                name: regexp_replace(name, r"\A_", "")
                for name in self.levels
                if name in string_columns
            }
        )


def partitioned_by(*columns: str, gathered: bool = True) -> Layout:
    """Return a layout partitioned by the given table columns."""
    return Layout({name: name for name in columns}, gathered=gathered)


# Extracts the year from `2024/06`, `2024.12(E)` or `24년06월`, defaulting to 0 if there is none.
# Only digits are cast, because a failed cast costs an exception per row.
_REPORTING_YEAR_SQL = (
    "coalesce(cast(get(regexp_extract_all(date_text, '(19|20)[0-9]{2}', 0), 0) AS int), "
    "2000 + cast(get(regexp_extract_all(date_text, '^([0-9]{2})년', 1), 0) AS int), 0)"
)

UNPARTITIONED = Layout()
BY_COMPANY = Layout(by_company=True)
CLUSTERED = Layout(by_company=True, clustered=True)
# A page updates many years for one company, while a reporting season updates one year for all companies.
BY_COMPANY_AND_YEAR = Layout(
    {"year": _REPORTING_YEAR_SQL}, by_company=True, clustered=True
)
BY_TRADE_MONTH = Layout({"trade_month": "date_format(trade_date, 'yyyy-MM')"})
# Likewise, a trading day updates all companies, while a new share count updates all days for one company.
BY_COMPANY_AND_TRADE_MONTH = Layout(BY_TRADE_MONTH.levels, by_company=True)
