"""Incremental refresh of daily trading tables by month.

Version metadata records which partitions of a stored table were rewritten. For tables partitioned by trade month,
this identifies the months to recompute without scanning any data, however many batches have been merged since.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from issuerbook.functions.control import null_safe_isin
from issuerbook.jobs.merge import Update
from issuerbook.plans.table import Monthly, Table
from issuerbook.sources.landing import Landed
from issuerbook.sources.layout import BY_TRADE_MONTH
from issuerbook.sources.warehouse import Sources, Version, Warehouse


def find_stale_months(
    warehouse: Warehouse, table: Monthly, source_stamps: Sources
) -> tuple[set[str], Sources]:
    """Return the months that are stale relative to `source_stamps`, and the stamps to record after recomputing them.

    A source keeps its old stamp if it is not partitioned by month or its previous version is unavailable. If the
    carried-forward input is not stored by month, all sources keep theirs, as the affected range cannot be determined.
    """
    table_version = warehouse.version(table.name)
    stale_months = set()
    stamps = dict(table_version.sources)
    if table.carried and not _is_partitioned_by_month(
        warehouse.version(table.carried.name)
    ):
        return stale_months, stamps
    for name, current_stamp in source_stamps.items():
        previous_stamp = stamps.get(name)
        if (
            not (isinstance(previous_stamp, int) and isinstance(current_stamp, int))
            or previous_stamp == current_stamp
        ):
            continue
        previous_version = warehouse.past_version(name, previous_stamp)
        current_version = warehouse.version(name)
        if _is_partitioned_by_month(previous_version) and _is_partitioned_by_month(
            current_version
        ):
            changed_months = set(
                map(_partition_month, current_version.rewritten_since(previous_version))
            )
            if changed_months and table.carried and name == table.carried.name:
                first_month = min(changed_months)
                changed_months.update(
                    month
                    for month in map(_partition_month, table_version.folders)
                    if month > first_month
                )
            stale_months, stamps[name] = stale_months | changed_months, current_stamp
    return stale_months, stamps


def recompute_months(
    warehouse: Warehouse,
    table: Monthly,
    months: Collection[str],
    read_table: Callable[[Table | Landed], DataFrame],
) -> Update:
    """Recompute the table for the given months. Inputs not partitioned by month are read in full via `read_table`."""
    last_month = max(months)

    def read_input(source: Table | Landed) -> DataFrame:
        version = warehouse.version(source.name)
        if _is_partitioned_by_month(version):
            month_filter = (
                (lambda month: month <= last_month)
                if source is table.carried
                else months.__contains__
            )
            return warehouse.read(source.name, _partitions(version, month_filter))
        return (
            read_table(source)
            if version or isinstance(source, Landed)
            else source(*map(read_input, source.inputs))
        )

    df = table(*map(read_input, table.inputs))
    df = df.where(null_safe_isin(warehouse.partition(df, BY_TRADE_MONTH), months))
    return Update(
        df, partitions=_partitions(warehouse.version(table.name), months.__contains__)
    )


def _is_partitioned_by_month(version: Version | None) -> bool:
    return bool(version) and version.layout["levels"] == BY_TRADE_MONTH.levels


def _partition_month(partition: str) -> str:
    return partition.rpartition("/")[2]


def _partitions(version: Version, month_filter: Callable[[str], bool]) -> list[str]:
    return [
        partition
        for partition in version.folders
        if month_filter(_partition_month(partition))
    ]
