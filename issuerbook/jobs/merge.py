"""Incremental merges of new data into stored tables, reading as little existing data as possible."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from issuerbook.functions.control import null_safe_isin
from issuerbook.jobs.changes import Scope, collect_codes_if_few, get_change_set
from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.table import COMPANY_CODE, CellHistory, History, Rollup
from issuerbook.sources.warehouse import Version, Warehouse


class Update(NamedTuple):
    """Replacement `rows` for the companies in `scope` within `partitions` (all partitions by default)."""

    rows: DataFrame
    scope: Scope = Scope()
    partitions: Collection[str] | None = None


def merge_delivery(
    warehouse: Warehouse,
    history: History,
    batch_df: DataFrame,
    other_inputs: list[DataFrame],
    affected_codes: set | None,
) -> Update:
    """Merge a staged batch with the stored history, limited to the partitions and companies the batch touches.

    `affected_codes` identifies companies affected by changes to the history's other inputs, such as delistings.
    These are merged again across all their partitions. None means every company.
    """
    scope, partitions = Scope(), None
    if affected_codes is not None and warehouse.has_layout(
        history.name, history.layout
    ):
        partitions, batch_codes = get_change_set(warehouse, history, batch_df)
        if affected_codes:
            partitions.update(
                Scope.of(warehouse, affected_codes).partitions(warehouse, history.name)
            )
        if history.key == COMPANY_CODE and batch_codes is not None:
            scope = Scope.of(warehouse, affected_codes.union(batch_codes))
    combined_df = union_by_name(
        [batch_df, scope.within(warehouse.read(history.name, partitions))]
    ).select(batch_df.columns)
    return Update(
        history(
            combined_df.distinct() if isinstance(history, CellHistory) else combined_df,
            *other_inputs
        ),
        scope,
        partitions,
    )


def update_rollup(
    warehouse: Warehouse, rollup: Rollup, previous_version: Version, scope: Scope
) -> DataFrame:
    """Merge the stored rollup with the source partitions rewritten since `previous_version`.

    An overwritten partition may no longer contain a row that the rollup had selected. Only in that case, and only
    for the affected companies, are the other partitions scanned for a replacement.
    """
    (source,) = rollup.inputs
    changed_partitions = warehouse.version(source.name).rewritten_since(
        previous_version
    )
    changed_df = scope.within(warehouse.read(source.name, changed_partitions))
    rollup_df = scope.read(warehouse, rollup.name)
    in_changed_partition = null_safe_isin(
        warehouse.partition(rollup_df, source.layout), changed_partitions
    )
    candidate_dfs = [rollup_df.where(~in_changed_partition), changed_df]
    if changed_partitions & previous_version.folders.keys():
        codes_to_rescan = collect_codes_if_few(
            rollup_df.where(in_changed_partition).subtract(changed_df)
        )
        if codes_to_rescan is None or codes_to_rescan:
            candidate_dfs.append(
                Scope.of(warehouse, codes_to_rescan).read(warehouse, source.name)
            )
    return rollup(union_by_name(candidate_dfs))
