"""Lineage tracking: the sources of each stored table and the companies affected by upstream changes.

A table's inputs are resolved recursively until they reach stored or raw tables, which are its sources. Each table
version records one stamp per source. Comparing the recorded stamps with the current ones shows whether the table
is up to date, regardless of which run changed the sources or where that run stopped.
"""

import threading
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql.functions import col

from issuerbook.functions.control import null_safe_isin
from issuerbook.jobs.changes import get_changed_keys, collect_codes_if_few
from issuerbook.plans.table import COMPANY_CODE, History, Table
from issuerbook.sources.landing import CODE_LISTS, INDUSTRY_CLASSES, Landed, Landing
from issuerbook.sources.warehouse import Sources, Warehouse

# These reference lists are read directly from the landing zone. Snapshots are stored only for change detection.
_SNAPSHOT_TABLES = {
    raw_table: Table(f"{raw_table.name}_last_seen", lambda df: df, (raw_table,), key)
    for raw_table, key in ((CODE_LISTS, COMPANY_CODE), (INDUSTRY_CLASSES, "code5"))
}


class Lineage:
    """Tracks source version stamps for a single run.

    Incoming batches are unversioned. Their stamp is the `run_id` if set, otherwise None, which is always treated as
    changed. `keep_copy` stores a snapshot of a reference list if it differs from the existing snapshot.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        keep_copy: Callable[[Table], object],
    ):
        self.run_id: str | None = None
        self._landing = landing
        self._warehouse = warehouse
        self._keep_copy = keep_copy
        self._copied: set[Landed] = set()
        self._copying = {raw_table: threading.Lock() for raw_table in _SNAPSHOT_TABLES}

    def sources(self, table: Table) -> Sources:
        """Return the current stamp of each source, excluding a history table's incoming batch."""
        source_tables = set(self._origins(_dependencies(table)))
        stamps = {
            source.name: self._stamp(source)
            for source in source_tables - _SNAPSHOT_TABLES.keys()
        }
        # A table that reads an unstamped batch is always rebuilt, so skip change detection on the reference lists.
        all_stamped = None not in stamps.values()
        return stamps | {
            source.name: self._list_stamp(source) if all_stamped else None
            for source in source_tables & _SNAPSHOT_TABLES.keys()
        }

    def is_current(self, table: Table, source_stamps: Sources) -> bool:
        """Return whether the stored table has the expected layout and was built from these source versions."""
        if None in source_stamps.values() or not self._warehouse.has_layout(
            table.name, table.layout
        ):
            return False
        return self._warehouse.version(table.name).sources == source_stamps

    def is_behind(self, table: Table) -> bool:
        """Return whether the table is stored but stale because an upstream stored table or reference list changed."""
        version = self._warehouse.version(table.name)
        stamps = self.sources(table).items() if version else ()
        return any(
            isinstance(stamp, int) and stamp != version.sources.get(name)
            for name, stamp in stamps
        )

    def affected(self, table: Table, source_stamps: Sources) -> set[str | None] | None:
        """Return the codes of companies that upstream changes may affect, or None if any company could be affected."""
        recorded_stamps = self._warehouse.version(table.name).sources

        def find_affected_by_inputs(
            consumer: Table, inputs: Sequence[Table | Landed]
        ) -> set | None:
            code_sets = [
                (
                    find_affected_by_source(consumer, dep)
                    if self._is_origin(dep)
                    else find_affected_by_inputs(dep, dep.inputs)
                )
                for dep in inputs
            ]
            return (
                None
                if None in code_sets
                or (any(code_sets) and consumer.key != COMPANY_CODE)
                else set().union(*code_sets)
            )

        def find_affected_by_source(
            consumer: Table, source: Table | Landed
        ) -> set | None:
            previous_stamp = recorded_stamps.get(source.name)
            current_stamp = source_stamps[source.name]
            if current_stamp is not None and current_stamp == previous_stamp:
                return set()
            stored_table = _SNAPSHOT_TABLES.get(source, source)
            if not (
                isinstance(previous_stamp, int)
                and isinstance(current_stamp, int)
                and consumer.key == COMPANY_CODE
            ):
                return None
            changed_keys = get_changed_keys(
                self._warehouse, stored_table.name, previous_stamp
            )
            if changed_keys is None or stored_table.key == COMPANY_CODE:
                return changed_keys
            return (
                self._members(table, stored_table.key, changed_keys)
                if consumer is table
                else None
            )

        return find_affected_by_inputs(table, _dependencies(table))

    def _members(
        self, table: Table, group_column: str | None, group_keys: set
    ) -> set | None:
        """Return the stored company codes in these groups, or None if the column is missing or there are too many."""
        if group_column not in self._warehouse.version(table.name).columns:
            return None
        return collect_codes_if_few(
            self._warehouse.read(table.name).where(
                null_safe_isin(col(group_column), group_keys)
            )
        )

    def _is_origin(self, source: Table | Landed) -> bool:
        return isinstance(source, Landed) or bool(self._warehouse.version(source.name))

    def _origins(self, inputs: Sequence[Table | Landed]) -> Iterator[Table | Landed]:
        for source in inputs:
            yield from (
                [source] if self._is_origin(source) else self._origins(source.inputs)
            )

    def _stamp(self, source: Table | Landed) -> int | str | None:
        return (
            self.run_id
            if isinstance(source, Landed)
            else self._warehouse.version(source.name).stamp
        )

    def _list_stamp(self, raw_table: Landed) -> int | None:
        with self._copying[raw_table]:
            if raw_table not in self._copied and self._landing.has(raw_table):
                self._keep_copy(_SNAPSHOT_TABLES[raw_table])
                self._copied.add(raw_table)
        return (
            self._stamp(_SNAPSHOT_TABLES[raw_table])
            if raw_table in self._copied
            else None
        )


def _dependencies(table: Table) -> Sequence[Table | Landed]:
    return table.inputs[1:] if isinstance(table, History) else table.inputs
