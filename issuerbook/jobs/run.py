"""Execution context for jobs: reads from a landing folder and publishes to a warehouse."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from issuerbook.functions.control import null_safe_isin
from issuerbook.jobs.changes import Scope, diff_rows
from issuerbook.jobs.lineage import Lineage
from issuerbook.jobs.merge import Update, merge_delivery, update_rollup
from issuerbook.jobs.months import find_stale_months, recompute_months
from issuerbook.plans.table import (
    COMPANY_CODE,
    CellHistory,
    History,
    Monthly,
    Rollup,
    Snapshots,
    Table,
)
from issuerbook.session import small_splits
from issuerbook.sources.landing import Landed, Landing
from issuerbook.sources.warehouse import Sources, Warehouse
from issuerbook.workspace import staged, stage_by_code, workspace

log = logging.getLogger(__name__)

CONCURRENT_JOBS = 8


def _with_small_splits(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(step)
    def wrapper(run: "Run", *args, **kwargs) -> DataFrame:
        with small_splits(run.spark):
            return step(run, *args, **kwargs)

    return wrapper


class Run:
    """A single execution of a job.

    Input tables are read from the warehouse if they have been published, and are otherwise derived
    from the landing folder on the fly. Every job therefore works on an empty warehouse, and a
    routine batch only needs to contain new data.

    Publishing is incremental. Up-to-date tables are skipped. Stale tables are recomputed for the affected
    months and companies, where the table type supports it, and only changed partitions are written.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.landing = Landing(spark, landing_dir)
        self.warehouse = Warehouse(
            spark, warehouse_dir, self.landing.folder.size, self.landing.count_cells
        )
        self._lineage = Lineage(
            self.landing,
            self.warehouse,
            lambda table: self.update(table, Update(self.derive(table))),
        )
        # Each raw table's files are listed once, so all results of a run reflect the same files.
        self._given: dict[Table | Landed, DataFrame] = {}
        self._derived: dict[Table, DataFrame] = {}

    def resume(self) -> None:
        """Skip the merges and tables that a resumable run has already completed for the same landed files."""
        self._lineage.run_id = f"files-{self.landing.fingerprint()}"

    def read(self, source: Table | Landed) -> DataFrame:
        """Return the current rows of a raw or declared table."""
        if source in self._given:
            return self._given[source]
        if isinstance(source, Landed):
            return self._given.setdefault(source, self.landing.read(source))
        if (stored := self.stored(source)) is not None:
            return stored
        if isinstance(source, CellHistory):
            return self.read(source.delivery)
        derived = self._derived
        if source not in derived:
            derived[source] = self.derive(source)
        return derived[source]

    def is_stored(self, table: Table) -> bool:
        return bool(self.warehouse.version(table.name))

    def stored(self, table: Table) -> DataFrame | None:
        """Read a table from the warehouse, or return None if it has not been published."""
        return self.warehouse.read(table.name) if self.is_stored(table) else None

    def derive(self, table: Table, **options) -> DataFrame:
        """Compute a table from its current inputs, ignoring any stored version of it."""
        return table(*map(self.read, table.inputs), **options)

    def substitute(self, source: Table | Landed, rows: DataFrame) -> None:
        """Override `source` with `rows` for all later reads in this run."""
        self._given[source] = rows
        self._derived = {}

    def stage(self, table: Table) -> None:
        """Materialize a table once for reuse across steps, unless it is already in the warehouse."""
        if not self.is_stored(table):
            self.substitute(table, staged(self.read(table)))

    @_with_small_splits
    def publish(self, table: Table) -> DataFrame:
        """Refresh a table in the warehouse and return the stored result. For a history table, merge its incoming batch."""
        sources = self._lineage.sources(table)
        if isinstance(table, History):
            sources |= {"delivery": self._lineage.run_id}
        if self._lineage.is_current(table, sources):
            log.info("%s is current", table.name)
            return self.warehouse.read(table.name)
        if isinstance(table, History):
            return self._merge(table, self.read(table.delivery), sources)
        if isinstance(table, Snapshots):
            return self.store(table, self.derive(table), cleared=(), sources=sources)
        if not (table.key and self.warehouse.has_layout(table.name, table.layout)):
            return self.store(table, self.derive(table), sources=sources)
        if isinstance(table, Monthly):
            self._update_months(table, sources)
            if self._lineage.is_current(table, sources):
                return self.warehouse.read(table.name)
        scope = Scope.of(
            self.warehouse,
            (
                self._lineage.affected(table, sources)
                if table.key == COMPANY_CODE
                else None
            ),
        )
        rows = scope.within(self._recomputed(table, scope))
        if rows.columns != self.warehouse.version(table.name).columns:
            return self.store(table, self.derive(table), sources=sources)
        return self.update(
            table,
            Update(rows, scope, scope.partitions(self.warehouse, table.name)),
            sources,
        )

    def take_in(self, table: Table, *dependents: Table) -> None:
        """Publish a table, then its `dependents`, if its raw table has landed. Empty input never overwrites a table."""
        if self.landing.has(table.source) and not (
            self.is_stored(table) and self.read(table.source).isEmpty()
        ):
            self.in_turn(table, *dependents)()

    def is_outdated(self, table: Table) -> bool:
        """Return whether a table is stored, is stale relative to its inputs, and can be rebuilt."""
        if not self._lineage.is_behind(table):
            return False
        if missing := sorted(
            {name for source in table.inputs for name in self._missing(source)}
        ):
            log.warning(
                "%s is out of date, but cannot be rebuilt without %s",
                table.name,
                ", ".join(missing),
            )
        return not missing

    def publish_together(self, *tables: Table) -> list[DataFrame]:
        """Publish independent tables concurrently."""
        return self.together(*(partial(self.publish, table) for table in tables))

    def in_turn(self, *tables: Table) -> Callable[[], list[DataFrame]]:
        """Return a step for `together` that publishes tables sequentially."""
        return lambda: [self.publish(table) for table in tables]

    def together(self, *steps: Callable[[], Any]) -> list:
        """Run independent steps as concurrent Spark jobs. If one fails, the others still finish."""
        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            futures = [self._start(pool, step) for step in steps]
        return [future.result() for future in futures]

    def each_when_ready(
        self, step: Callable[[Table], Any], tables: Sequence[Table]
    ) -> None:
        """Run a step for each table as soon as it has succeeded for that table's dependencies earlier in `tables`."""

        def run_after_upstream(upstream_futures: list[Future], table: Table) -> None:
            for upstream_future in upstream_futures:
                upstream_future.result()
            step(table)

        futures = {}
        with ThreadPoolExecutor(len(tables)) as pool:
            for table in tables:
                upstream_futures = [
                    future
                    for candidate, future in futures.items()
                    if table.reads(candidate)
                ]
                futures[table] = self._start(
                    pool, partial(run_after_upstream, upstream_futures, table)
                )
        for future in futures.values():
            future.result()

    @_with_small_splits
    def merge(self, history: History, batch: DataFrame) -> DataFrame:
        """Merge a batch with the schema of `history.delivery` into the history table, and return the stored result."""
        return self._merge(
            history, batch, self._lineage.sources(history) | {"delivery": None}
        )

    def update(
        self, table: Table, update: Update, sources: Sources | None = None
    ) -> DataFrame:
        """Write only the partitions that an update changes, and return the table.

        Rows of other companies in those partitions are copied without a shuffle. If the table is not stored in
        its declared layout, or its stored columns differ, the update must contain all rows.
        """
        warehouse, (rows, scope, partitions) = self.warehouse, update
        if (
            not warehouse.has_layout(table.name, table.layout)
            or warehouse.version(table.name).columns != rows.columns
        ):
            if scope.codes is not None:
                raise ValueError(
                    f"the stored {table.name} has other columns, and must be built anew"
                )
            return self.store(table, rows, sources=sources)
        with workspace():
            rows = (
                stage_by_code(rows, warehouse.n_buckets)
                if table.layout.clustered
                else staged(rows)
            )
            changed_partitions, keys = diff_rows(
                warehouse,
                table,
                scope.within(warehouse.read(table.name, partitions)),
                rows,
            )
            if changed_partitions:
                rows = rows.where(
                    null_safe_isin(
                        warehouse.partition(rows, table.layout), changed_partitions
                    )
                )
                retained = scope.outside(warehouse.read(table.name, changed_partitions))
                return self.store(
                    table,
                    rows,
                    cleared=changed_partitions,
                    carried=retained,
                    changes=keys,
                    sources=sources,
                )
        log.info("%s is unchanged", table.name)
        warehouse.confirm(table.name, sources or {})
        return warehouse.read(table.name)

    def store(self, table: Table, rows: DataFrame, **kwargs) -> DataFrame:
        """Overwrite all or part of a table with `rows` (see `Warehouse.replace`), and return the table."""
        stored = self.warehouse.replace(
            table.name, rows, table.layout, options=table.write_options, **kwargs
        )
        self._derived = {}
        log.info("published %s in %s", table.name, self.warehouse.root)
        return stored

    def _start(self, pool: ThreadPoolExecutor, step: Callable[[], Any]) -> Future:
        """Submit a step that inherits the caller's workspace and Spark local properties."""
        return pool.submit(
            copy_context().run, inheritable_thread_target(self.spark)(step)
        )

    def _merge(self, history: History, batch: DataFrame, sources: Sources) -> DataFrame:
        other_inputs = [self.read(source) for source in history.inputs[1:]]
        with workspace():
            if self.is_stored(history) or isinstance(history, CellHistory):
                # Finding the affected scope or latest fetches rereads the batch. Stage it so it is cleaned only once.
                batch = staged(batch)
            if not self.is_stored(history):
                return self.store(
                    history, history(batch, *other_inputs), sources=sources
                )
            affected = self._lineage.affected(history, sources)
            return self.update(
                history,
                merge_delivery(self.warehouse, history, batch, other_inputs, affected),
                sources,
            )

    def _update_months(self, table: Monthly, sources: Sources) -> None:
        """Apply changes from month-partitioned sources. Other sources are handled by the per-company update."""
        stale_months, source_versions = find_stale_months(
            self.warehouse, table, sources
        )
        if stale_months:
            update = recompute_months(self.warehouse, table, stale_months, self.read)
            if update.rows.columns == self.warehouse.version(table.name).columns:
                self.update(table, update, source_versions)

    def _recomputed(self, table: Table, scope: Scope) -> DataFrame:
        """Recompute a table from inputs pruned to the companies in scope. Out-of-scope rows may be incorrect."""
        if isinstance(table, Rollup):
            version_id = self.is_stored(table) and self.warehouse.version(
                table.name
            ).sources.get(table.inputs[0].name)
            if version_id and (
                previous_version := self.warehouse.past_version(
                    table.inputs[0].name, version_id
                )
            ):
                return update_rollup(self.warehouse, table, previous_version, scope)

        def read_scoped_input(source: Table | Landed) -> DataFrame:
            if (
                scope.codes is None
                or isinstance(source, Landed)
                or source.key != COMPANY_CODE
            ):
                return self.read(source)
            if self.is_stored(source):
                return scope.read(self.warehouse, source.name)
            return self._recomputed(source, scope)

        return table(*map(read_scoped_input, table.inputs))

    def _missing(self, source: Table | Landed) -> list[str]:
        """Return the names of the raw tables that are required to read `source` but have not landed."""
        if source in self._given or self.warehouse.version(source.name):
            return []
        if isinstance(source, Landed):
            return [] if self.landing.has(source) else [source.name]
        return [name for upstream in source.inputs for name in self._missing(upstream)]
