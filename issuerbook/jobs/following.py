"""Change tracking for stored tables between consecutive reports.

Each report records the version stamps of the tables it covers as a checkpoint for the next report. Every change is
therefore reported exactly once, regardless of which job made it or where that job stopped. Only partitions
rewritten since the checkpoint are read.
"""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from issuerbook.plans.table import Table
from issuerbook.sources.warehouse import Sources, Warehouse

log = logging.getLogger(__name__)

Frames = Mapping[str, DataFrame]


class ChangeReporter:
    """Reports changes to `tables`, a mapping of label to table, and stores the reports under `name`."""

    def __init__(self, warehouse: Warehouse, name: str, tables: Mapping[str, Table]):
        self._warehouse = warehouse
        self._name = name
        self._tables = tables
        self._start = f"{name}/start.json"

    def begin(self) -> None:
        """Record the current table versions as the baseline for the first report. No-op if a baseline exists."""
        if not self._warehouse.folder.exists(self._start):
            self._warehouse.folder.create_text(self._start, json.dumps(self._stamps()))

    def report(self, compare: Callable[[Frames, Frames], DataFrame]) -> DataFrame:
        """Apply `compare` to the old and new rewritten partitions, keyed by label, then store and return the result.

        All tables must already be stored. If none has changed since the last report, that report is returned again.
        """
        warehouse = self._warehouse
        last_report = self._warehouse.version(self._name)
        stamps = self._stamps()
        if last_report and last_report.sources == stamps:
            return warehouse.read(self._name)
        checkpoint = (
            last_report.sources
            if last_report
            else json.loads(warehouse.folder.read_text(self._start))
        )
        before, after = {}, {}
        for label, table in self._tables.items():
            before[label], after[label] = self._rewritten(
                table.name, checkpoint.get(table.name)
            )
        return warehouse.replace(self._name, compare(before, after), sources=stamps)

    def _stamps(self) -> Sources:
        versions = {
            table.name: self._warehouse.version(table.name)
            for table in self._tables.values()
        }
        return {name: version and version.stamp for name, version in versions.items()}

    def _rewritten(self, name: str, stamp: int | None) -> tuple[DataFrame, DataFrame]:
        """Return the old and new rows of the partitions rewritten since `stamp`.

        If the table did not exist yet, or that version has been cleaned up, its old state is treated as empty.
        """
        warehouse = self._warehouse
        if previous_version := stamp and warehouse.past_version(name, stamp):
            partitions = warehouse.version(name).rewritten_since(previous_version)
            required_paths = (
                f"{name}/{folder}"
                for partition, folder in previous_version.folders.items()
                if partition in partitions
            )
            if all(map(warehouse.folder.exists, required_paths)):
                return warehouse.read(
                    name, partitions, previous_version
                ), warehouse.read(name, partitions)
        if stamp:
            log.warning(
                "version %s of %s is gone, so all its rows are reported as new",
                stamp,
                name,
            )
        return warehouse.read(name, ()), warehouse.read(name)
