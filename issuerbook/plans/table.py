"""Table declarations: a DataFrame transformation, named after its output, together with its input tables.

A declared table is still callable with plain DataFrames, so it can be used without a warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from issuerbook.sources.landing import Landed
from issuerbook.sources.layout import BY_COMPANY, UNPARTITIONED, Layout

BuildFn = Callable[..., DataFrame]

COMPANY_CODE = "code"


@dataclass(frozen=True, eq=False)
class Table:
    """A table that is built from its inputs and stored according to its `layout`.

    A table with a `key` is written only where its rows differ from the stored ones, and records the changed keys.
    Using `COMPANY_CODE` as the key also requires that each company's rows depend only on that company's rows in
    inputs with the same key. Such a table is recomputed incrementally, for the companies whose inputs changed.
    It may also look up an input with a different key, such as the industry, if its output includes that column.
    """

    name: str
    build: BuildFn
    inputs: tuple[Table | Landed, ...]
    key: str | None = None
    layout: Layout = UNPARTITIONED
    write_options: Mapping[str, int | str] | None = None

    @classmethod
    def declaring(
        cls, *inputs: Table | Landed, **properties
    ) -> Callable[[BuildFn], Self]:
        """Return a decorator that turns a build function into a table of this class."""
        return lambda build: cls(build.__name__, build, inputs, **properties)

    def __call__(self, *dfs: DataFrame, **options) -> DataFrame:
        return self.build(*dfs, **options)

    @property
    def source(self) -> Landed:
        """The raw source table, found by recursively following the first input."""
        first_input = self.inputs[0]
        return first_input if isinstance(first_input, Landed) else first_input.source

    def reads(self, other: Table) -> bool:
        """Return whether this table depends on `other`, directly or transitively."""
        return any(
            upstream is other or isinstance(upstream, Table) and upstream.reads(other)
            for upstream in self.inputs
        )

    def built_from(self, input_dfs: Mapping[Table | Landed, DataFrame]) -> DataFrame:
        """Build this table from `input_dfs`, recursively building any intermediate tables."""
        return self(
            *(
                (
                    input_dfs[upstream]
                    if upstream in input_dfs
                    else upstream.built_from(input_dfs)
                )
                for upstream in self.inputs
            )
        )


class Snapshots(Table):
    """A table with one snapshot per partition. A delivery overwrites only the partitions it has rows for."""


class Rollup(Table):
    """A table of rows selected from a partitioned table, such as the latest record for each company.

    Applying the build function to its previous output plus new rows must match a full recompute. An incremental
    update then reads only the stored rollup and the changed partitions.
    """


@dataclass(frozen=True, eq=False)
class Monthly(Table):
    """A company table of daily trading data in which each month depends only on the same month of its inputs.

    A daily delivery affects all companies, so the table is recomputed by changed month. Any dependency on
    earlier months must go through the single `carried` input.
    """

    carried: Table | None = None


class History(Table):
    """A table that accumulates deliveries. Its first input is the delivery, passed together with the stored rows.

    The build function must return the same rows however deliveries are batched, ordered or replayed. It must
    process each partition (and each company, if keyed by `COMPANY_CODE`) independently, because a merge passes
    it only the affected ones.
    """

    @property
    def delivery(self) -> Table | Landed:
        return self.inputs[0]


class CellHistory(History):
    """A history of individual cells, from which consumers select the current values themselves.

    The build function only compacts the table, so consumers read the delivery directly until the table is
    first materialized. Redelivered cells are deduplicated.
    """


table = Table.declaring


def company_table(
    *inputs: Table | Landed, layout: Layout = BY_COMPANY
) -> Callable[[BuildFn], Table]:
    """Declare a `Table` that is updated incrementally by company."""
    return Table.declaring(*inputs, key=COMPANY_CODE, layout=layout)


def monthly_table(
    *inputs: Table | Landed, layout: Layout, carried: Table | None = None
) -> Callable[[BuildFn], Monthly]:
    """Declare a `Monthly`. The last partition level of `layout` must be the trade month."""
    return Monthly.declaring(*inputs, key=COMPANY_CODE, layout=layout, carried=carried)


def history(
    *inputs: Table | Landed, key: str | None = COMPANY_CODE, layout: Layout = BY_COMPANY
) -> Callable[[BuildFn], History]:
    """Declare a `History`."""
    return History.declaring(*inputs, key=key, layout=layout)


def cell_history(
    cells: Table, layout: Layout = BY_COMPANY
) -> Callable[[BuildFn], CellHistory]:
    """Declare a `CellHistory`."""
    return CellHistory.declaring(cells, key=COMPANY_CODE, layout=layout)
