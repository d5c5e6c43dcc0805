"""Test helpers for building small landing zones and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from issuerbook.jobs.run import Run
from issuerbook.plans import specifications
from issuerbook.sources import landing

RAW_TABLES = {
    table.name: table
    for table in vars(landing).values()
    if isinstance(table, landing.Landed)
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(day: int, hour: int = 9) -> datetime:
    """Return a fetch timestamp in January 2025."""
    return datetime(2025, 1, day, hour)


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )


def make_df(spark, ddl: str, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_landing(folder: Path, **tables: list[dict]) -> str:
    """Write a landing zone. Omitted tables are empty, omitted columns are null, and IDs default to the row index."""
    folder.mkdir(parents=True)
    for name, table in RAW_TABLES.items():
        schema = arrow_schema(table.schema)
        id_column = (
            schema.names[0] if schema.names[0] in ("row_id", "page_id") else "unused"
        )
        rows = [
            {id_column: index, **row} for index, row in enumerate(tables.pop(name, []))
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    assert not tables, f"not raw tables: {list(tables)}"
    return str(folder)


def read_landing(folder: Path | str) -> dict[str, list[dict]]:
    """Read all raw tables of a landing zone in the format that `write_landing` accepts."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in RAW_TABLES
    }


def companies(*codes: str, fiscal_month: str | None = "12월") -> dict[str, list[dict]]:
    """Build the reference rows that mark the given stock codes as KOSPI-listed and tracked."""
    listing_rows = [
        {
            "sheet": sheet,
            "code": code,
            "name": f"name {code}",
            "fiscal_month": fiscal_month,
        }
        for code in codes
        for sheet in ("filing", "KOSPI")
    ]
    return {
        "listing_sheets": listing_rows,
        "code_lists": [{"list_name": "update", "code": code} for code in codes],
    }


def cell(
    feed: str,
    code: str,
    day: int,
    item: str,
    value_text: str,
    date_text: str | None = None,
    **overrides,
) -> dict:
    """Build a `fact_cells` row, defaulting to the consolidated basis and annual period."""
    defaults = {
        "basis": "연결",
        "period": "연간",
        "statement": "손익계산서",
        "item_order": 0,
    }
    figure = {"item": item, "date_text": date_text, "value_text": value_text}
    return {
        "feed": feed,
        "code": code,
        "fetched_at": at(day),
        **defaults,
        **figure,
        **overrides,
    }


def fail_on_write(monkeypatch, table_name: str) -> None:
    """Patch `Run.store` to raise `InterruptedError` when a job writes the given table."""
    original_store = Run.store

    def failing_store(run, table, *args, **kwargs):
        if table.name == table_name:
            raise InterruptedError
        return original_store(run, table, *args, **kwargs)

    monkeypatch.setattr(Run, "store", failing_store)


def data_files(warehouse: Path | str) -> set[Path]:
    """Return the paths of all data files, including superseded ones, relative to the warehouse root."""
    return {file.relative_to(warehouse) for file in Path(warehouse).rglob("*.parquet")}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return connection


def run_spec_query(name: str, folder: Path | str) -> list[dict]:
    """Run the named SQL specification against a landing zone in DuckDB and return its rows."""
    result = connect_duckdb(folder).sql(specifications.query(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(result) -> list[dict]:
    return (
        result
        if isinstance(result, list)
        else [row.asDict() for row in result.collect()]
    )


def values(result, *columns: str) -> list[tuple]:
    """Return the given columns of all rows as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and column order match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(expected_row)
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_equal(row[name], expected_row[name])
        }
        assert not diffs, f"in row {expected_row}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row) -> list:
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
