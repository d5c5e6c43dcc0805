"""Helpers for lookups and for evaluating expensive expressions only once per row."""

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    flatten,
    from_json,
    isnotnull,
    lit,
    struct,
    transform,
    try_element_at,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def recode(value: Column | str, mapping: Mapping) -> Column:
    """Look up a value in a small static mapping. Unmapped values become null."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup_map, as_column(value))


def null_safe_isin(value: Column, candidates: Collection[str | None]) -> Column:
    """Test membership like `isin`, but never return null. A null value matches if `candidates` contains None."""
    return coalesce(
        value.isin([item for item in candidates if item is not None]),
        lit(None in candidates),
    )


def literal_array(values: Collection[str | None]) -> Column:
    """Build a string array of any size from a single JSON literal. Intended for single-row DataFrames."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def evaluate_once(expression: Column) -> Column:
    """Wrap `expression` in a generator so downstream filters reuse its value instead of recomputing it.

    Catalyst inlines a projected expression into every filter on it, which doubles the cost of parsing
    a large table. A generator blocks this pushdown. Use at most one such column per `select`.
    """
    return explode(F.array(expression))


def let(expression: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expression)`, evaluating `expression` once no matter how often `body` references it."""
    return transform(F.array(expression), body)[0]


def record(**fields: Column | str | int) -> Column:
    """Build a struct from the given fields. Non-Column values are treated as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def flat_map(array: Column, func: Callable[..., Column]) -> Column:
    """Apply `func` to each element (and optionally its index) and flatten the results, skipping null arrays."""
    return flatten(F.filter(transform(array, func), isnotnull))
