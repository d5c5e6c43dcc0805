"""Helpers for joining results back to a corpus while preserving its other columns."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Sizing for the `IdFilter` bitmap, which is stored in 64-bit cells.
_BITS_PER_ID = 32
_MAX_CELLS = 1 << 22


def text_version() -> Column:
    """Return a text hash that distinguishes rows with the same `doc_id` but different text."""
    return F.hash("text")


def row_identity() -> dict[str, Column]:
    """Return the join key expressions that link a row to results computed from its text."""
    return {"doc_id": col("doc_id").cast("long"), "version": text_version()}


def select_with_identity(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `version` and the given columns."""
    return docs.select(
        *(column.alias(name) for name, column in row_identity().items()), *columns
    )


def left_join_facts(
    docs: DataFrame, facts: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join `facts`, which must have at most one row per key. Unmatched rows get nulls.

    `join_keys` maps the key columns of `facts` to expressions over `docs`. The join is null-safe.
    """
    suffix = uuid.uuid4().hex
    left_names = {name: f"own_{name}_{suffix}" for name in join_keys}
    right_names = {name: f"{name}_{suffix}" for name in facts.columns}
    # Compute the keys before the join to avoid shuffling the text just because its hash is part of the key.
    keyed_docs = docs.withColumns(
        {left_names[name]: column for name, column in join_keys.items()}
    )
    conditions = [
        col(left_names[name]).eqNullSafe(col(right_names[name])) for name in join_keys
    ]
    joined = keyed_docs.join(facts.withColumnsRenamed(right_names), conditions, "left")
    fact_columns = {
        name: col(right_names[name]) for name in facts.columns if name not in join_keys
    }
    return joined.withColumns(fact_columns).drop(
        *left_names.values(), *right_names.values()
    )


def anti_join(
    docs: DataFrame, excluded: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows with no match in `excluded`. See `left_join_facts` for `join_keys`."""
    suffix = uuid.uuid4().hex
    excluded_keys = excluded.select(
        *(col(name).alias(f"{name}_{suffix}") for name in join_keys)
    )
    return docs.join(
        excluded_keys,
        [
            column.eqNullSafe(col(f"{name}_{suffix}"))
            for name, column in join_keys.items()
        ],
        "left_anti",
    )


def with_struct_fields(
    docs: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of a struct as columns."""
    return docs.withColumns({name: struct_column[name] for name in field_names})


class IdFilter:
    """An approximate membership filter on a materialised table's `doc_id` values, applied without a shuffle.

    Use it before an exact join to keep non-matching texts out of the shuffle. The ids are broadcast as a bitmap
    sized to their count. Once the bitmap reaches its size limit, more ids raise the false positive rate.
    """

    def __init__(self, ids: DataFrame):
        n_cells = min(ids.count() * _BITS_PER_ID // 64 + 1, _MAX_CELLS)
        cell_name, bits_name = (
            f"{name}_{uuid.uuid4().hex}" for name in ("cell", "bits")
        )
        id_hash = xxhash64("doc_id")
        cell = pmod(id_hash, lit(n_cells))
        bit = call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(id_hash, 58).cast("int"),
        )
        self._bitmap = broadcast(
            ids.groupBy(cell.alias(cell_name)).agg(bit_or(bit).alias(bits_name))
        )
        self._is_set = [cell == col(cell_name), bit.bitwiseAND(col(bits_name)) != 0]

    def passing(self, docs: DataFrame) -> DataFrame:
        """Return all rows with a matching id, plus any false positives."""
        return docs.join(self._bitmap, self._is_set, "left_semi")

    def rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `passing` filters out."""
        return docs.join(self._bitmap, self._is_set, "left_anti")


def left_join_sparse_facts(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join sparse, materialised facts on `row_identity`. Scans `docs` twice so most unmatched rows skip the shuffle."""
    id_filter = IdFilter(facts)
    join_keys = row_identity()
    # Never broadcast the facts: they grow with the corpus, and file sizes underestimate their in-memory size.
    joined = left_join_facts(id_filter.passing(docs), facts.hint("merge"), join_keys)
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in facts.schema
        if field.name not in join_keys
    }
    return joined.union(id_filter.rejected(docs).withColumns(null_columns))
