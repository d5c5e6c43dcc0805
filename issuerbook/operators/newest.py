"""Deduplicate records that were ingested more than once.

Every raw row carries its provenance: its fetch time and landing position. Deduplication depends on
nothing else, so merging batches is order-independent and idempotent. It uses aggregations, which
reduce a hot key map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from issuerbook.functions.control import as_column
from issuerbook.operators.lookup import skew_safe_join

POSITION_COLUMNS = ("page_id", "row_id")
PROVENANCE_COLUMNS = ("fetched_at", *POSITION_COLUMNS)


def first_landed_order() -> list[Column]:
    """Return sort keys that rank the earliest-landed row highest. Rows parsed from pages rank below all others."""
    return [col("page_id").isNull(), bitwise_not("page_id"), bitwise_not("row_id")]


def recency_order() -> list[Column]:
    """Return sort keys that rank the most recently fetched row highest, breaking ties by earliest landing position."""
    return [col("fetched_at"), *first_landed_order()]


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's maximum row by `order_by`. The remaining columns break ties, so retries are deterministic."""
    # A column named in `order_by` is sorted and shuffled only once, under its rank alias.
    rank_aliases = {
        sort_key: f"_rank{position}"
        for position, sort_key in enumerate(order_by)
        if isinstance(sort_key, str)
    }
    other_cols = [
        name for name in df.columns if name not in keys and name not in rank_aliases
    ]
    rank_cols = [
        as_column(sort_key).alias(f"_rank{position}")
        for position, sort_key in enumerate(order_by)
    ]
    # Spark uses a sort-based aggregate here, and only the first key is cheap to compare. Putting a hash
    # of a composite key first resolves nearly every comparison.
    group_keys = [F.hash(*keys), *keys] if len(keys) > 2 else keys
    aggregated = df.groupBy(*group_keys).agg(
        F.max(struct(*rank_cols, *other_cols)).alias("_best")
    )
    max_row = col("_best")
    return aggregated.select(
        *(
            name if name in keys else max_row[rank_aliases.get(name, name)].alias(name)
            for name in df.columns
        )
    )


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key. Applied to the union of stored and incoming rows, this is an upsert."""
    # Equivalent to `recency_order`. Inverting the position columns in place and back avoids copying them in each row.
    inverted_positions = {name: bitwise_not(name) for name in POSITION_COLUMNS}
    order_by = ["fetched_at", col("page_id").isNull(), *POSITION_COLUMNS]
    return get_max_row_per_key(
        df.withColumns(inverted_positions), keys, order_by
    ).withColumns(inverted_positions)


def get_latest_fetch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows from each key's latest non-empty fetch, for feeds where a fetch replaces a whole record."""
    latest_fetches = df.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
    return skew_safe_join(df, latest_fetches, [*keys, "fetched_at"], "left_semi")
