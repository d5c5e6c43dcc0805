"""An append-only mapping from each feed item to a table and column.

Items are numbered in first-seen order and fill the tables sequentially. Each item gets the first of its candidate
names that no earlier item has requested (case-insensitively), falling back to its last candidate plus its position.
An assignment therefore depends only on earlier items, and a new item never moves or renames an existing column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    lower,
    ltrim,
    min_by,
    nullif,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    upper,
    xxhash64,
    zeroifnull,
)

from issuerbook.functions.text import is_blank
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.ranking import with_smaller_count
from issuerbook.workspace import staged

COLUMN_MAPPING_SCHEMA = "feed string, item string, position int, table_name string, column_name string, names array<string>"

# Only fallback names may contain this marker, so they cannot collide with another item's candidate names.
_NUMBER_MARK = "#"


def extend_column_mapping(
    mapping: DataFrame,
    items: DataFrame,
    items_per_table: int,
    reserved_names: Sequence[str],
) -> DataFrame:
    """Return `mapping` with a row appended for each new item. Names in `reserved_names` are never assigned.

    `items` has one row per `feed` and `item`, with its `first_table`, its candidate `names`, and a numeric arrival
    `order`. Items with a null `order` sort last, in a deterministic order based on the item alone.
    """
    new_items = staged(items.join(mapping, ["feed", "item"], "left_anti"))
    if new_items.isEmpty():
        return mapping
    order = coalesce("order", shiftrightunsigned(xxhash64("item"), 2) + 2**62)
    max_positions = mapping.groupBy("feed").agg(F.max("position").alias("taken"))
    tie_rank = row_number().over(Window.partitionBy("feed", "order").orderBy("item"))
    ranked = skew_safe_join(
        with_smaller_count(new_items.withColumn("order", order), ["feed"], "order"),
        max_positions,
        ["feed"],
        "left",
    )
    numbered = staged(
        ranked.withColumn(
            "position", (zeroifnull("taken") + col("smaller") + tie_rank).cast("int")
        )
    )

    position = col("position").cast("string")
    last_candidate = element_at("names", -1)
    fallback = ltrim(concat(last_candidate, lit(f" {_NUMBER_MARK}"), position))
    assigned_names = _assign_column_names(
        mapping.unionByName(numbered, allowMissingColumns=True), reserved_names
    )
    new_entries = numbered.join(
        assigned_names, ["feed", "position"], "left"
    ).withColumns(
        {
            "table_name": table_name_for_position(col("first_table"), items_per_table),
            "column_name": coalesce("name", fallback),
        }
    )
    return mapping.unionByName(new_entries.select(mapping.columns))


def table_name_for_position(first_table: Column, items_per_table: int) -> Column:
    """Return the table name for a `position`: `first_table`, then the same name suffixed with `_2`, `_3` and so on."""
    table_number = call_function("div", col("position") - 1, lit(items_per_table)) + 1
    return concat_ws("_", first_table, nullif(table_number, lit(1)).cast("string"))


def _assign_column_names(items: DataFrame, reserved_names: Sequence[str]) -> DataFrame:
    """Return each item's first allowed candidate `name` that no earlier item has requested, if any."""
    name = col("name")
    normalized_name = upper(lower(name))
    is_allowed = (
        ~is_blank(name)
        & ~name.contains(_NUMBER_MARK)
        & ~normalized_name.isin([reserved.upper() for reserved in reserved_names])
    )
    candidates = items.select(
        "feed", "position", posexplode("names").alias("choice", "name")
    ).where(is_allowed)
    first_requests = candidates.groupBy("feed", normalized_name).agg(
        F.min(struct("position", "choice", "name")).alias("first")
    )
    return (
        first_requests.select("feed", "first.*")
        .groupBy("feed", "position")
        .agg(min_by("name", "choice").alias("name"))
    )
