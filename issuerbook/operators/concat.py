"""Ordered string aggregation that spreads a large group over many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

SEPARATOR = ", "
_BLOCK_BITS = 16


def concat_in_order(
    df: DataFrame, keys: Sequence[str], text_col: str, position_col: str
) -> DataFrame:
    """Concatenate each key's non-null texts into `joined`, ordered by `position_col`, and add `row_count`.

    Positions must be unique integers. Texts are first sorted and concatenated in blocks of 65,536 consecutive
    positions. A group's final task only concatenates those blocks, so it holds no more than the output string.
    """
    pieces = df.select(
        *keys,
        col(text_col).alias("joined"),
        col(position_col).alias("position"),
        lit(1).alias("row_count")
    )
    blocks = _concat_pieces(
        pieces.withColumn("block", shiftright("position", _BLOCK_BITS)),
        [*keys, "block"],
    )
    return _concat_pieces(blocks.withColumnRenamed("block", "position"), keys)


def _concat_pieces(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_piece = when(col("joined").isNotNull(), struct("position", "joined"))
    sorted_texts = sort_array(collect_list(non_null_piece))["joined"]
    joined = when(count("joined") > 0, array_join(sorted_texts, SEPARATOR))
    return pieces.groupBy(*keys).agg(
        joined.alias("joined"), F.sum("row_count").alias("row_count")
    )
