"""Between long facts, wide series and one row per company."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dense_rank, desc, when

from issuerbook.operators.newest import get_max_row_per_key


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of the frames, matched by column name; a column that one lacks is null there."""
    return reduce(
        lambda rows, more: rows.unionByName(more, allowMissingColumns=True), frames
    )


def spread(
    facts: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    label: str = "item",
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per key, with a column for each label in `columns` holding the mean of its `value`.

    Facts with other labels are ignored, and `also` adds aggregates over the rest. Unlike
    `DataFrame.pivot`, this is a single aggregation, so only the wide rows are shuffled.
    """
    labels, value = col(label), col("value")
    means = [
        avg(when(labels == wanted, value)).alias(name)
        for wanted, name in columns.items()
    ]
    return facts.where(labels.isin(*columns)).groupBy(*keys).agg(*means, *also)


def pivot_latest_fetch(
    cells: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    label: str = "item",
) -> DataFrame:
    """`spread` over each key's last fetch alone, so that what this fetch lacks is null."""
    return get_max_row_per_key(
        spread(cells, [*keys, "fetched_at"], columns, label), keys, ["fetched_at"]
    )


def melt(wide: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """One row of `measure` and `value` per measure column. Nulls stay."""
    return wide.unpivot(
        list(keys),
        [col(name).cast("double").alias(name) for name in measures],
        "measure",
        "value",
    )


def percent_to_fraction(wide: DataFrame, percent_columns: Iterable[str]) -> DataFrame:
    """Divide the given columns by 100."""
    return wide.withColumns({name: col(name) / 100 for name in percent_columns})


def with_recency_rank(
    series: DataFrame, keys: Sequence[str], tie_breaks: Sequence[str] = ()
) -> DataFrame:
    """Add `age`: 1 for each series' rows with the greatest `date_text`, 2 for those before, and so on.

    The series must already be merged to one row per reporting date, or date and item, so that a window
    is as long as the calendar and not as the number of deliveries.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *(desc(name) for name in ["date_text", *tie_breaks])
    )
    return series.withColumn("age", dense_rank().over(latest_first))


def suffixed_aggregates(
    measures: Iterable[str], suffix: str, chosen: Column
) -> list[Column]:
    """Aggregates that lift the measures of a group's one `chosen` row into columns `<measure>_<suffix>`."""
    return [
        F.max(when(chosen, col(name))).alias(f"{name}_{suffix}") for name in measures
    ]


def count_non_nulls(
    wide: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Per key and `measure`: the key's `row_count`, and in how many `filled_rows` the measure is not null."""
    counts = wide.groupBy(*keys).agg(
        count("*").alias("row_count"), *(count(name).alias(name) for name in measures)
    )
    return counts.unpivot(
        [*keys, "row_count"], list(measures), "measure", "filled_rows"
    )


def drop_null_columns(wide: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop the measures that are null throughout. This runs a job, so `wide` should be stored or staged."""
    if not measures:
        return wide
    empty = count_non_nulls(wide, [], measures).where(col("filled_rows") == 0)
    return wide.drop(*(row.measure for row in empty.collect()))
