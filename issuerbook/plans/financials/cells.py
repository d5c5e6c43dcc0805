"""Parse and validate fact cells, filtering out placeholders and malformed records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from issuerbook.functions.control import evaluate_once
from issuerbook.functions.numbers import number
from issuerbook.operators.newest import PROVENANCE_COLUMNS

# Required label columns per feed, in addition to `item`. Other feeds require only `item`.
FEED_LABELS = {
    "statement": ("basis", "period", "statement", "date_text"),
    "ratio": ("basis", "period", "date_text"),
    "invest": ("basis", "date_text"),
    "highlight": ("basis", "period", "date_text"),
    "cost": ("basis", "date_text"),
    "earnings": ("basis", "period", "date_text"),
    "indicator": ("period", "date_text"),
}


def with_parsed_value(cells: DataFrame) -> DataFrame:
    """Parse `value_text` into a numeric `value` column, which is null if parsing fails."""
    return cells.withColumn("value", evaluate_once(number("value_text")))


def has_required_labels() -> Column:
    """Return a predicate that checks `item` and all labels required by the cell's feed are non-null."""
    checks = [col("item").isNotNull()]
    for label in FEED_LABELS["statement"]:
        feeds = [feed for feed, labels in FEED_LABELS.items() if label in labels]
        checks.append(col(label).isNotNull() | ~col("feed").isin(feeds))
    return reduce(and_, checks)


def is_valid_cell() -> Column:
    """Return a predicate that checks for required labels and a numeric value. Apply after `with_parsed_value`."""
    return has_required_labels() & col("value").isNotNull()


def usable_cells(cells: DataFrame, feed: str) -> DataFrame:
    """Return a feed's valid cells with parsed `value`. Feed and label filters are pushed down to the Parquet scan."""
    labels = ("item", *FEED_LABELS[feed])
    labelled_cells = cells.where(
        reduce(and_, (col(label).isNotNull() for label in labels), col("feed") == feed)
    )
    valid_cells = with_parsed_value(labelled_cells).where(col("value").isNotNull())
    return valid_cells.select(
        "code", *labels, "item_order", "value", *PROVENANCE_COLUMNS
    )
