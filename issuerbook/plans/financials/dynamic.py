"""Dynamic-schema wide tables for spreadsheet users, with a column for each item the providers deliver.

The fixed-schema tables publish known items under English names. These use the same merge rules, but derive
their columns from the data, detect percentages by item name, and keep Korean headers.
All logic runs on long-format facts (`item`, `value`). The directory then maps each item to a stable table and
column (see `operators.directory`). Only items with a value are pivoted, so no column is entirely null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    rank,
    regexp_replace,
    when,
)

from issuerbook.functions import text
from issuerbook.functions.control import recode, record
from issuerbook.functions.numbers import scale_if_percent
from issuerbook.operators.directory import table_name_for_position
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.reshape import spread, union_by_name, with_recency_rank
from issuerbook.plans.companies.listings import (
    active_companies,
    join_company_key,
    tracked_companies,
)
from issuerbook.plans.financials import earnings, highlights, indicators, ratios
from issuerbook.plans.financials.cells import is_valid_cell, with_parsed_value
from issuerbook.plans.table import COMPANY_CODE, Table, company_table, history, table
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.sources.layout import BUCKET, BY_COMPANY, Layout
from issuerbook.sources.warehouse import WRITE_COLUMN
from issuerbook.vocabulary import (
    ACTUAL,
    ANNUAL,
    FORECAST,
    PRIOR_YEAR_MARK,
    QUARTER,
    TRAILING,
)

ITEMS_PER_TABLE = 500
# The latest-values table has several columns per item and combines several feeds, so it fits fewer items.
ITEMS_PER_LATEST_TABLE = 125
LATEST_TABLE = "wide_latest"
# Key columns of a wide row.
ROW_COLUMNS = (
    "company_key",
    "basis",
    "basis_header",
    "period",
    "date_text",
    "flag",
    "fetched_at",
)
# Item column names must not collide with key columns or storage layout columns.
RESERVED_NAMES = (*ROW_COLUMNS, COMPANY_CODE, BUCKET, WRITE_COLUMN)

# Header aliases for items whose short name is ambiguous.
_HEADING_ALIASES = {
    "시가": "시가배당률",
    "시가 배당률 (%)": "시가배당률",
    "주당": "주당배당금",
    "주당 배당금": "주당배당금",
    "주당순이익(EPS,개별)": "EPS (개별)",
    "주당순이익(EPS,연결지배)": "EPS (연결지배)",
    "주당순자산(지분법)": "BPS (지분법)",
    "배당금 (현금) (억원)": "배당금 (억원)",
}


@dataclass(frozen=True)
class LatestRow:
    """Selector for the row of a company's series that populates a group of columns."""

    period: str
    age: int = 1
    flag: str = ACTUAL

    def applies(self) -> Column:
        return (
            (col("period") == self.period)
            & (col("flag") == self.flag)
            & (col("age") == self.age)
        )


@dataclass(frozen=True)
class WideSeries:
    """Configuration for publishing a `feed` as wide tables, under `name` in the directory, starting at `first_table`.

    All columns of `facts` except `item` and `value` form the wide row's key. The `item` callable normalizes
    item names for both raw cells and facts.
    """

    name: str
    feed: str
    first_table: str
    facts: Table
    item: Callable[[], Column] = lambda: col("item")
    percent_words: Sequence[str] = ()
    # False positives: words that contain one of `percent_words` but do not indicate a percentage.
    exceptions: Sequence[str] = ()
    drops_units: bool = False
    latest: Mapping[str, LatestRow] = field(default_factory=dict)

    @cached_property
    def shown_facts(self) -> Table:
        """The facts table with item names normalized and percentages converted to fractions."""
        return Table(
            f"facts_of_{self.first_table}",
            self._scaled,
            (self.facts,),
            COMPANY_CODE,
            BY_COMPANY,
        )

    def _scaled(self, facts: DataFrame) -> DataFrame:
        is_percent = text.contains_any(
            "item", *self.percent_words
        ) & ~text.contains_any("item", *self.exceptions)
        return facts.withColumn("item", self.item()).withColumn(
            "value", scale_if_percent(is_percent)
        )

    def wishes(self, items: DataFrame) -> DataFrame:
        """Add the directory's input columns: `feed`, `first_table`, and candidate `names` in order of preference."""
        full_name = text.trim(
            regexp_replace(text.replace("item", "(", " ("), r"\s+", " ")
        )
        short_name = when(
            lit(self.drops_units), text.trim(text.before_first("item", "("))
        )
        names = array_distinct(
            array_compact(
                array(coalesce(recode("item", _HEADING_ALIASES), short_name), full_name)
            )
        )
        return items.withColumns(
            {
                "feed": lit(self.name),
                "first_table": lit(self.first_table),
                "names": names,
            }
        )


def _average_best_fetches(
    cells: DataFrame, row: Sequence[str], fetch_keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Average each item in each row key's top-ranked fetch. Spark prunes other fetches per task before the rank shuffle."""
    means = cells.groupBy(*row, *fetch_keys, "item").agg(avg("value").alias("value"))
    ranked = means.withColumn(
        "rank", rank().over(Window.partitionBy(*row).orderBy(*order_by))
    )
    return ranked.where(col("rank") == 1).drop("rank")


@company_table(earnings.earnings_history, tracked_companies)
def current_earnings_facts(cells: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return all items from each tracked earnings row's latest fetch, preferring actuals to forecasts on ties."""
    actuals_first = (col("flag") == ACTUAL).desc()
    current = _average_best_fetches(
        cells,
        earnings.ROW_KEY,
        ["flag", "fetched_at"],
        desc("fetched_at"),
        actuals_first,
    )
    return join_company_key(current, tracked, unmerged=True).drop("code")


@company_table(indicators.indicator_history, tracked_companies, active_companies)
def current_indicator_facts(
    cells: DataFrame, tracked: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return all items from each tracked indicator row's latest fetch, excluding partial years."""
    current = _average_best_fetches(
        cells, indicators.ROW, ["fetched_at"], desc("fetched_at")
    )
    return join_company_key(
        indicators.drop_partial_years(current, companies), tracked
    ).drop("code")


RATIOS = WideSeries(
    "ratio",
    "ratio",
    "wide_ratios",
    ratios.main_ratios,
    item=lambda: text.trim(
        text.remove_substrings(ratios.ratio_item(), PRIOR_YEAR_MARK)
    ),
    percent_words=["RO", "률", "율"],
    exceptions=["연율화"],
    latest={
        " _분기": LatestRow(QUARTER),
        " _전년분기": LatestRow(QUARTER, age=5),
        " _분기누적": LatestRow(ANNUAL),
        " _연간": LatestRow(ANNUAL, age=2),
    },
)
EARNINGS = WideSeries(
    "earnings",
    "earnings",
    "wide_earnings",
    current_earnings_facts,
    percent_words=["ROE", "률", "율", "배당성향"],
    drops_units=True,
    latest={
        "_Y": LatestRow(ANNUAL),
        "_LY": LatestRow(ANNUAL, age=2),
        "_Y (E)": LatestRow(ANNUAL, flag=FORECAST),
        "_Q": LatestRow(QUARTER),
        "_LQ": LatestRow(QUARTER, age=2),
        "_Q (E)": LatestRow(QUARTER, flag=FORECAST),
    },
)
INVEST = WideSeries(
    "invest",
    "invest",
    "wide_invest",
    ratios.main_invest_indicators,
    item=lambda: text.trim(text.replace("item", "(", " (")),
    percent_words=["배당성향"],
)
HIGHLIGHTS = WideSeries(
    "highlight",
    "highlight",
    "wide_highlights",
    highlights.highlights_long,
    item=lambda: text.remove_substrings("item", *highlights.UNITS),
)
# Use full labels to distinguish items that start with the same word.
INDICATOR_LABELS = WideSeries(
    "indicator_label",
    "indicator",
    "wide_indicators",
    current_indicator_facts,
    percent_words=["ROE", "률"],
    drops_units=True,
    latest={
        "_최근연환산": LatestRow(TRAILING),
        "_최근Y": LatestRow(ANNUAL),
        "_최근Q": LatestRow(QUARTER),
    },
)
# Group by first word to merge the provider's label variants, as the fixed-schema tables do.
INDICATOR_WORDS = replace(
    INDICATOR_LABELS,
    name="indicator",
    first_table="wide_indicator_words",
    item=lambda: text.before_first("item", " "),
    latest={},
)
SERIES = (RATIOS, EARNINGS, INDICATOR_LABELS, INDICATOR_WORDS, INVEST, HIGHLIGHTS)
_SERIES_WITH_LATEST = [series for series in SERIES if series.latest]


def _provenance_aggregates() -> list[Column]:
    return [
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    ]


@table(FACT_CELLS)
def delivered_items(cells: DataFrame) -> DataFrame:
    """Return the first row ID and latest fetch time of a delivery's valid cells, per series, item and code."""
    valid_cells = with_parsed_value(
        cells.where(col("feed").isin(*{series.feed for series in SERIES}))
    ).where(is_valid_cell())
    renamed = valid_cells.withColumnsRenamed(
        {"row_id": "first_row_id", "fetched_at": "last_fetched_at"}
    )
    series_items = (
        when(col("feed") == series.feed, record(feed=series.name, item=series.item()))
        for series in SERIES
    )
    raw_items = renamed.groupBy("feed", "item", "code").agg(*_provenance_aggregates())
    return raw_items.select(
        inline(array_compact(array(*series_items))),
        "code",
        "first_row_id",
        "last_fetched_at",
    )


@history(delivered_items)
def item_sightings(sightings: DataFrame) -> DataFrame:
    """Merge item provenance across deliveries. Grouping by code keeps code counts exact when deliveries overlap."""
    return sightings.groupBy("feed", "item", "code").agg(*_provenance_aggregates())


@table(item_sightings)
def item_totals(sightings: DataFrame) -> DataFrame:
    """Aggregate provenance and count the codes for each series and item."""
    return sightings.groupBy("feed", "item").agg(
        *_provenance_aggregates(), count("code").alias("codes")
    )


@company_table(*(series.shown_facts for series in _SERIES_WITH_LATEST))
def facts_of_wide_latest(*facts: DataFrame) -> DataFrame:
    """Union each series' latest values per company, with item names suffixed to match `latest_column_mapping`."""
    return union_by_name(map(_latest_facts, _SERIES_WITH_LATEST, facts))


def _latest_facts(series: WideSeries, facts: DataFrame) -> DataFrame:
    flagged = (
        facts if "flag" in facts.columns else facts.withColumn("flag", lit(ACTUAL))
    )
    tiebreakers = [
        name for name in ("fetched_at", "basis_header") if name in facts.columns
    ]
    suffix = coalesce(
        *(
            when(selector.applies(), suffix)
            for suffix, selector in series.latest.items()
        )
    )
    ranked = with_recency_rank(flagged, ["company_key", "period", "flag"], tiebreakers)
    return ranked.where(suffix.isNotNull()).select(
        "company_key", concat("item", suffix).alias("item"), "value"
    )


def latest_column_mapping(column_mapping: DataFrame) -> DataFrame:
    """Derive the latest-values column mapping from the item mapping, so it is equally stable.

    No suffix ends with another, so suffixed names cannot collide.
    """
    groups = [(series.name, suffix) for series in SERIES for suffix in series.latest]
    return union_by_name(
        column_mapping.where(col("feed") == name).select(
            concat("item", lit(suffix)).alias("item"),
            record(group=group, position=col("position")).alias("position"),
            table_name_for_position(lit(LATEST_TABLE), ITEMS_PER_LATEST_TABLE).alias(
                "table_name"
            ),
            concat("column_name", lit(suffix)).alias("column_name"),
        )
        for group, (name, suffix) in enumerate(groups)
    )


def partition_by_wide_table(facts: Table, column_mapping: DataFrame) -> Table:
    """Partition the facts by target table, so that each wide table reads only its own partition."""
    table_lookup = column_mapping.select("item", "table_name")
    layout = Layout({"table_name": "table_name"}, by_company=True)
    return Table(
        f"{facts.name}_by_table",
        lambda df: skew_safe_join(df, table_lookup, ["item"]),
        (facts,),
        COMPANY_CODE,
        layout,
    )


def wide_table(name: str, facts: Table, columns: Mapping[str, str]) -> Table:
    """Define a table that pivots the given items into columns, whose names may contain any character."""

    def pivot_items(df: DataFrame) -> DataFrame:
        keys = [column for column in df.columns if column in ROW_COLUMNS]
        if not columns:
            return df.select(keys).limit(0)
        table_facts = (
            df.where(col("table_name") == name) if "table_name" in df.columns else df
        )
        return spread(
            table_facts, keys, {item: f"_{i}" for i, item in enumerate(columns)}
        ).toDF(*keys, *columns.values())

    return Table(name, pivot_items, (facts,), COMPANY_CODE, BY_COMPANY)
