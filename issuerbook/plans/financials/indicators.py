"""Long-term valuation and profitability indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from issuerbook.functions.control import evaluate_once
from issuerbook.functions.numbers import number, trimmed_mean
from issuerbook.functions.text import after_first, before_first, remove_substrings, trim
from issuerbook.operators.newest import (
    PROVENANCE_COLUMNS,
    get_latest_records,
    get_latest_fetch,
)
from issuerbook.operators.reshape import (
    percent_to_fraction,
    melt,
    spread,
    pivot_latest_fetch,
    suffixed_aggregates,
    with_recency_rank,
)
from issuerbook.plans.companies.listings import (
    active_companies,
    join_company_key,
    listing_master,
    tracked_companies,
)
from issuerbook.plans.financials.cells import usable_cells
from issuerbook.plans.table import (
    COMPANY_CODE,
    Rollup,
    cell_history,
    company_table,
    table,
)
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.sources.layout import BY_COMPANY, BY_COMPANY_AND_YEAR, partitioned_by
from issuerbook.vocabulary import (
    ANNUAL,
    FIVE_YEAR_ITEMS,
    INDICATOR_ITEMS,
    QUARTER,
    SUMMARY_ITEMS,
    TRAILING,
    UNDATED,
)

ROW = ("code", "period", "date_text")
# Measures that are averaged and included in the long-term table. Dividends are excluded.
CORE_MEASURES = (
    "pbr",
    "per",
    "roe",
    "net_margin",
    "operating_margin",
    "eps_separate",
    "eps_controlling",
    "bps",
)
_AVERAGE_PERIODS = {"10q": TRAILING, "10y": ANNUAL}
_LATEST_PERIODS = {"last_ttm": TRAILING, "last_y": ANNUAL, "last_q": QUARTER}
_RECENT_PERIODS = 10

# DuPont decomposition of ROE (margin, asset turnover, leverage) and the markers that replace or annotate its values.
_FORMULA = "ROE = ROS * S/A * A/E"
_FORMULA_ITEMS = ("ROE", "ROS", "S/A", "A/E")
_VALUE_MARKS = ("(-)", "N/A")


def _first_word() -> Column:
    """Extract the first word of `item`, which is used to match known indicators."""
    return before_first("item", " ")


@table(FACT_CELLS)
def indicator_cells(cells: DataFrame) -> DataFrame:
    """Select the valid indicator cells from a batch."""
    return usable_cells(cells, "indicator").select(
        *ROW, "item", "value", *PROVENANCE_COLUMNS
    )


@cell_history(indicator_cells, layout=BY_COMPANY_AND_YEAR)
def indicator_history(cells: DataFrame) -> DataFrame:
    """Keep the cells from the latest fetch for each code, period and date.

    Unknown items added by the provider are retained, but a fetch containing only unknown items does not
    overwrite known ones.
    """
    flagged = cells.withColumn("known", _first_word().isin(*INDICATOR_ITEMS))
    return get_latest_fetch(flagged, [*ROW, "known"]).drop("known")


@company_table(indicator_history)
def indicator_tables(cells: DataFrame) -> DataFrame:
    """Pivot unscaled indicators to wide format for all codes. A newer fetch overwrites the entire row."""
    return pivot_latest_fetch(
        cells.withColumn("item", _first_word()), ROW, INDICATOR_ITEMS
    )


def _parse_formula(text: Column) -> Column:
    """The four texts of `15.0%=(5.0%)*(1.50)*(2.00)`; null unless there is one result and three factors."""
    sides = split(text, "=")
    factors = split(get(sides, 1), r"\*")
    stripped_factors = transform(
        factors, lambda factor: regexp_replace(trim(factor), r"\A\(|\)\z", "")
    )
    return when(
        (size(sides) == 2) & (size(factors) == 3),
        array_prepend(stripped_factors, sides[0]),
    )


@table(FACT_CELLS)
def snapshot_values(cells: DataFrame) -> DataFrame:
    """Parse the five-year and summary values in a batch, exploding the ROE formula into its components."""
    is_formula = col("item") == _FORMULA
    raw_values = when(is_formula, _parse_formula(col("value_text"))).otherwise(
        array("value_text")
    )
    formula_item = get(array(*map(lit, _FORMULA_ITEMS)), "part")
    return (
        cells.where(col("feed").isin("five_year", "summary") & col("item").isNotNull())
        .select("*", posexplode(raw_values).alias("part", "text"))
        .select(
            "row_id",
            when(is_formula, formula_item).otherwise(col("item")).alias("item"),
            "feed",
            "code",
            col("fetched_at").cast("date").alias("snapshot"),
            "fetched_at",
            evaluate_once(number(remove_substrings("text", *_VALUE_MARKS))).alias(
                "value"
            ),
            "page_id",
        )
        .where(col("value").isNotNull())
    )


@cell_history(snapshot_values, layout=partitioned_by("feed", "snapshot"))
def indicator_snapshots(values: DataFrame) -> DataFrame:
    """Retain all fetched five-year and summary values, partitioned by feed and snapshot date."""
    return values


@Rollup.declaring(indicator_snapshots, key=COMPANY_CODE, layout=BY_COMPANY)
def newest_snapshot_values(snapshots: DataFrame) -> DataFrame:
    """Return the latest value for each code, feed and item across all snapshots."""
    return get_latest_records(snapshots, ["code", "feed", "item"])


def drop_partial_years(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Drop undated rows and any of the two latest annual rows that do not end in the fiscal year-end month.

    The provider includes the current partial year in its annual columns. Older rows are not checked because
    the fiscal year-end can change. Codes missing from `companies` are not checked either. `df` must be unique
    by code, period and date.
    """
    fiscal_months = companies.select("code", "fiscal_month", lit(True).alias("checked"))
    ranked = with_recency_rank(df.repartition("code"), ["code", "period"]).join(
        fiscal_months, "code", "left"
    )
    needs_check = (
        col("checked").isNotNull() & (col("period") == ANNUAL) & (col("age") <= 2)
    )
    is_full_year = after_first("date_text", "년") == col("fiscal_month")
    return ranked.where(
        (~needs_check | is_full_year) & (col("date_text") != UNDATED)
    ).select(df.columns)


@company_table(indicator_tables, listing_master, active_companies)
def indicator_series(
    tables: DataFrame, listing: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return listed companies' indicators for complete periods, with ROE and margins as fractions."""
    series = join_company_key(
        drop_partial_years(tables.drop("fetched_at"), companies), listing
    )
    return percent_to_fraction(series, ["roe", "net_margin", "operating_margin"])


@table(indicator_series)
def trimmed_means(series: DataFrame) -> DataFrame:
    """Compute trimmed means per company, period and measure, over all dates and over the latest ten."""
    ranked = with_recency_rank(
        series.where(col("period").isin(*_AVERAGE_PERIODS.values())), ["code", "period"]
    )
    unpivoted = melt(
        ranked, ["code", "company_key", "period", "age"], CORE_MEASURES
    ).where(col("value").isNotNull())
    return (
        unpivoted.groupBy("code", "company_key", "period", "measure")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            trimmed_mean("value").alias("trimmed_mean"),
            trimmed_mean(when(col("age") <= _RECENT_PERIODS, col("value"))).alias(
                "trimmed_mean_last10"
            ),
        )
        .drop("code")
    )


@company_table(indicator_series, newest_snapshot_values, tracked_companies)
def long_term_indicators(
    series: DataFrame, values: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Build one row per tracked company with five-year averages, full-history trimmed means and latest values."""
    period = col("period")
    item = col("item")
    agg_exprs = []
    for suffix, period_type in _AVERAGE_PERIODS.items():
        agg_exprs += [
            trimmed_mean(when(period == period_type, col(name))).alias(
                f"{name}_{suffix}"
            )
            for name in CORE_MEASURES
        ]
    for suffix, period_type in _LATEST_PERIODS.items():
        agg_exprs += suffixed_aggregates(
            CORE_MEASURES, suffix, (period == period_type) & (col("age") == 1)
        )
    series_stats = (
        with_recency_rank(series, ["code", "period"]).groupBy("code").agg(*agg_exprs)
    )
    five_year_exprs = (
        F.max(when(item == label, col("value"))).alias(name)
        for label, name in FIVE_YEAR_ITEMS.items()
    )
    five_year = (
        values.where(col("feed") == "five_year").groupBy("code").agg(*five_year_exprs)
    )
    joined = percent_to_fraction(
        five_year, ["roe_5y", "eps_growth_5y", "bps_growth_5y"]
    ).join(series_stats, "code", "full")
    return join_company_key(joined, tracked).drop("code")


@company_table(newest_snapshot_values, listing_master)
def roe_decomposition(values: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the valuation multiples, ROE and three DuPont factors for each listed company."""
    pivoted = spread(values.where(col("feed") == "summary"), ["code"], SUMMARY_ITEMS)
    return join_company_key(percent_to_fraction(pivoted, ["roe_r"]), listing).drop(
        "code"
    )


@table(indicator_snapshots, listing_master)
def mean_roe_decomposition(snapshots: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute the `roe_decomposition` columns as the mean of each item's distinct values across all snapshots."""
    return roe_decomposition(
        snapshots.select("feed", "code", "item", "value").distinct(), listing
    )
