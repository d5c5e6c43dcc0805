"""Point-in-time screening metrics as of each month end.

The regular history tables overwrite restated values, whereas these tables keep the latest fetch of every month.
A company's metrics can only change in a month in which it was fetched, so they are computed for those months
and forward-filled through the rest. Each version runs through the regular plans under its own versioned company
key, which avoids duplicating metric definitions and computes all months in a single pass.

Months are encoded as integers: `12 * year + month - 1`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    format_string,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    year,
)

from issuerbook.functions.text import before_first
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.newest import get_latest_records, get_latest_fetch
from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.companies import groups
from issuerbook.plans.companies.listings import (
    active_companies,
    listing_master,
    tracked_companies,
)
from issuerbook.plans.companies.master import standard_classification
from issuerbook.plans.financials import earnings, indicators, ratios
from issuerbook.plans.table import cell_history, company_table, history, table
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.sources.layout import UNPARTITIONED, Layout
from issuerbook.vocabulary import EARNINGS_ITEMS, INDICATOR_ITEMS
from issuerbook.workspace import staged

# Metrics to retain, keyed by the upstream table that supplies them to the screening table.
_COLUMNS_BY_TABLE = {
    ratios.ratio_latest: ("basis", "roe_quarter", "debt_ratio_ytd"),
    earnings.earnings_latest: ("revenue_y", "revenue_q", "eps_y_e"),
    indicators.long_term_indicators: ("per_5y", "per_10y", "roe_last_ttm"),
    indicators.roe_decomposition: ("per_r", "roe_r"),
}
_OUTPUT_COLUMNS = "basis revenue_y revenue_q eps_y_e roe_quarter debt_ratio_ytd per_5y per_10y roe_last_ttm per_r roe_r".split()
# Source cell tables for those metrics, mapped to their feeds.
_FEEDS_BY_HISTORY = {
    earnings.earnings_history: ("earnings",),
    ratios.ratio_cells: ("ratio",),
    indicators.indicator_history: ("indicator",),
    indicators.indicator_snapshots: ("five_year", "summary"),
}
# A newer fetch overwrites a whole earnings or indicator row. In other feeds it overwrites the item named by `slot`.
_REPLACEMENT_KEY = ["code", "feed", "basis_header", "period", "date_text", "slot"]


def _fetch_month() -> Column:
    return (12 * year("fetched_at") + F.month("fetched_at") - 1).alias("month")


@table(FACT_CELLS)
def delivered_months(cells: DataFrame) -> DataFrame:
    """Return the distinct fetch months in a batch, including those of invalid cells."""
    return cells.select(_fetch_month()).distinct()


@history(delivered_months, key="month", layout=UNPARTITIONED)
def fetch_months(months: DataFrame) -> DataFrame:
    """Return the distinct months that have a snapshot."""
    return months.distinct()


@table(
    earnings.earnings_cells,
    ratios.ratio_cells,
    indicators.indicator_cells,
    indicators.snapshot_values,
)
def screening_cells(
    reported: DataFrame, ratio: DataFrame, indicator: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Union the cells in a batch that can affect screening metrics, adding `month` and `slot`."""
    feeds = [
        reported.where(col("item").isin(*EARNINGS_ITEMS)).withColumn(
            "feed", lit("earnings")
        ),
        indicator.where(before_first("item", " ").isin(*INDICATOR_ITEMS)).withColumn(
            "feed", lit("indicator")
        ),
        ratio.withColumns({"feed": lit("ratio"), "slot": col("item")}),
        snapshot.drop("snapshot").withColumn("slot", col("item")),
    ]
    return (
        union_by_name(feeds)
        .fillna("", _REPLACEMENT_KEY[1:])
        .select("*", _fetch_month())
    )


@cell_history(screening_cells)
def monthly_cells(cells: DataFrame) -> DataFrame:
    """Keep the cells from the latest fetch for each replacement key and month."""
    return get_latest_fetch(cells, [*_REPLACEMENT_KEY, "month"])


@company_table(monthly_cells, listing_master, tracked_companies, active_companies)
def screening_states(
    cells: DataFrame, listing: DataFrame, tracked: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute one version of each company's metrics per fetch month, valid over [`since`, `until`).

    Versions missing from any of the upstream metric tables are dropped.
    """
    cells = cells.join(tracked, "code", "left_semi")
    valid_from = col("since")
    company_months = staged(
        cells.groupBy("code").agg(sort_array(collect_set("month")).alias("months"))
    )
    later_months_window = (
        Window.partitionBy(_REPLACEMENT_KEY)
        .orderBy(desc("month"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cell_intervals = skew_safe_join(
        cells.withColumn("until", F.min("month").over(later_months_window)),
        company_months,
        ["code"],
    )
    exploded_cells = cell_intervals.withColumn(
        "since", explode(_filter_month_range(col("months"), col("month"), col("until")))
    )
    versioned_cells = staged(
        exploded_cells.withColumn("code", _versioned_key("code")).drop(
            "month", "months", "since", "until"
        ),
        "feed",
    )

    indexed_months = company_months.select(
        "*", posexplode("months").alias("step", "since")
    )
    versions = indexed_months.select(
        "code", valid_from, get("months", col("step") + 1).alias("until")
    )
    input_overrides = {
        source: versioned_cells.where(col("feed").isin(*feeds))
        for source, feeds in _FEEDS_BY_HISTORY.items()
    } | {
        source: df.join(versions, "code").withColumns(
            {name: _versioned_key(name) for name in ("code", "company_key")}
        )
        for source, df in (
            (listing_master, listing),
            (tracked_companies, tracked),
            (active_companies, companies),
        )
    }
    metric_dfs = (
        source.built_from(input_overrides).select(
            col("company_key").alias("state"), *columns
        )
        for source, columns in _COLUMNS_BY_TABLE.items()
    )
    keyed_versions = versions.join(
        tracked.select("code", "company_key"), "code"
    ).withColumn("state", _versioned_key("company_key"))
    return reduce(
        lambda acc, df: acc.join(df, "state"), metric_dfs, keyed_versions
    ).drop("state")


@table(groups.delivered_industry_ratios)
def delivered_monthly_readings(readings: DataFrame) -> DataFrame:
    """Add the fetch `month` to the industry ratios in a batch."""
    return readings.select("*", _fetch_month())


@history(delivered_monthly_readings)
def monthly_industry_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest industry ratio for each company and month."""
    return get_latest_records(readings, ["code", "month"])


@table(groups.industry_members, monthly_industry_readings, key="portal_industry")
def monthly_industry_per(members: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each industry with its first member's `readings`, a sorted array with at most one entry per month."""
    readings_by_code = readings.groupBy("code").agg(
        sort_array(collect_list(struct("month", "industry_per")))
    )
    industry_readings = groups.industry_per(
        members, readings_by_code.toDF("code", "industry_per")
    )
    return industry_readings.select(
        "portal_industry", col("industry_per").alias("readings")
    )


@company_table(
    screening_states,
    standard_classification,
    groups.main_industries,
    monthly_industry_per,
    fetch_months,
    layout=Layout({"as_of_month": "as_of_month"}, by_company=True),
)
def screening_history(
    states: DataFrame,
    classified: DataFrame,
    memberships: DataFrame,
    industries: DataFrame,
    months: DataFrame,
) -> DataFrame:
    """Build monthly snapshots of selected screening table columns from the cells fetched by each month end."""
    # Safe to collect: there is at most one row per calendar month.
    snapshot_months = lit(sorted(month for (month,) in months.dropna().collect())).cast(
        "array<int>"
    )
    companies = states.join(classified, "company_key", "left_semi").join(
        memberships, "code", "left"
    )
    month = col("month")
    monthly_rows = skew_safe_join(
        companies, industries, ["portal_industry"], "left"
    ).withColumn(
        "month",
        explode(_filter_month_range(snapshot_months, col("since"), col("until"))),
    )
    latest_reading = try_element_at(
        F.filter("readings", lambda reading: reading["month"] <= month), lit(-1)
    )
    return monthly_rows.select(
        format_string("%04d-%02d", floor(month / 12), month % 12 + 1).alias(
            "as_of_month"
        ),
        "company_key",
        *_OUTPUT_COLUMNS,
        latest_reading["industry_per"].alias("industry_per"),
        "portal_industry",
    )


def _filter_month_range(months: Column, start: Column, end: Column) -> Column:
    """Filter `months` to the range [`start`, `end`). A null `end` means no upper bound."""
    return F.filter(
        months, lambda month: (month >= start) & (end.isNull() | (month < end))
    )


def _versioned_key(key_column: str) -> Column:
    """Prefix a key column with the `since` month so that each version of a company has a unique key."""
    return concat(col("since").cast("string"), lit("/"), key_column)
