"""Earnings summaries of actuals and forecasts, and the main accounting basis derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, when

from issuerbook.functions.basis import plain_basis
from issuerbook.functions.dates import forecast_flag
from issuerbook.functions.text import remove_substrings
from issuerbook.operators.newest import (
    PROVENANCE_COLUMNS,
    get_max_row_per_key,
    get_latest_fetch,
)
from issuerbook.operators.reshape import (
    percent_to_fraction,
    spread,
    suffixed_aggregates,
    with_recency_rank,
)
from issuerbook.plans.companies.listings import (
    active_companies,
    join_company_key,
    tracked_companies,
)
from issuerbook.plans.financials.cells import usable_cells
from issuerbook.plans.table import cell_history, company_table, table
from issuerbook.sources.landing import FACT_CELLS
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR
from issuerbook.vocabulary import ACTUAL, ANNUAL, EARNINGS_ITEMS, FORECAST_MARK

ROW_KEY = ("code", "basis_header", "period", "date_text")
MEASURES = tuple(EARNINGS_ITEMS.values())
_MARGINS = ("operating_margin", "net_margin", "roe")
# Ratios included in `earnings_series` but excluded from `earnings_latest`.
_SERIES_ONLY_MEASURES = (
    "debt_ratio",
    "quick_ratio",
    "reserve_ratio",
    "dividend_yield",
    "payout_ratio",
)


@table(FACT_CELLS)
def earnings_cells(cells: DataFrame) -> DataFrame:
    """Return a delivery's valid earnings cells, with the forecast marker moved from the date into `flag`."""
    return usable_cells(cells, "earnings").select(
        "code",
        col("basis").alias("basis_header"),
        "period",
        remove_substrings("date_text", FORECAST_MARK).alias("date_text"),
        forecast_flag("date_text", FORECAST_MARK).alias("flag"),
        "item",
        "value",
        *PROVENANCE_COLUMNS,
    )


@cell_history(earnings_cells, layout=BY_COMPANY_AND_YEAR)
def earnings_history(cells: DataFrame) -> DataFrame:
    """Return the unscaled cells from the latest fetch of each row key, for all codes.

    Unknown items added by the provider are kept, but a fetch containing only those does not overwrite known items.
    """
    flagged = cells.withColumn("known", col("item").isin(*EARNINGS_ITEMS))
    return get_latest_fetch(flagged, [*ROW_KEY, "known"]).drop("known")


def _current_earnings(cells: DataFrame, tracked: DataFrame) -> DataFrame:
    """Pivot the latest fetch per tracked company, basis, period and date, preferring actuals to forecasts on ties."""
    fetches = spread(cells, [*ROW_KEY, "flag", "fetched_at"], EARNINGS_ITEMS)
    return join_company_key(
        get_max_row_per_key(fetches, ROW_KEY, ["fetched_at", col("flag") == ACTUAL]),
        tracked,
    )


@company_table(earnings_history, tracked_companies, active_companies)
def earnings_series(
    cells: DataFrame, tracked: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return current earnings with ratios as fractions, plus company details (null for excluded companies)."""
    figures = percent_to_fraction(
        _current_earnings(cells, tracked), _MARGINS + _SERIES_ONLY_MEASURES
    )
    return figures.join(
        companies.select("code", "name", "market", "industry"), "code", "left"
    ).drop("code")


@company_table(earnings_history, tracked_companies)
def main_statement(cells: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return each tracked company's main accounting basis, taken from its latest earnings row, including forecasts.

    The latest row contains the latest cell, so no pivot is needed to find it.
    """
    known_cells = cells.where(col("item").isin(*EARNINGS_ITEMS)).select(
        *ROW_KEY, "fetched_at"
    )
    latest = get_max_row_per_key(
        known_cells, ["code"], ["date_text", "period", "fetched_at", "basis_header"]
    )
    return join_company_key(latest, tracked).select(
        "company_key",
        "code",
        "basis_header",
        plain_basis("basis_header").alias("basis"),
        "date_text",
    )


def filter_main_basis(df: DataFrame, main_basis: DataFrame) -> DataFrame:
    """Keep rows whose normalized `basis` matches their company's main basis, and add the company key."""
    return df.join(main_basis.select("code", "basis", "company_key"), ["code", "basis"])


@company_table(earnings_series)
def earnings_latest(figures: DataFrame) -> DataFrame:
    """Return the latest actual, previous actual and furthest forecast in one row per company that has actuals.

    Annual columns end in `_y`, `_ly` and `_y_e`, quarterly ones in `_q`, `_lq` and `_q_e`. "Previous" is
    the preceding row, regardless of age; for a company that reports on both bases, it can be the same date
    on the other basis. Each set of measures therefore has its own `date_text` and `basis_header`.
    Forecasts are null unless the same period type has an actual. Quarterly columns omit the dividend.
    """
    annual_columns = [
        name for name in MEASURES if name not in _SERIES_ONLY_MEASURES
    ] + ["date_text", "basis_header"]
    quarterly_columns = [name for name in annual_columns if name != "dps"]
    is_annual = col("annual")
    is_actual = col("flag") == ACTUAL
    age = col("age")
    series = figures.withColumn("annual", col("period") == ANNUAL).repartition(
        "company_key"
    )
    ranked = with_recency_rank(
        series,
        ["company_key", "annual", "flag"],
        ["period", "fetched_at", "basis_header"],
    )

    aggregates, forecasts = [], {}
    for suffix, in_period, measures in (
        ("y", is_annual, annual_columns),
        ("q", ~is_annual, quarterly_columns),
    ):
        aggregates += [
            bool_or(in_period & is_actual).alias(f"has_{suffix}"),
            *suffixed_aggregates(measures, suffix, in_period & is_actual & (age == 1)),
            *suffixed_aggregates(
                measures, f"l{suffix}", in_period & is_actual & (age == 2)
            ),
            *suffixed_aggregates(
                measures, f"{suffix}_e", in_period & ~is_actual & (age == 1)
            ),
        ]
        for name in (f"{measure}_{suffix}_e" for measure in measures):
            forecasts[name] = when(col(f"has_{suffix}"), col(name))
    pivoted = ranked.groupBy("company_key").agg(*aggregates)
    return (
        pivoted.where(col("has_y") | col("has_q"))
        .withColumns(forecasts)
        .drop("has_y", "has_q")
    )
