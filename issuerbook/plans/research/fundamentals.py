"""Analyses of reported financial figures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when

from issuerbook.functions.basis import plain_basis
from issuerbook.functions.dates import month_number
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.newest import get_latest_records
from issuerbook.operators.ranking import with_smaller_count
from issuerbook.plans.companies.listings import join_company_key, listing_master
from issuerbook.plans.financials import earnings
from issuerbook.plans.financials.combined import combined_numbers
from issuerbook.plans.financials.statements import statement_history, statements_wide
from issuerbook.plans.table import table
from issuerbook.vocabulary import ACTUAL, CONSOLIDATED, FORECAST, QUARTER, STANDALONE
from issuerbook.workspace import staged

_REVENUE = "매출액"
# Revenue, operating profit and net income.
_FORECAST_ITEMS = (_REVENUE, "영업이익", "당기순이익")
# A long-term mean this small is floating-point error and is treated as zero.
_EPSILON = 1e-9


@table(combined_numbers)
def value_screen(companies: DataFrame) -> DataFrame:
    """Rank profitable companies within each industry by ascending P/E ratio. Ties share a rank."""
    output_columns = (
        "company_key",
        "name",
        "portal_industry",
        "per_r",
        "industry_per",
        "roe_r",
    )
    pe_ratio = col("per_r")
    candidates = staged(
        companies.where((pe_ratio > 0) & (col("industry_per") > 0)).select(
            *output_columns, "per_10y"
        )
    )
    return with_smaller_count(candidates, ["portal_industry"], "per_r").select(
        *output_columns,
        (pe_ratio / col("industry_per")).alias("to_industry"),
        when(col("per_10y") > _EPSILON, pe_ratio / col("per_10y")).alias("to_history"),
        (col("smaller") + 1).cast("int").alias("industry_rank"),
    )


@table(earnings.earnings_cells, listing_master)
def earnings_surprise(cells: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare each figure's first reported value with the latest forecast fetched before it."""
    figure_key = [*earnings.ROW_KEY, "item"]
    headline_cells = cells.where(col("item").isin(*_FORECAST_ITEMS))
    first_actuals = (
        headline_cells.where(col("flag") == ACTUAL)
        .groupBy(*figure_key)
        .agg(F.min(struct("fetched_at", "page_id", "row_id", "value")).alias("first"))
        .select(
            *figure_key,
            col("first.value").alias("actual"),
            col("first.fetched_at").alias("reported_at"),
        )
    )
    forecasts = headline_cells.where(col("flag") == FORECAST).withColumnRenamed(
        "value", "forecast"
    )
    prior_forecasts = skew_safe_join(forecasts, first_actuals, figure_key).where(
        col("fetched_at") < col("reported_at")
    )
    return join_company_key(
        get_latest_records(prior_forecasts, figure_key), listing
    ).select(
        "company_key",
        *figure_key[1:],
        "actual",
        "forecast",
        try_divide(col("actual") - col("forecast"), F.abs("forecast")).alias(
            "surprise"
        ),
        "reported_at",
    )


@table(statement_history, earnings.main_statement)
def quarterly_growth(figures: DataFrame, main: DataFrame) -> DataFrame:
    """Compute year-over-year growth and the trailing four-quarter sum of revenue on the main reporting basis.

    Prior quarters are looked up by calendar offset, so a missing quarter yields null instead of a wrong comparison.
    """
    quarterly = figures.where(
        (col("item") == _REVENUE)
        & (col("period") == QUARTER)
        & col("basis").isin(CONSOLIDATED, STANDALONE)
    )
    revenues = (
        statements_wide(quarterly)
        .withColumns(
            {"basis": plain_basis("basis"), "month": month_number("date_text")}
        )
        .where(col("month").isNotNull())
        .join(main, ["company_key", "basis"], "left_semi")
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(
            Window.partitionBy("company_key")
            .orderBy("month")
            .rangeBetween(-months, -months)
        )

    revenue = col("revenue")
    revenue_year_ago = col("revenue_year_ago")
    with_lags = revenues.withColumns(
        {
            "revenue_year_ago": lag_revenue(12),
            "trailing_revenue": revenue
            + lag_revenue(3)
            + lag_revenue(6)
            + lag_revenue(9),
        }
    )
    growth = when(revenue_year_ago > 0, revenue / revenue_year_ago).alias(
        "growth_factor"
    )
    return with_lags.select(
        "company_key",
        "date_text",
        revenue,
        revenue_year_ago,
        growth,
        "trailing_revenue",
    )
