"""Data quality jobs for incoming batches and published tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issuerbook.jobs.run import Run
from issuerbook.operators.reshape import melt, drop_null_columns
from issuerbook.plans.companies import texts
from issuerbook.plans.financials import earnings, indicators, ratios, statements
from issuerbook.plans.quality import consistency, deliveries, revisions
from issuerbook.vocabulary import ACTUAL, ANNUAL, FORECAST, QUARTER
from issuerbook.workspace import tidy

_FEED_HISTORIES = {
    "statement": statements.statement_history,
    "ratio": ratios.ratio_history,
    "invest": ratios.invest_history,
    "earnings": earnings.earnings_history,
    "indicator": indicators.indicator_history,
    "profile": texts.company_profiles,
    "explanation": texts.company_explanations,
    "description": texts.company_descriptions,
}
_SLICE_PERIODS = {ANNUAL: "annual", QUARTER: "quarterly"}
_SLICE_FLAGS = {ACTUAL: "actuals", FORECAST: "forecasts"}


@tidy
def download_rejects(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine every invalid line in the CSV downloads, with its rejection reason."""
    return Run(spark, landing, warehouse).publish(deliveries.download_rejects)


@tidy
def value_cleaning_audit(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Write all financial cells to `assessed_cells`, split into valid and quarantined, and count them by outcome."""
    run = Run(spark, landing, warehouse)
    run.publish(deliveries.assessed_cells)
    return run.derive(deliveries.value_cleaning_audit)


@tidy
def period_end_dates(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Normalize each feed's date formats to month-end dates so that feeds can be compared."""
    return Run(spark, landing, warehouse).derive(deliveries.period_end_dates)


@tidy
def approx_feed_coverage(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Compute approximate distinct counts of companies and data points for each feed, per month and overall."""
    return Run(spark, landing, warehouse).derive(deliveries.approx_feed_coverage)


@tidy
def unlisted_codes(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Report unmatched codes whose rows the company-key lookup would silently drop."""
    return Run(spark, landing, warehouse).derive(deliveries.unlisted_codes)


@tidy
def new_codes_to_fetch(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """List, per feed, the tracked companies with no data received yet, to plan an incremental fetch."""
    run = Run(spark, landing, warehouse)
    stored_histories = {
        feed: df
        for feed, history in _FEED_HISTORIES.items()
        if (df := run.stored(history)) is not None
    }
    return run.derive(deliveries.new_codes_to_fetch, stored=stored_histories)


@tidy
def pages_to_refetch(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """List tracked companies' pages whose latest fetch failed, so they can be retried."""
    return Run(spark, landing, warehouse).derive(deliveries.pages_to_refetch)


@tidy
def merge_statistics(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Count the inserted, updated and unchanged statement values in each day's batches."""
    return Run(spark, landing, warehouse).derive(revisions.merge_statistics)


@tidy
def statement_versions(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """List every restatement of a statement value with its validity interval."""
    return Run(spark, landing, warehouse).derive(revisions.statement_versions)


@tidy
def ratio_conflicts(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Report where the ratio series averages an originally reported value with a conflicting prior-year value."""
    return Run(spark, landing, warehouse).derive(consistency.ratio_conflicts)


@tidy
def revenue_reconciliation(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile revenue between the statements and the earnings summaries."""
    return Run(spark, landing, warehouse).derive(consistency.revenue_reconciliation)


@tidy
def empty_column_report(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the earnings series by period and flag, dropping and reporting each slice's all-null columns.

    Each annual and quarterly slice gets its own table. Scraped text can contain arbitrary other periods, so those
    share `earnings_other_periods`, which has one row per non-null measure and therefore no all-null columns either.
    """
    run = Run(spark, landing, warehouse)
    run.stage(earnings.earnings_series)
    series_df = run.read(earnings.earnings_series)

    def publish_slice(period: str, flag: str) -> None:
        slice_df = series_df.where((col("period") == period) & (col("flag") == flag))
        table_name = f"earnings_{_SLICE_PERIODS[period]}_{_SLICE_FLAGS[flag]}"
        run.warehouse.replace(
            table_name, drop_null_columns(slice_df, earnings.MEASURES)
        )

    other_periods_df = series_df.where(~col("period").isin(*_SLICE_PERIODS))
    unpivoted_df = melt(
        other_periods_df,
        other_periods_df.drop(*earnings.MEASURES).columns,
        earnings.MEASURES,
    ).dropna(subset="value")
    run.together(
        partial(run.warehouse.replace, "earnings_other_periods", unpivoted_df),
        *(
            partial(publish_slice, period, flag)
            for period in _SLICE_PERIODS
            for flag in _SLICE_FLAGS
        ),
    )
    return run.derive(consistency.empty_column_report)
