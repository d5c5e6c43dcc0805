"""Consistency checks for conflicts and missing values that are not visible in the published figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from issuerbook.functions.basis import plain_basis
from issuerbook.functions.text import replace
from issuerbook.operators.reshape import count_non_nulls, spread, union_by_name
from issuerbook.plans.financials import earnings
from issuerbook.plans.financials.ratios import RATIO_KEY, dated_ratios
from issuerbook.plans.financials.statements import statements_wide
from issuerbook.plans.table import table
from issuerbook.vocabulary import ACTUAL

_REVENUE_TOLERANCE = 0.01


@table(dated_ratios)
def ratio_conflicts(ratios: DataFrame) -> DataFrame:
    """Find ratios whose prior-year figure differs from the value originally reported."""
    distinct_values = ratios.repartition(*RATIO_KEY).distinct()
    value_stats = distinct_values.groupBy(*RATIO_KEY).agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
    )
    return value_stats.where(col("value_count") > 1)


@table(statements_wide, earnings.earnings_series)
def revenue_reconciliation(statements: DataFrame, summaries: DataFrame) -> DataFrame:
    """Reconcile statement revenue against earnings summary revenue for every period in either source."""
    sources = {
        "statement_revenue": statements,
        "summary_revenue": summaries.where(col("flag") == ACTUAL),
    }
    revenues = union_by_name(
        df.select(
            "company_key",
            plain_basis(basis_column).alias("basis"),
            "period",
            replace("date_text", ".", "/").alias("date_text"),
            lit(name).alias("item"),
            col("revenue").alias("value"),
        )
        for (name, df), basis_column in zip(
            sources.items(), ("basis", "basis_header"), strict=True
        )
    )
    wide = spread(
        revenues.dropna(),
        ["company_key", "basis", "period", "date_text"],
        {name: name for name in sources},
    )
    statement_revenue, summary_revenue = map(col, sources)
    status = (
        when(summary_revenue.isNull(), "statement_only")
        .when(statement_revenue.isNull(), "summary_only")
        .when(F.abs(statement_revenue - summary_revenue) <= _REVENUE_TOLERANCE, "match")
        .otherwise("differs")
    )
    return wide.withColumn("status", status)


@table(earnings.earnings_series)
def empty_column_report(series: DataFrame) -> DataFrame:
    """Count the non-null values of each earnings measure by period and flag, and mark all-null measures."""
    return count_non_nulls(series, ["period", "flag"], earnings.MEASURES).select(
        "period",
        "flag",
        "measure",
        col("row_count").alias("slice_rows"),
        "filled_rows",
        (col("filled_rows") == 0).alias("dropped"),
    )
