"""Reported figures aggregated at each level of the standard industry classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from issuerbook.functions.basis import plain_basis
from issuerbook.operators.ranking import exact_median
from issuerbook.plans.companies.master import CLASS_COLUMNS, standard_classification
from issuerbook.plans.financials.earnings import main_statement
from issuerbook.plans.financials.statements import statement_history, statements_wide
from issuerbook.plans.research.fundamentals import quarterly_growth
from issuerbook.plans.table import table
from issuerbook.vocabulary import CONSOLIDATED, QUARTER, STANDALONE
from issuerbook.workspace import staged

_OPERATING_PROFIT = "영업이익"
_CLASS_QUARTER_KEY = ["level", "class_path", "date_text"]


@table(quarterly_growth, statement_history, main_statement, standard_classification)
def classified_quarters(
    growth: DataFrame, figures: DataFrame, main: DataFrame, classification: DataFrame
) -> DataFrame:
    """Return quarters with positive revenue, enriched with operating profit and industry classes where available."""
    is_quarterly = (col("period") == QUARTER) & col("basis").isin(
        CONSOLIDATED, STANDALONE
    )
    profits = (
        statements_wide(
            figures.where(is_quarterly & (col("item") == _OPERATING_PROFIT))
        )
        .withColumn("basis", plain_basis("basis"))
        .join(main, ["company_key", "basis"], "left_semi")
        .select("company_key", "date_text", "operating_profit")
    )
    quarters = growth.where(col("revenue") > 0).select(
        "company_key", "date_text", "revenue", "revenue_year_ago"
    )
    with_profits = quarters.join(profits, ["company_key", "date_text"], "left")
    return with_profits.join(
        classification.select("company_key", *CLASS_COLUMNS), "company_key", "left"
    )


@table(classified_quarters)
def industry_fundamentals(quarters: DataFrame) -> DataFrame:
    """Aggregate quarterly size, margins and growth for all companies (level 0) and each class at levels 1 to 5.

    Margins cover companies with a non-null operating profit, and growth covers those with positive prior-year
    revenue. `concentration` is the sum of squared revenue shares (Herfindahl-Hirschman index). `leader` is the
    company with the highest revenue, with ties broken by the smallest key.
    """
    class_paths = (
        when(col(name).isNotNull(), concat_ws(" > ", *CLASS_COLUMNS[:level]))
        for level, name in enumerate(CLASS_COLUMNS, 1)
    )
    exploded = staged(quarters).select(
        "*", posexplode(array(lit("all"), *class_paths)).alias("level", "class_path")
    )
    revenue = col("revenue")
    profit = col("operating_profit")
    revenue_year_ago = col("revenue_year_ago")
    members = exploded.where(col("class_path").isNotNull()).withColumn(
        "margin", profit / revenue
    )

    def ratio_of_sums(
        numerator: Column, denominator: Column, condition: Column
    ) -> Column:
        return F.sum(when(condition, numerator)) / F.sum(when(condition, denominator))

    totals = members.groupBy(_CLASS_QUARTER_KEY).agg(
        count("*").alias("companies"),
        F.sum(revenue).alias("revenue"),
        ratio_of_sums(profit, revenue, profit.isNotNull()).alias("operating_margin"),
        ratio_of_sums(revenue, revenue_year_ago, revenue_year_ago > 0).alias(
            "growth_factor"
        ),
        try_divide(F.sum(revenue**2), F.sum(revenue) ** 2).alias("concentration"),
        F.min(struct(-revenue, "company_key"))["company_key"].alias("leader"),
    )
    medians = exact_median(members, _CLASS_QUARTER_KEY, "margin").withColumnRenamed(
        "median", "median_margin"
    )
    return totals.join(medians, _CLASS_QUARTER_KEY, "left").select(
        *_CLASS_QUARTER_KEY,
        *(
            "companies",
            "revenue",
            "operating_margin",
            "median_margin",
            "growth_factor",
            "concentration",
            "leader",
        ),
    )
