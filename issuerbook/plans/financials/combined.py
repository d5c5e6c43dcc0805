"""The screening table that joins all providers' latest metrics to the company details."""

from functools import reduce

from pyspark.sql import DataFrame

from issuerbook.operators.lookup import skew_safe_join
from issuerbook.plans.companies.groups import industry_per
from issuerbook.plans.companies.master import company_details
from issuerbook.plans.financials.earnings import earnings_latest
from issuerbook.plans.financials.indicators import (
    long_term_indicators,
    roe_decomposition,
)
from issuerbook.plans.financials.ratios import ratio_latest
from issuerbook.plans.table import company_table


@company_table(
    long_term_indicators,
    earnings_latest,
    ratio_latest,
    roe_decomposition,
    company_details,
    industry_per,
)
def combined_numbers(
    long_term: DataFrame,
    earnings: DataFrame,
    ratios: DataFrame,
    roe: DataFrame,
    details: DataFrame,
    industries: DataFrame,
) -> DataFrame:
    """Return one row per company covered by every provider, with its industry's price-earnings ratio if known.

    Includes the overview's columns except the industry peer list, which would make the table grow
    quadratically with industry size. Join `companies_per_industry` on `industry` to get that list.
    """
    companies = reduce(
        lambda acc, df: acc.join(df, "company_key"),
        (earnings, ratios, roe, details),
        long_term,
    )
    with_industry = skew_safe_join(
        companies, industries.drop("code"), ["portal_industry"], "left"
    )
    return with_industry.select(*companies.columns, "industry_per")
