"""Listed, tracked and excluded stock codes, and their company keys.

These tables grow with the market, so joins to them use no broadcast hint. Spark broadcasts them
while their measured size is below the threshold and otherwise falls back to a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, min_by, when

from issuerbook.functions.control import recode
from issuerbook.functions.numbers import number
from issuerbook.functions.text import extract, replace, trim, zero_pad
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.plans.table import company_table, table
from issuerbook.sources.landing import CODE_LISTS, FILINGS, LISTING_SHEETS
from issuerbook.sources.layout import CLUSTERED, UNPARTITIONED
from issuerbook.vocabulary import MARKETS

IDENTITY_COLUMNS = ("company_key", "code", "name")

# Matches a code that a spreadsheet converted to a number (optional ".0") and captures it without leading zeros.
_SPREADSHEET_NUMBER_PATTERN = r"(?:0(?=[0-9]))*+([0-9]++)(?:\.0)?"
# Filing agency codes for the success status, the unlisted corporation class, and the markets.
_STATUS_OK = "000"
_OTHER_CORPORATION = "E"
_FILING_MARKETS = {"Y": "KOSPI", "K": "KOSDAQ", "N": "코넥스"}
# Maps the length of a class code to its level in the standard classification.
CLASS_LEVELS = {3: "소분류", 4: "세분류", 5: "세세분류"}


def join_company_key(
    df: DataFrame, companies: DataFrame, *extra_columns: str, unmerged: bool = False
) -> DataFrame:
    """Inner join to `companies` on `code`, prepending the company key and `extra_columns`.

    Set `unmerged` to use a skew-safe join when the number of rows per company is unbounded.
    """
    lookup = companies.select("code", "company_key", *extra_columns)
    joined = (
        skew_safe_join(df, lookup, ["code"]) if unmerged else df.join(lookup, "code")
    )
    return joined.select("company_key", *extra_columns, *df.columns)


def get_list_codes(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct codes in a manually maintained list."""
    return code_lists.where(col("list_name") == list_name).select("code").distinct()


def with_correction(
    companies: DataFrame, code_lists: DataFrame, list_name: str
) -> DataFrame:
    """Add `correction`, the code's first non-null `new_value` in a manually maintained list, if any."""
    corrections = (
        code_lists.where((col("list_name") == list_name) & col("new_value").isNotNull())
        .groupBy("code")
        .agg(min_by("new_value", "row_id").alias("correction"))
    )
    return companies.join(corrections, "code", "left")


@company_table(LISTING_SHEETS, layout=CLUSTERED)
def listing_master(sheets: DataFrame) -> DataFrame:
    """Return one row per code present in both an exchange list and the filing list, using its first row in each.

    The company key is the market followed by the code. `filing_row_id` preserves the filing list's order.
    """
    filing_row_id = when(col("sheet") == "filing", col("row_id"))
    exchange_row_id = when(col("sheet").isin(*MARKETS), col("row_id"))
    filing_columns = (
        "name",
        "industry",
        "main_products",
        "listed_on",
        "fiscal_month",
        "region",
    )
    exchange_columns = (
        "sheet",
        "industry_code",
        "shares",
        "capital",
        "par_value",
        "currency",
    )
    merged = (
        sheets.where(col("code").isNotNull() & col("sheet").isin("filing", *MARKETS))
        .groupBy("code")
        .agg(
            F.min(filing_row_id).alias("filing_row_id"),
            *(min_by(name, filing_row_id).alias(name) for name in filing_columns),
            *(min_by(name, exchange_row_id).alias(name) for name in exchange_columns),
        )
    )
    return merged.where(
        col("filing_row_id").isNotNull() & col("sheet").isNotNull()
    ).select(
        concat("sheet", "code").alias("company_key"),
        "code",
        "name",
        col("sheet").alias("market"),
        "industry",
        zero_pad(extract(trim("industry_code"), _SPREADSHEET_NUMBER_PATTERN), 6).alias(
            "industry_code"
        ),
        replace(replace("main_products", ",", ", "), "  ", " ").alias("main_products"),
        "listed_on",
        "fiscal_month",
        "region",
        *(number(name).alias(name) for name in ("shares", "capital", "par_value")),
        "currency",
        "filing_row_id",
    )


@company_table(listing_master, CODE_LISTS)
def tracked_companies(listing: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the listed companies on the update list, whose financials are published."""
    return listing.join(
        get_list_codes(code_lists, "update"), "code", "left_semi"
    ).select(*IDENTITY_COLUMNS, "market")


@company_table(listing_master, CODE_LISTS)
def active_companies(listing: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Drop excluded codes from the listing and correct fiscal months to get the company master's base rows."""
    active = listing.join(get_list_codes(code_lists, "exclude"), "code", "left_anti")
    fiscal_month = coalesce("correction", "fiscal_month")
    corrected = with_correction(active, code_lists, "fix_fiscal_month").withColumn(
        "fiscal_month", fiscal_month
    )
    return corrected.select(listing.columns)


@company_table(FILINGS, listing_master, layout=UNPARTITIONED)
def filing_companies(filings: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the filing agency's successful responses for listed corporations. Several may share a stock code."""
    valid_filings = filings.where(
        (col("status") == _STATUS_OK) & ~col("corp_cls").eqNullSafe(_OTHER_CORPORATION)
    )
    return join_company_key(
        valid_filings.withColumnRenamed("stock_code", "code"), listing, unmerged=True
    ).select(
        "corp_code",
        "company_key",
        "code",
        "corp_name",
        recode("corp_cls", _FILING_MARKETS).alias("market"),
        "jurir_no",
        "bizr_no",
        col("adres").alias("address"),
        col("induty_code").alias("class_code"),
        recode(length("induty_code"), CLASS_LEVELS).alias("class_level"),
        col("est_dt").alias("founded"),
        col("acc_mt").alias("fiscal_month"),
    )


@table(LISTING_SHEETS, listing_master)
def sector_listing(sheets: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the vendor's sector and products for listed common shares. Preferred shares have no fiscal month."""
    common_shares = sheets.where(
        (col("sheet") == "sector") & col("fiscal_month").isNotNull()
    ).select(
        "row_id",
        "code",
        col("industry").alias("sector"),
        col("main_products").alias("products"),
    )
    return join_company_key(common_shares, listing, "name", unmerged=True).select(
        "row_id", *IDENTITY_COLUMNS, "sector", "products"
    )
