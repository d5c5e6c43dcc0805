"""Data quality reports on deliveries: coverage, rejected records, and data that still needs to be fetched."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from issuerbook.functions import html
from issuerbook.functions.control import let, evaluate_once
from issuerbook.functions.dates import period_end
from issuerbook.functions.html_tokens import tokenised
from issuerbook.functions.numbers import number
from issuerbook.functions.text import is_blank, trim
from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.companies.listings import join_company_key, tracked_companies
from issuerbook.plans.financials.cells import (
    has_required_labels,
    is_valid_cell,
    with_parsed_value,
)
from issuerbook.plans.financials.statements import FIGURE_KEY
from issuerbook.plans.pages.deliveries import READERS
from issuerbook.plans.pages.reading import is_complete_page
from issuerbook.plans.table import table
from issuerbook.sources import landing
from issuerbook.sources.downloads import (
    CSV_FIELDS,
    measure_fields,
    parse_lines,
    is_missing_value,
)
from issuerbook.sources.layout import partitioned_by
from issuerbook.vocabulary import FORECAST_MARK, MARKETS, PROVISIONAL_MARK

# Placeholders that providers use for missing values.
_PLACEHOLDERS = ("-", "N/A", "(-)")
# Feeds that are fetched per company.
_FIGURE_FEEDS = ("statement", "ratio", "invest", "earnings", "indicator")
_TEXT_FEEDS = ("profile", "explanation", "description")
_TABLES_WITH_CODE = (
    landing.FACT_CELLS,
    landing.PRODUCT_CELLS,
    landing.COMPANY_TEXTS,
    landing.GROUP_MEMBERS,
    landing.PRICE_RUNS,
    landing.CODE_LISTS,
)
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


@table(landing.DOWNLOAD_LINES)
def download_rejects(lines: DataFrame) -> DataFrame:
    """Return every invalid line in the downloads, with the first validation check it fails."""

    def validate_lines(folder: str) -> DataFrame:
        parse_failures = (
            ~is_missing_value(field) & number(field).isNull()
            for field in measure_fields(folder)
        )
        reason = (
            when(is_blank("line"), "blank")
            .when(~col("well_formed"), "field_count")
            .when(col("trade_date").isNull(), "bad_day")
            .when(col("code").isNull(), "no_code")
            .when(reduce(or_, parse_failures), "bad_number")
        )
        return parse_lines(lines, folder).select(
            "row_id",
            "folder",
            "file_name",
            "line_no",
            evaluate_once(reason).alias("reason"),
            "line",
        )

    return union_by_name(map(validate_lines, CSV_FIELDS)).where(
        col("reason").isNotNull()
    )


@table(landing.FACT_CELLS, layout=partitioned_by("outcome", gathered=False))
def assessed_cells(cells: DataFrame) -> DataFrame:
    """Add a validation `outcome` to every figure cell. Only `ok` cells have a `value`; the rest are quarantined."""
    outcome = (
        when(~has_required_labels(), "no_label")
        .when(col("value").isNotNull(), "ok")
        .when(is_blank("value_text"), "blank")
        .when(trim("value_text").isin(*_PLACEHOLDERS), "placeholder")
        .otherwise("not_number")
    )
    return with_parsed_value(cells).withColumns(
        {"outcome": outcome, "value": when(has_required_labels(), col("value"))}
    )


@table(assessed_cells)
def value_cleaning_audit(cells: DataFrame) -> DataFrame:
    """Count cells and distinct companies by feed and outcome, and report the range of the valid values."""
    return cells.groupBy("feed", "outcome").agg(
        count("*").alias("cells"),
        count_distinct("code").alias("codes"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


@table(landing.FACT_CELLS)
def period_end_dates(cells: DataFrame) -> DataFrame:
    """List each feed's distinct date strings with their month end, forecast or provisional marker, and cell count."""
    date_text = col("date_text")
    mark = when(date_text.contains(FORECAST_MARK), "E").when(
        date_text.contains(PROVISIONAL_MARK), "P"
    )
    counts = (
        cells.where(date_text.isNotNull())
        .groupBy("feed", "date_text")
        .agg(count("*").alias("cells"))
    )
    return counts.select(
        "feed",
        "date_text",
        period_end(date_text).alias("period_end"),
        mark.alias("mark"),
        "cells",
    )


@table(landing.FACT_CELLS)
def approx_feed_coverage(cells: DataFrame) -> DataFrame:
    """Count valid cells and estimate distinct companies and figures per feed, by month and across `all` months.

    Totals are unions of the monthly HyperLogLog sketches, so the cells are scanned once and never shuffled.
    """
    # xxhash64 ignores nulls, so also hash a null indicator for each key column.
    figure_hash = xxhash64(*FIGURE_KEY, *map(isnull, FIGURE_KEY))
    monthly = (
        with_parsed_value(cells)
        .where(is_valid_cell())
        .select(
            "feed",
            trunc(col("fetched_at").cast("date"), "month").alias("month"),
            xxhash64("code").alias("code"),
            figure_hash.alias("figure"),
        )
        .groupBy("feed", "month")
        .agg(
            count("*").alias("cells"),
            hll_sketch_agg("code", _SKETCH_BITS).alias("codes"),
            hll_sketch_agg("figure", _SKETCH_BITS).alias("figures"),
        )
    )
    return (
        monthly.withColumn(
            "fetch_month", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("feed", "fetch_month")
        .agg(
            F.sum("cells").alias("cells"),
            hll_sketch_estimate(hll_union_agg("codes")).alias("approx_codes"),
            hll_sketch_estimate(hll_union_agg("figures")).alias("approx_figures"),
        )
    )


@table(landing.LISTING_SHEETS, *_TABLES_WITH_CODE)
def unlisted_codes(sheets: DataFrame, *sources: DataFrame) -> DataFrame:
    """Find each raw table's codes with no company key, and whether they lack an exchange row, a filing row or both."""
    codes = union_by_name(
        df.select(lit(source.name).alias("source"), "code").where(
            col("code").isNotNull()
        )
        for source, df in zip(_TABLES_WITH_CODE, sources, strict=True)
    )
    listing_flags = sheets.groupBy("code").agg(
        bool_or(col("sheet").isin(*MARKETS)).alias("traded"),
        bool_or(col("sheet") == "filing").alias("filed"),
    )
    is_traded = col("traded")
    has_filing = col("filed")
    reason = (
        when(is_traded, "no_filing_row")
        .when(has_filing, "no_exchange_row")
        .otherwise("unknown")
    )
    return (
        codes.groupBy("source", "code")
        .agg(count("*").alias("row_count"))
        .join(listing_flags, "code", "left")
        .where(~(is_traded & has_filing).eqNullSafe(True))
        .select("source", "code", reason.alias("reason"), "row_count")
    )


@table(landing.FACT_CELLS, landing.COMPANY_TEXTS, tracked_companies)
def new_codes_to_fetch(
    cells: DataFrame,
    texts: DataFrame,
    tracked: DataFrame,
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """For each feed, find the tracked companies missing from both the deliveries and the `stored` history."""
    existing_codes = union_by_name(
        [
            cells.where(col("feed").isin(*_FIGURE_FEEDS)).select("feed", "code"),
            texts.where(col("feed").isin(*_TEXT_FEEDS)).select("feed", "code"),
            *(
                df.select(lit(feed).alias("feed"), "code")
                for feed, df in (stored or {}).items()
            ),
        ]
    )
    expected = tracked.withColumn("feed", explode(lit([*_FIGURE_FEEDS, *_TEXT_FEEDS])))
    missing = expected.join(existing_codes.distinct(), ["feed", "code"], "left_anti")
    return missing.select("feed", "code", "company_key", "name")


def _has_any_section(page: Column) -> Column:
    sections = dict.fromkeys(
        (reader.kind, selector)
        for reader in READERS.values()
        for selector in reader.sections
    )
    return reduce(
        or_,
        (
            (col("kind") == kind) & html.has(page, selector)
            for kind, selector in sections
        ),
    )


@table(landing.LANDED_PAGES, tracked_companies)
def pages_to_refetch(pages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the tracked companies' URLs whose latest fetch failed, with the time of the last success, if any.

    The `reason` is `no_page`, `cut_off`, or `no_sections` for a complete page with none of the sections expected
    for its kind, such as a "try again later" notice. When fetch times tie, a success takes precedence.
    """
    failure_reason = (
        when(col("html").isNull(), "no_page")
        .when(~is_complete_page(), "cut_off")
        .when(~let(tokenised("html"), _has_any_section), "no_sections")
    )
    attempts = (
        pages.withColumn("reason", evaluate_once(failure_reason))
        .groupBy("code", "kind", "url")
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.max(when(col("reason").isNull(), col("fetched_at"))).alias(
                "last_success_at"
            ),
            F.max(struct("fetched_at", "reason"))["reason"].alias("reason"),
        )
    )
    failed = attempts.where(~col("last_attempt_at").eqNullSafe(col("last_success_at")))
    return join_company_key(failed, tracked, unmerged=True)
