"""Tables built from the exchange's CSV downloads."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_format,
    desc,
    inline,
    rank,
    row_number,
    struct,
    when,
)

from issuerbook.functions.control import evaluate_once
from issuerbook.functions.numbers import number, truncated, whole
from issuerbook.operators.reshape import percent_to_fraction, melt, union_by_name
from issuerbook.plans.companies.listings import join_company_key, tracked_companies
from issuerbook.plans.table import company_table, history, table
from issuerbook.sources.downloads import (
    measure_fields,
    parse_valid_records,
    is_missing_value,
)
from issuerbook.sources.landing import DOWNLOAD_LINES, TRADING_CALENDAR
from issuerbook.sources.layout import BY_TRADE_MONTH, partitioned_by

VALUATION_MEASURES = measure_fields("valuation")
# The key includes the name because the files list a company under both names on the day it is renamed.
_VALUATION_ROW_KEY = ("trade_date", "code", "name")
_KRW_COLUMNS = ("close_price", "eps", "bps", "dps")


@table(DOWNLOAD_LINES)
def delivered_files(lines: DataFrame) -> DataFrame:
    """List the files in a batch with the last line number of each."""
    return lines.groupBy("folder", "file_name", "fetched_at").agg(
        F.max("line_no").alias("last_line")
    )


@history(delivered_files, key=None, layout=partitioned_by("folder"))
def consumed_files(files: DataFrame) -> DataFrame:
    """List the files that have been ingested and can safely be removed from the landing folder."""
    return files.groupBy("folder", "file_name", "fetched_at").agg(
        F.max("last_line").alias("last_line")
    )


@table(DOWNLOAD_LINES)
def delivered_highs(lines: DataFrame) -> DataFrame:
    """Parse the record highs in a batch, keeping only integer prices."""
    parsed = parse_valid_records(lines, "high").select(
        "code", "trade_date", evaluate_once(number("high_price")).alias("high_price")
    )
    return parsed.withColumn("high_price", whole("high_price")).dropna()


@history(delivered_highs, layout=BY_TRADE_MONTH)
def high_history(highs: DataFrame) -> DataFrame:
    """Keep the full deduplicated history of record highs for all codes."""
    return highs.distinct()


@table(high_history, tracked_companies)
def tracked_highs(highs: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the record highs of tracked companies."""
    return join_company_key(
        highs.withColumnRenamed("trade_date", "high_date"), tracked, "name"
    )


@company_table(DOWNLOAD_LINES, layout=BY_TRADE_MONTH)
def investor_volume(lines: DataFrame) -> DataFrame:
    """Return institutional and foreign trading volume per code and day.

    When files overlap, the file whose name sorts first takes precedence.
    """
    fields = measure_fields("volume")
    first_records = (
        parse_valid_records(lines, "volume")
        .where(col("code").isNotNull() & col("close_price").isNotNull())
        .groupBy("code", "trade_date")
        .agg(F.min(struct("file_name", "row_id", *fields)).alias("record"))
    )
    measure_exprs = (number(f"record.{field}").alias(field) for field in fields)
    return first_records.select(
        "code", "trade_date", *measure_exprs, "record.file_name"
    )


@table(DOWNLOAD_LINES)
def valuation_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch's valuation records, defaulting missing measures to 0 and dropping rows with unparseable ones."""
    measure_exprs = [
        when(is_missing_value(name), 0.0).otherwise(number(name)).alias(name)
        for name in VALUATION_MEASURES
    ]
    records = parse_valid_records(lines, "valuation").where(
        col("code").isNotNull() & col("name").isNotNull()
    )
    parsed = records.select(
        *_VALUATION_ROW_KEY, "fetched_at", "line", inline(array(struct(*measure_exprs)))
    )
    return parsed.where(
        reduce(and_, (col(name).isNotNull() for name in VALUATION_MEASURES))
    )


@history(valuation_lines, layout=BY_TRADE_MONTH)
def valuation_history(lines: DataFrame) -> DataFrame:
    """Keep the distinct lines from the latest download run per day and company, for all codes.

    Lines are stored unaggregated so that a run split across batches is still averaged as a whole.
    Duplicates are removed before the window, and Spark prunes older runs within each task before the rank shuffle.
    """
    run_rank = rank().over(
        Window.partitionBy(*_VALUATION_ROW_KEY).orderBy(desc("fetched_at"))
    )
    return (
        lines.distinct()
        .withColumn("run_age", run_rank)
        .where(col("run_age") == 1)
        .drop("run_age")
    )


@company_table(valuation_history)
def daily_valuations(lines: DataFrame) -> DataFrame:
    """Average valuations per day and company, truncating KRW amounts and converting dividend yield to a fraction."""
    means = lines.groupBy(*_VALUATION_ROW_KEY).agg(
        *(avg(name).alias(name) for name in VALUATION_MEASURES),
        F.max("fetched_at").alias("fetched_at"),
        count("*").alias("line_count"),
    )
    return percent_to_fraction(means, ["dividend_yield"]).withColumns(
        {name: truncated(name) for name in _KRW_COLUMNS}
    )


@table(daily_valuations, tracked_companies)
def tracked_valuations(valuations: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the daily valuations of tracked companies, keeping the company names from the source files."""
    return join_company_key(valuations, tracked).select(
        "trade_date", "company_key", "name", *VALUATION_MEASURES
    )


@table(tracked_valuations)
def company_valuations(valuations: DataFrame) -> DataFrame:
    """Deduplicate valuations by company and day. On the day of a name change, keep the name that sorts first."""
    first_by_name = F.min(struct("name", *VALUATION_MEASURES)).alias("first")
    return (
        valuations.groupBy("company_key", "trade_date")
        .agg(first_by_name)
        .select("company_key", "trade_date", "first.*")
    )


@table(tracked_valuations)
def valuation_long(valuations: DataFrame) -> DataFrame:
    """Unpivot the tracked valuations to one row per measure."""
    return melt(valuations, ["trade_date", "company_key", "name"], VALUATION_MEASURES)


@table(TRADING_CALENDAR, DOWNLOAD_LINES)
def valuation_missing_days(
    calendar: DataFrame, lines: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Find trading days missing from both the downloads and the `stored` history, numbered latest first.

    The unpartitioned window runs in a single task, but its input is bounded by the size of the calendar.
    """
    covered_dates = union_by_name(
        df.select("trade_date")
        for df in (parse_valid_records(lines, "valuation"), stored)
        if df is not None
    )
    loaded_days = covered_dates.distinct().select(
        date_format("trade_date", "yyyyMMdd").alias("day_text")
    )
    days, holidays = (
        calendar.where(col("sheet") == sheet).select("day_text")
        for sheet in ("calendar", "holiday")
    )
    missing_days = days.dropna().subtract(holidays.unionByName(loaded_days))
    return missing_days.withColumn(
        "fetch_order", row_number().over(Window.orderBy(desc("day_text")))
    )
