"""Schemas and line-based readers for the exchange's CSV downloads.

Files are kept as raw lines until a job parses them, so that a malformed line can be quarantined with its
file name and line number instead of failing the load or being silently dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftright,
    split_part,
    substring,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from issuerbook.functions.control import evaluate_once
from issuerbook.functions.dates import day
from issuerbook.functions.text import extract, matches, replace

# The fields of each download folder, in file order. Header names are too inconsistent to rely on.
CSV_FIELDS = {
    "volume": (
        "day close_price price_change volume inst_buy inst_sell inst_net foreign_buy foreign_sell foreign_net"
    ).split(),
    "valuation": (
        "day code name watch_flag close_price eps per bps pbr dps dividend_yield serial_no total_count"
    ).split(),
    "high": "code name current_price price_change change_rate volume end_price day high_price".split(),
}
_LABEL_FIELDS = ("day", "code", "name", "watch_flag", "serial_no", "total_count")
# The exchange's placeholder for a value that is not applicable.
NULL_PLACEHOLDER = "-"

_CSV_FILE_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
# Quotes in a field must be balanced, and a comma inside quotes is not a delimiter.
_FIELD_PATTERN = r'[^",]*+(?:"[^"]*+"[^",]*+)*+'
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'


def read_download_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of `<root>/**/<folder>/*.csv` with the schema of the `download_lines` table.

    The file modification time is used as the download time. A line is identified by its folder, file name and
    line number; its `row_id` is a 63-bit hash of the file path plus the line number. Files of any size are read
    in splits, and lines are numbered afterwards. A byte order mark and each line's trailing CR are stripped.
    """
    lines = spark.read.text(root, lineSep="\n", **_CSV_FILE_OPTIONS).select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_as"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    row_id = (col("row_id") + col("line_no")).alias("row_id")
    return _with_line_numbers(lines).select(
        row_id, "fetched_at", "folder", "file_name", "line_no", "line"
    )


def stream_download_files(reader: DataStreamReader, root: str) -> DataFrame:
    """Stream the download files in splits, without line numbers. Headers are filtered out later, as they have no date."""
    lines = reader.text(root, **_CSV_FILE_OPTIONS)
    return lines.select(
        *_file_metadata_columns(),
        lit(None).cast("int").alias("line_no"),
        col("value").alias("line"),
    )


def _file_metadata_columns() -> list[Column]:
    return [
        shiftright(xxhash64("_metadata.file_path"), 1).alias("row_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("folder"),
        url_decode(replace("_metadata.file_name", "+", "%2B")).alias("file_name"),
    ]


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no`: the zero-based index within the split plus the line count of the file's preceding splits."""
    split_key = ["row_id", "split"]
    line_offset = F.sum("count").over(
        Window.partitionBy("row_id").orderBy("split")
    ) - col("count")
    offsets = (
        lines.groupBy(split_key)
        .count()
        .select(*split_key, line_offset.alias("earlier"))
    )
    index_in_split = (
        row_number().over(Window.partitionBy(split_key).orderBy("read_as")) - 1
    )
    return lines.join(offsets, split_key).withColumn(
        "line_no", (col("earlier") + index_in_split).cast("int")
    )


def measure_fields(folder: str) -> list[str]:
    """Return the numeric fields of a download folder."""
    return [field for field in CSV_FIELDS[folder] if field not in _LABEL_FIELDS]


def parse_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse a folder's non-header lines into one string column per field, plus `code` and `trade_date`.

    `well_formed` indicates whether the line has exactly the expected number of fields; if not, all fields are null.
    Volume files have no code field, so it is extracted from the file name, `A<code>_<from>_<to>.csv`.
    """
    fields = CSV_FIELDS[folder]
    well_formed_line = when(
        matches("line", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(fields) - 1}}}+"),
        concat("line", lit(",")),
    )
    field_columns = (
        _unquote(col("fields")[i]).alias(field) for i, field in enumerate(fields)
    )
    parsed = (
        lines.where(
            (col("folder") == folder) & (col("line_no").isNull() | (col("line_no") > 0))
        )
        .withColumn(
            "fields",
            evaluate_once(
                regexp_extract_all(well_formed_line, lit(f"({_FIELD_PATTERN}),"), 1)
            ),
        )
        .select(
            *lines.columns,
            *field_columns,
            col("fields").isNotNull().alias("well_formed"),
        )
        .withColumn("trade_date", evaluate_once(day("day")))
    )
    return (
        parsed
        if "code" in fields
        else parsed.withColumn(
            "code", evaluate_once(extract("file_name", "(?s)A([^_]+)_.*"))
        )
    )


def _unquote(field: Column) -> Column:
    """Return a field's text, or null if it is empty. Only fully quoted fields are unquoted and unescaped."""
    unquoted = replace(substring(field, 2, length(field) - 2), '""', '"')
    is_quoted = field.startswith('"') & matches(field, _QUOTED_FIELD_PATTERN)
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_valid_records(lines: DataFrame, folder: str) -> DataFrame:
    """Parse a folder's lines and keep the well-formed records with a valid trade date."""
    return parse_lines(lines, folder).where(col("trade_date").isNotNull())


def is_missing_value(field: str) -> Column:
    """Return whether a measure field is null or holds the exchange's placeholder."""
    return col(field).isNull() | (col(field) == NULL_PLACEHOLDER)
