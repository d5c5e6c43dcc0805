"""Schemas and readers for the landing zone, which holds one file or directory per raw table.

A table is `<name>.parquet`, optionally partitioned, or `<name>.csv` with a header for manually maintained lists.
Explicit schemas keep stock codes as strings and fill columns missing from an input file with null.
`page_id` relies on this: it is only set on rows parsed from a landed page.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from issuerbook.sources.downloads import read_download_files, stream_download_files
from issuerbook.sources.folder import HadoopFolder

# Directory of raw CSV downloads, used when they have not been landed as `download_lines`.
DOWNLOADS_FOLDER = "downloads"


@dataclass(frozen=True)
class Landed:
    """The name and DDL schema of a raw table in the landing zone."""

    name: str
    schema: str

    def conform(self, rows: DataFrame, **defaults: Column) -> DataFrame:
        """Project and cast `rows` to this table's schema, filling missing columns from `defaults` or with null."""
        columns = defaults | {name: col(name) for name in rows.columns}
        fields = StructType.fromDDL(self.schema)
        return rows.select(
            *(
                columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
                for f in fields
            )
        )


FACT_CELLS = Landed(
    "fact_cells",
    "row_id bigint, page_id bigint, fetched_at timestamp_ntz, feed string, code string, basis string, "
    "period string, statement string, item_order int, item string, date_text string, value_text string",
)
PRODUCT_CELLS = Landed(
    "product_cells",
    "row_id bigint, page_id bigint, fetched_at timestamp_ntz, feed string, code string, basis string, "
    "line_no int, sales_type string, product string, date_text string, channel string, value_text string",
)
COMPANY_TEXTS = Landed(
    "company_texts",
    "row_id bigint, page_id bigint, fetched_at timestamp_ntz, feed string, code string, label string, "
    "as_of_text string, content string, kse string, kosdaq string, fics string",
)
LISTING_SHEETS = Landed(
    "listing_sheets",
    "row_id bigint, sheet string, code string, name string, industry string, industry_code string, "
    "main_products string, listed_on string, fiscal_month string, region string, shares string, "
    "capital string, par_value string, currency string",
)
FILINGS = Landed(
    "filings",
    "corp_code string, corp_name string, stock_code string, corp_cls string, jurir_no string, bizr_no string, "
    "adres string, induty_code string, est_dt string, acc_mt string, status string",
)
CODE_LISTS = Landed(
    "code_lists", "row_id bigint, list_name string, code string, new_value string"
)
GROUP_MEMBERS = Landed(
    "group_members",
    "row_id bigint, kind string, group_name string, group_note string, code string, note string",
)
DOWNLOAD_LINES = Landed(
    "download_lines",
    "row_id bigint, fetched_at timestamp_ntz, folder string, file_name string, line_no int, line string",
)
PRICE_RUNS = Landed(
    "price_runs",
    "code string, run_name string, fetched_at timestamp_ntz, trade_date date, open_price double, "
    "high_price double, low_price double, close_price double, volume bigint",
)
LANDED_PAGES = Landed(
    "landed_pages",
    "page_id bigint, fetched_at timestamp_ntz, kind string, code string, url string, html string",
)
INDUSTRY_CLASSES = Landed(
    "industry_classes",
    "code5 string, code4 string, code3 string, name1 string, name2 string, name3 string, name4 string, "
    "name5 string, note string",
)
TRADING_CALENDAR = Landed("trading_calendar", "day_text string, sheet string")


class Landing:
    """Batch and streaming readers for the raw tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, str(root))

    def has(self, table: Landed) -> bool:
        return self.folder.exists(self._entry(table))

    def read(self, table: Landed) -> DataFrame:
        entry = self._entry(table)
        path = self.folder.path(entry)
        if entry == DOWNLOADS_FOLDER:
            return read_download_files(self.spark, path)
        if entry.endswith(".csv"):
            csv_df = self.spark.read.csv(
                path, header=True, escape='"', multiLine=True, enforceSchema=False
            )
            return table.conform(csv_df)
        return self.spark.read.schema(table.schema).parquet(path)

    def count_cells(self) -> int:
        """Count the rows in `fact_cells`. The count comes from Parquet metadata, so no column is scanned."""
        return self.read(FACT_CELLS).count() if self.has(FACT_CELLS) else 0

    def stream(self, table: Landed, batch_bytes: int) -> DataFrame:
        """Read a Parquet table or the downloads as a file stream, with about `batch_bytes` per micro-batch."""
        entry = self._entry(table)
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        # By default Spark ignores files over a week older than the newest one, which would drop late-arriving data.
        reader = reader.option("maxFileAge", "36500d")
        if entry == DOWNLOADS_FOLDER:
            return stream_download_files(reader, self.folder.path(entry))
        if not self.folder.exists(f"{table.name}.parquet"):
            raise FileNotFoundError(self.folder.path(f"{table.name}.parquet"))
        # The file stream source rejects a single-file path but accepts a glob that matches one file.
        pattern = entry if self.folder.is_folder(entry) else f"{{{entry}}}"
        return reader.schema(table.schema).parquet(self.folder.path(pattern))

    def fingerprint(self) -> str:
        """Hash the raw tables' file metadata to detect added, removed or rewritten files without opening them."""
        tables = [
            entry
            for entry in self.folder.entries("")
            if entry.endswith((".parquet", ".csv"))
        ]
        return self.folder.fingerprint(tables)

    def _entry(self, table: Landed) -> str:
        """Return the table's existing file or directory name, falling back to `<name>.parquet`."""
        candidates = [
            f"{table.name}.parquet",
            DOWNLOADS_FOLDER if table == DOWNLOAD_LINES else f"{table.name}.csv",
        ]
        return next(filter(self.folder.exists, candidates), candidates[0])
