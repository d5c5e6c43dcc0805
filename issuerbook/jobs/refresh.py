"""End-to-end refresh jobs, from landed pages to published tables.

Company lists and rows landed as raw tables are also ingested, if the landing folder has any. Changes are
then propagated to every stored downstream table, for the affected companies. With `new_codes_only`, a job
parses only the pages of tracked companies that are not yet in its history table.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit, struct, when

from issuerbook.jobs.following import ChangeReporter
from issuerbook.jobs.run import Run
from issuerbook.jobs.upkeep import (
    BULLET_TABLES,
    MASTER_TABLES,
    carry_through,
    start_run_with_listing,
    take_in_master_data,
)
from issuerbook.operators.newest import POSITION_COLUMNS
from issuerbook.operators.reshape import union_by_name
from issuerbook.plans.companies import groups, listings, master, texts
from issuerbook.plans.financials import (
    combined,
    earnings,
    highlights,
    indicators,
    products,
    ratios,
    statements,
)
from issuerbook.plans.pages import deliveries
from issuerbook.plans.quality.restatements import FIGURE_HISTORIES, changed_figures
from issuerbook.plans.table import History, Table
from issuerbook.sources import landing as raw
from issuerbook.vocabulary import TOPICS
from issuerbook.workspace import staged, tidy

Parse = Callable[[DataFrame], DataFrame]

# Outputs of a full refresh, keyed by the standalone job that publishes each one.
_FINANCIAL_RESULTS = {
    "earnings_series": earnings.earnings_series,
    "main_statement": earnings.main_statement,
    "earnings_latest": earnings.earnings_latest,
    "indicator_tables_update": indicators.indicator_tables,
    "indicator_series": indicators.indicator_series,
    "long_term_indicators": indicators.long_term_indicators,
    "statements_update": statements.statement_history,
    "invest_series": ratios.invest_series,
    "ratios_update": ratios.ratio_history,
    "ratio_series": ratios.ratio_series,
    "ratio_latest": ratios.ratio_latest,
    "combined_numbers": combined.combined_numbers,
}
_COMPANY_PAGE_RESULTS = (
    texts.company_profiles,
    highlights.financial_highlights,
    products.sales_mix,
    products.market_share,
    highlights.cost_ratios,
    products.export_domestic_mix,
    master.company_master,
)
_DETAIL_TABLES = (master.company_master, master.standard_classification)
_EARNINGS_TABLES = (
    earnings.earnings_series,
    earnings.main_statement,
    earnings.earnings_latest,
)
_RATIO_TABLES = (ratios.ratio_series, ratios.ratio_latest)
# Screening columns compared before and after a refresh, and those that its page feeds cannot affect.
_COMPARED_COLUMNS = (
    "basis revenue_y revenue_ly eps_y_e revenue_q operating_profit_q roe_quarter roe_year_ago debt_ratio_ytd"
).split()
_UNAFFECTED_COLUMNS = ("per_10y", "per_r", "industry_per")


@tidy
def full_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh every financial table from landed pages and cells, and return row and company counts per table.

    An interrupted run can be resumed: if the landed files are unchanged, a rerun skips the completed tables.
    """
    run = Run(spark, landing, warehouse)
    run.resume()

    def prepare_company_details() -> None:
        run.take_in(listings.listing_master)
        take_in_master_data(run)
        run.publish_together(*_DETAIL_TABLES)

    page_cells, _ = run.together(
        partial(run.publish, deliveries.page_figure_cells), prepare_company_details
    )
    _add_to_landed(run, raw.FACT_CELLS, page_cells)
    run.together(
        run.in_turn(
            earnings.earnings_history, earnings.main_statement, earnings.earnings_series
        ),
        run.in_turn(
            indicators.indicator_history,
            indicators.indicator_tables,
            indicators.indicator_series,
        ),
        run.in_turn(indicators.indicator_snapshots, indicators.newest_snapshot_values),
        run.in_turn(statements.statement_history),
        run.in_turn(ratios.ratio_history),
        run.in_turn(ratios.invest_history),
        run.in_turn(groups.industry_ratio_readings, groups.industry_per),
    )
    run.together(
        run.in_turn(earnings.earnings_latest),
        run.in_turn(indicators.long_term_indicators),
        run.in_turn(*_RATIO_TABLES),
        run.in_turn(ratios.invest_series),
    )
    carry_through(run, combined.combined_numbers)
    return _count_rows_and_companies(run, _FINANCIAL_RESULTS)


@tidy
def company_page_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
    overview: bool = False,
) -> DataFrame:
    """Refresh the six company page tables, then the company master, and return row and company counts per table.

    With `overview`, the company overview is published even if it does not exist in the warehouse yet.
    """
    run = start_run_with_listing(spark, landing, warehouse)
    pages = _read_pages(run, texts.company_profiles, new_codes_only)
    parsed, *_ = run.together(
        lambda: staged(
            deliveries.parse_pages(
                pages, "profile", "highlight", "cost", "shares", "export"
            ),
            "feed",
        ),
        partial(run.take_in, earnings.earnings_history, earnings.main_statement),
        partial(take_in_master_data, run, but=texts.company_profiles),
    )
    for source in (raw.COMPANY_TEXTS, raw.FACT_CELLS, raw.PRODUCT_CELLS):
        _add_to_landed(run, source, source.conform(parsed))
    # Merge profiles last: they determine which codes are new, and those codes must stay new if the run is interrupted.
    run.publish_together(
        highlights.highlight_history,
        highlights.cost_history,
        products.export_history,
        products.sales_mix,
        products.market_share,
    )
    run.together(
        run.in_turn(texts.company_profiles, master.company_master),
        run.in_turn(highlights.highlights_long, highlights.financial_highlights),
        run.in_turn(highlights.cost_ratios),
        run.in_turn(products.export_domestic_mix),
    )
    carry_through(run, *([master.company_overview] if overview else []))
    return _count_rows_and_companies(
        run, {table.name: table for table in _COMPANY_PAGE_RESULTS}
    )


@tidy
def screening_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the screening table from quote and ratio pages, and return each company's figures before and after.

    The baseline is built from the stored and landed cells, excluding the pages; an up-to-date stored table is reused.
    Columns ending in `_before` come from the baseline. A company's `status` is `added`, `dropped` or `kept`.
    """
    run = start_run_with_listing(spark, landing, warehouse)
    histories = (earnings.earnings_history, ratios.ratio_history)
    other_histories = (
        indicators.indicator_history,
        indicators.indicator_snapshots,
        groups.industry_ratio_readings,
    )
    cells, *_ = run.together(
        lambda: staged(
            deliveries.fact_cells(run.read(raw.LANDED_PAGES), "earnings", "ratio"),
            "feed",
        ),
        partial(take_in_master_data, run),
        *(partial(run.take_in, history) for history in histories + other_histories),
    )
    unaffected = (
        groups.industry_per,
        indicators.newest_snapshot_values,
        indicators.long_term_indicators,
    )
    carry_through(
        run,
        *unaffected,
        *_DETAIL_TABLES,
        *_EARNINGS_TABLES,
        *_RATIO_TABLES,
        combined.combined_numbers,
    )
    before = run.read(combined.combined_numbers)

    run.together(
        *(partial(run.merge, history, history.delivery(cells)) for history in histories)
    )
    carry_through(run, *_EARNINGS_TABLES, *_RATIO_TABLES, combined.combined_numbers)
    after = run.read(combined.combined_numbers)

    old, new = col("old"), col("new")
    old_rows = before.select("company_key", struct(*_COMPARED_COLUMNS).alias("old"))
    new_rows = after.select(
        "company_key",
        struct("name", *_COMPARED_COLUMNS, *_UNAFFECTED_COLUMNS).alias("new"),
    )
    return old_rows.join(new_rows, "company_key", "full").select(
        "company_key",
        when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .otherwise("kept")
        .alias("status"),
        "new.name",
        *(
            column
            for name in _COMPARED_COLUMNS
            for column in (new[name].alias(name), old[name].alias(f"{name}_before"))
        ),
        *(f"new.{name}" for name in _UNAFFECTED_COLUMNS),
    )


@tidy
def overview_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the bullet tables, master tables and overview from profile and description pages.

    Return the overview's text columns, with per-company counts of product and raw-material bullets and items.
    """
    run = start_run_with_listing(spark, landing, warehouse)
    parsed, _ = run.together(
        lambda: staged(
            deliveries.company_texts(
                run.read(raw.LANDED_PAGES), "profile", "description"
            ),
            "feed",
        ),
        partial(take_in_master_data, run),
    )
    histories = (texts.company_profiles, texts.company_descriptions)
    run.together(
        *(
            partial(run.merge, history, history.delivery(parsed))
            for history in histories
        )
    )
    carry_through(run, *BULLET_TABLES, *MASTER_TABLES, master.company_overview)

    count_sources = dict(
        zip(
            ("product_pieces", "material_pieces", "product_items", "material_items"),
            BULLET_TABLES,
            strict=True,
        )
    )
    bullets = union_by_name(
        run.read(table).select("company_key", lit(1).alias(name))
        for name, table in count_sources.items()
    )
    counts = bullets.groupBy("company_key").agg(
        *(count(name).alias(name) for name in count_sources)
    )
    overview_columns = (
        *listings.IDENTITY_COLUMNS,
        "exchange_sector",
        "fics",
        "headline",
        "summary",
        *TOPICS.values(),
    )
    return (
        run.read(master.company_overview)
        .select(*overview_columns)
        .join(counts, "company_key", "left")
        .fillna(0)
    )


@tidy
def figure_changes(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge statement, ratio, investment and highlight pages, and report the figures changed since the last report.

    The report covers figures `added`, `restated` or `removed` by any job; `page_id` identifies the source page.
    The first report uses the stored and landed cells as its baseline. If nothing is new, the last report is returned.
    """
    run = start_run_with_listing(spark, landing, warehouse)
    histories = FIGURE_HISTORIES.values()
    cells, *_ = run.together(
        lambda: staged(
            deliveries.fact_cells(run.read(raw.LANDED_PAGES), *FIGURE_HISTORIES), "feed"
        ),
        *(partial(run.take_in, history) for history in histories),
    )
    reporter = ChangeReporter(run.warehouse, "figure_changes", FIGURE_HISTORIES)
    reporter.begin()
    run.together(
        *(partial(run.merge, history, history.delivery(cells)) for history in histories)
    )
    carry_through(run)
    return reporter.report(changed_figures)


@tidy
def statements_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
) -> DataFrame:
    """Merge statement pages into the statement history; `origin` indicates which figures came from a page."""
    run = start_run_with_listing(spark, landing, warehouse)
    run.take_in(statements.statement_history)
    figures = _merge_pages(
        run,
        _make_cell_parser("statement"),
        statements.statement_history,
        new_codes_only=new_codes_only,
    )
    return figures.withColumn(
        "origin", when(col("page_id").isNull(), "stored").otherwise("page")
    ).drop(*POSITION_COLUMNS)


@tidy
def earnings_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
) -> DataFrame:
    """Merge quote pages into the earnings history, republish the earnings tables, and return the series."""
    run = start_run_with_listing(spark, landing, warehouse)
    run.take_in(earnings.earnings_history)
    _merge_pages(
        run,
        _make_cell_parser("earnings"),
        earnings.earnings_history,
        new_codes_only=new_codes_only,
    )
    carry_through(run, *_EARNINGS_TABLES)
    return run.read(earnings.earnings_series)


@tidy
def ratios_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
) -> DataFrame:
    """Merge ratio pages into the ratio history, republish the series and latest ratios, and return the series."""
    run = start_run_with_listing(spark, landing, warehouse)
    run.together(
        partial(
            _merge_landed_and_pages,
            run,
            _make_cell_parser("ratio"),
            ratios.ratio_history,
            new_codes_only=new_codes_only,
        ),
        partial(run.take_in, earnings.earnings_history, earnings.main_statement),
    )
    carry_through(run, *_RATIO_TABLES)
    return run.read(ratios.ratio_series)


@tidy
def invest_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
) -> DataFrame:
    """Merge investment pages into their history and republish the series."""
    run = start_run_with_listing(spark, landing, warehouse)
    history = ratios.invest_history
    run.together(
        partial(
            _merge_landed_and_pages,
            run,
            _make_cell_parser("invest"),
            history,
            new_codes_only=new_codes_only,
        ),
        partial(run.take_in, earnings.earnings_history, earnings.main_statement),
        partial(run.take_in, listings.filing_companies),
    )
    carry_through(run, ratios.invest_series)
    return run.read(ratios.invest_series)


@tidy
def indicators_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
) -> DataFrame:
    """Merge indicator pages into history and snapshots, republish derived tables, and return the long-term table."""
    run = start_run_with_listing(spark, landing, warehouse)
    histories = (indicators.indicator_snapshots, indicators.indicator_history)
    _merge_landed_and_pages(
        run, _make_cell_parser("indicator"), *histories, new_codes_only=new_codes_only
    )
    series = (indicators.indicator_tables, indicators.indicator_series)
    carry_through(
        run, *series, indicators.newest_snapshot_values, indicators.long_term_indicators
    )
    return run.read(indicators.long_term_indicators)


@tidy
def descriptions_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
) -> DataFrame:
    """Merge description pages and republish the bullet tables; `added` flags rows inserted from a page in this run."""
    run = start_run_with_listing(spark, landing, warehouse)
    history = texts.company_descriptions
    run.take_in(history)
    before = run.stored(history)
    after = _merge_pages(
        run,
        lambda pages: deliveries.company_texts(pages, "description"),
        history,
        new_codes_only=new_codes_only,
    )
    carry_through(run, *BULLET_TABLES)
    join_keys = ["code", "label", "fetched_at", "row_id"]
    existing = (after.limit(0) if before is None else before).select(
        *join_keys, lit(False).alias("added")
    )
    return (
        after.join(existing, join_keys, "left")
        .fillna({"added": True})
        .select(*after.drop(*POSITION_COLUMNS).columns, "added")
    )


@tidy
def new_codes_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Load description pages only for the tracked companies that have no description yet."""
    return descriptions_refresh(spark, landing, warehouse, new_codes_only=True)


@tidy
def explanations_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    *,
    new_codes_only: bool = False,
) -> DataFrame:
    """Merge the explanations from quote pages into the company explanations table."""
    run = start_run_with_listing(spark, landing, warehouse)
    _merge_landed_and_pages(
        run,
        deliveries.explanations,
        texts.company_explanations,
        new_codes_only=new_codes_only,
    )
    carry_through(run)
    return run.read(texts.company_explanations).drop("code", *POSITION_COLUMNS)


@tidy
def industry_per_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the industry ratios from quote pages and republish each industry's price-earnings ratio."""
    run = start_run_with_listing(spark, landing, warehouse)
    run.together(
        partial(
            _merge_landed_and_pages,
            run,
            deliveries.industry_ratios,
            groups.industry_ratio_readings,
        ),
        partial(run.take_in, groups.industry_members),
    )
    carry_through(run, groups.industry_per)
    return run.read(groups.industry_per)


@tidy
def group_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Replace theme and industry membership with a crawl of list and member pages; return the distinct members."""
    run = start_run_with_listing(spark, landing, warehouse)
    run.substitute(
        raw.GROUP_MEMBERS, staged(deliveries.group_members(run.read(raw.LANDED_PAGES)))
    )
    themes, industries = run.publish_together(
        groups.theme_members, groups.industry_members
    )
    carry_through(run, groups.themes_per_company)
    memberships = (
        df.select(
            lit(kind).alias("group_kind"),
            col(name_column).alias("group_name"),
            *listings.IDENTITY_COLUMNS,
        )
        for df, kind, name_column in (
            (themes, "theme", "theme"),
            (industries, "industry", "portal_industry"),
        )
    )
    return union_by_name(memberships).distinct()


def _read_pages(run: Run, history: History, new_codes_only: bool) -> DataFrame:
    """Read the landed pages, optionally filtered to tracked companies missing from the stored history."""
    pages = run.read(raw.LANDED_PAGES)
    if not new_codes_only:
        return pages
    new_codes = run.read(listings.tracked_companies).select("code")
    if (existing := run.stored(history)) is not None:
        new_codes = new_codes.join(
            existing.select("code").distinct(), "code", "left_anti"
        )
    # Staging gives Spark size statistics, so a small code list can be broadcast to avoid shuffling the pages.
    return pages.join(staged(new_codes), "code", "left_semi")


def _make_cell_parser(feed: str) -> Parse:
    return lambda pages: deliveries.fact_cells(pages, feed)


def _merge_pages(
    run: Run, parse: Parse, *histories: History, new_codes_only: bool
) -> DataFrame:
    """Parse pages once, merge them into each history table in order, and return the last table.

    The last table determines which codes are new, so a code stays new until its pages are merged into all of them.
    """
    parsed = staged(parse(_read_pages(run, histories[-1], new_codes_only)))
    for history in histories:
        run.merge(history, history.delivery(parsed))
    return run.read(histories[-1])


def _merge_landed_and_pages(
    run: Run, parse: Parse, *histories: History, new_codes_only: bool = False
) -> None:
    """Merge landed rows and parsed pages in one step, unless the rows must be stored first to identify new codes."""
    if new_codes_only:
        run.together(*(partial(run.take_in, history) for history in histories))
        _merge_pages(run, parse, *histories, new_codes_only=True)
    else:
        _add_to_landed(
            run, histories[0].source, staged(parse(run.read(raw.LANDED_PAGES)))
        )
        run.publish_together(*histories)


def _add_to_landed(run: Run, source: raw.Landed, parsed: DataFrame) -> None:
    """Include the parsed rows in all later reads of a raw table during this run."""
    run.substitute(
        source,
        (
            union_by_name([run.read(source), parsed])
            if run.landing.has(source)
            else parsed
        ),
    )


def _count_rows_and_companies(run: Run, tables: Mapping[str, Table]) -> DataFrame:
    """Count the rows and distinct companies in each stored table."""

    def select_company_keys(name: str, df: DataFrame) -> DataFrame:
        key = "company_key" if "company_key" in df.columns else "code"
        return df.select(lit(name).alias("table_name"), col(key).alias("company"))

    # Add a placeholder row with a null company per table, so that empty tables are reported too.
    placeholders = run.spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    keys = union_by_name(
        [
            placeholders,
            *(
                select_company_keys(name, run.stored(table))
                for name, table in tables.items()
            ),
        ]
    )
    return keys.groupBy("table_name").agg(
        count("company").alias("row_count"),
        count_distinct("company").alias("companies"),
    )
