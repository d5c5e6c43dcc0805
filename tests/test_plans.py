"""Test the physical plan properties that the jobs need in order to scale."""

import importlib
import pkgutil
import re
from datetime import timedelta

import pytest

import issuerbook.plans
from issuerbook.cli import all_jobs
from issuerbook.jobs.run import Run
from issuerbook.plans.companies import groups, listings
from issuerbook.plans.financials import earnings, products, statements
from issuerbook.plans.market import prices
from issuerbook.plans.research import fundamentals
from issuerbook.plans.table import Table
from issuerbook.streaming import tables as streaming_tables
from tests.helpers import RAW_TABLES, at, cell, companies, write_landing, executed_plan

MODULES = [
    streaming_tables,
    *(
        importlib.import_module(m.name)
        for m in pkgutil.walk_packages(issuerbook.plans.__path__, "issuerbook.plans.")
    ),
]
TABLES = {
    table
    for module in MODULES
    for table in vars(module).values()
    if isinstance(table, Table)
}


@pytest.fixture(scope="module")
def run(spark, samples):
    """Return a run with automatic broadcast joins disabled to mimic planning at full scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Run(session, str(samples / "sf0.001"))


def test_table_names_are_unique():
    assert len({table.name for table in TABLES}) == len(TABLES)


def test_feed_filter_is_pushed_down_and_cells_are_parsed_once(run):
    plan = executed_plan(run.read(statements.statement_cells))
    assert "EqualTo(feed,statement)" in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "table",
    [statements.statement_history, earnings.main_statement, earnings.earnings_series],
)
def test_cells_are_partially_aggregated_before_first_shuffle(run, table):
    first_stage = (
        executed_plan(run.read(table)).split("fact_cells")[0].split("Exchange")[-1]
    )
    assert "partial_" in first_stage


@pytest.mark.parametrize(
    ("job", "raw_table"),
    [
        ("full_refresh", "landed_pages"),
        ("company_page_refresh", "landed_pages"),
        ("page_indicator_cells", "landed_pages"),
        ("export_domestic_mix", "product_cells"),
        ("value_cleaning_audit", "fact_cells"),
    ],
)
def test_job_scans_large_raw_table_once(run, writes, job, raw_table):
    result_df = all_jobs()[job](run.spark, run.landing.folder.root)
    plans = [executed_plan(result_df), *(plan for _, plan in writes)]
    assert sum(plan.count(f"/{raw_table}.parquet") for plan in plans) == 1


@pytest.fixture(scope="module")
def skewed_run(spark, tmp_path_factory):
    """Return a run over thousands of rows for one company, with the AQE skew thresholds scaled down to match."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    row_indices = range(2000)
    company_tables = companies("A")
    earnings_cells = [
        cell("earnings", "A", 1, "매출액", "1", "2024.12(E)"),
        cell("earnings", "A", 2, "매출액", "2", "2024.12"),
    ]
    sales_mix_cell = {
        "feed": "sales_mix",
        "code": "A",
        "fetched_at": at(1),
        "product": "x",
        "date_text": "d",
        "value_text": "1",
    }
    tables = {
        "listing_sheets": company_tables["listing_sheets"]
        + [{"sheet": "sector", "code": "A", "fiscal_month": "12월"}] * 2000,
        "filings": [
            {"corp_code": str(i), "stock_code": "A", "status": "000"}
            for i in row_indices
        ],
        "group_members": [{"kind": "theme", "code": "A"}] * 2000,
        "price_runs": [
            {"code": "A", "run_name": "r", "fetched_at": at(1) + timedelta(i)}
            for i in row_indices
        ],
        "fact_cells": earnings_cells * 2000,
        "product_cells": [sales_mix_cell] * 2000,
    }
    run = Run(
        session,
        write_landing(
            tmp_path_factory.mktemp("skewed") / "landing", **company_tables | tables
        ),
    )
    for name in tables:
        run.substitute(RAW_TABLES[name], run.read(RAW_TABLES[name]).repartition(8))
    return run


@pytest.mark.parametrize(
    "table",
    [
        listings.sector_listing,
        listings.filing_companies,
        groups.theme_members,
        prices.tracked_snapshots,
        earnings.earnings_history,
        products.delivered_sales_shares,
        fundamentals.earnings_surprise,
    ],
    ids=lambda table: table.name,
)
def test_joins_on_unmerged_rows_split_skewed_partitions(skewed_run, table):
    result_df = skewed_run.derive(table)
    assert result_df.collect()
    assert "skew=true" in executed_plan(result_df)
