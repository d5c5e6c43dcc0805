"""Tests that Spark uses stored table layouts for partition pruning and shuffle-free bucketed joins."""

import re
from datetime import date

import pytest

from issuerbook.jobs import companies as company_jobs
from issuerbook.jobs import financials
from issuerbook.plans.companies.listings import join_company_key
from issuerbook.sources.layout import BY_COMPANY_AND_YEAR
from issuerbook.sources.warehouse import Warehouse
from tests.helpers import (
    at,
    cell,
    companies,
    make_df,
    write_landing,
    executed_plan,
    values,
)

CODES = "ABCDEFGHIJKL"


def delivery(*run_numbers: int) -> dict[str, list[dict]]:
    bars = [
        {
            "code": "A",
            "run_name": f"run {n}",
            "fetched_at": at(n),
            "trade_date": date(2024, n, 1),
        }
        for n in run_numbers
    ]
    cells = [
        cell(feed, "A", n, "PER", "1", f"{2000 + n}/12")
        for n in run_numbers
        for feed in ("summary", "ratio")
    ]
    return {"price_runs": bars, "fact_cells": cells, **companies("A")}


def test_stored_history_joins_listing_without_shuffle(spark, tmp_path, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for day, codes in enumerate([CODES, "AB"], start=1):
        cells = [
            cell("ratio", code, day, "ROE", str(day), f"{year}/12")
            for code in codes
            for year in (2023, 2024)
        ]
        landing_dir = write_landing(
            tmp_path / str(day), fact_cells=cells, **companies(*CODES)
        )
        company_jobs.listing_master(session, landing_dir, warehouse)
        financials.ratios_update(session, landing_dir, warehouse)

    store = Warehouse(session, warehouse)
    joined_df = join_company_key(
        store.read("ratio_history"), store.read("listing_master")
    )
    assert values(joined_df, "company_key", "value") == sorted(
        [(f"KOSPI{code}", 1 + (code in "AB")) for code in CODES] * 2
    )
    assert "SortMergeJoin" in executed_plan(
        joined_df
    ) and "Exchange" not in executed_plan(joined_df)
    filtered_df = store.read("ratio_history").where("code = 'C'")
    assert values(filtered_df, "value") == [(1,), (1,)]
    assert session.catalog.listTables() == []


def test_bucketing_uses_first_batch_size_and_handles_special_characters_in_path(
    spark, tmp_path
):
    root = tmp_path / "it's 50% 창고"
    cells_df = make_df(
        spark,
        "code string, date_text string",
        [("A", "24년06월"), (None, None), ("B", "soon")],
    )
    Warehouse(spark, root, landed_bytes=lambda: 11 * 2**30).replace(
        "cells", cells_df, BY_COMPANY_AND_YEAR
    )
    store = Warehouse(spark, root)
    assert store.n_buckets == 11 and store.has_layout("cells", BY_COMPANY_AND_YEAR)
    assert values(store.scan("cells"), "code", "year") == [
        (None, 0),
        ("A", 2024),
        ("B", 0),
    ]


def test_bucket_count_is_capped_at_spark_limit(spark, warehouse):
    assert (
        Warehouse(spark, warehouse, landed_bytes=lambda: 200 * 2**40).n_buckets
        == 100_000
    )
