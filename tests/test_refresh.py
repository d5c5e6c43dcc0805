"""Test that refresh jobs match the output of the regular jobs with the parsed pages landed as raw rows."""

from collections import Counter

import pytest

from issuerbook.jobs import refresh
from issuerbook.jobs.companies import master_refresh
from issuerbook.sources.warehouse import Warehouse
from tests import slow_pages
from tests.helpers import (
    assert_same_rows,
    write_landing,
    read_landing,
    collect_rows,
    run_spec_query,
    fail_on_write,
    values,
)

# Maps each refresh job to its result table, followed by the feeds whose pages it merges.
FEED_REFRESHES = {
    "statements_refresh": ("statements_update", "statement"),
    "earnings_refresh": ("earnings_series", "earnings"),
    "ratios_refresh": ("ratio_series", "ratio"),
    "invest_refresh": ("invest_series", "invest"),
    "indicators_refresh": ("long_term_indicators", "indicator", "five_year"),
    "industry_per_refresh": ("industry_per", "industry_per"),
    "descriptions_refresh": ("company_descriptions", "description"),
    "explanations_refresh": ("company_explanations", "explanation"),
}


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def page_rows(sample) -> dict[str, list[dict]]:
    """Parse the sample pages with the reference parser and group the rows by target raw table."""
    pages = sorted(
        read_landing(sample)["landed_pages"], key=lambda page: page["page_id"]
    )
    quotes = list(slow_pages.page_quote_texts(pages))
    fact_cells = [
        {"feed": feed, "item_order": 0, **cell}
        for feed in (
            "statement",
            "ratio",
            "invest",
            "highlight",
            "cost",
            "earnings",
            "indicator",
        )
        for cell in getattr(slow_pages, f"page_{feed}_cells")(pages)
    ]
    ratios = [
        {**row, "feed": "industry_per", "item_order": 0}
        for row in slow_pages.extract_raw_industry_ratios(pages)
    ]
    exports = [
        {**cell, "feed": "export"} for cell in slow_pages.page_export_cells(pages)
    ]
    return {
        "fact_cells": fact_cells + ratios,
        "product_cells": [*slow_pages.page_product_cells(pages), *exports],
        "company_texts": [
            *({**row, "feed": "profile"} for row in slow_pages.page_profiles(pages)),
            *(
                {**row, "feed": "description"}
                for row in slow_pages.page_descriptions(pages)
            ),
            *(
                {**row, "feed": "explanation", "content": row["explanation"]}
                for row in quotes
                if row["explanation"]
            ),
        ],
    }


@pytest.fixture(scope="module")
def with_pages_of(sample, page_rows, tmp_path_factory):
    """Return a factory that writes a copy of the sample with the given feeds' parsed page rows appended."""

    def build_landing(*feeds: str) -> str:
        tables = read_landing(sample)
        for name, rows in page_rows.items():
            numbered_rows = enumerate(
                rows, max(row["row_id"] for row in tables[name]) + 1
            )
            tables[name] += [
                {**row, "row_id": row_id}
                for row_id, row in numbered_rows
                if row["feed"] in feeds
            ]
        return write_landing(tmp_path_factory.mktemp(feeds[0]) / "landing", **tables)

    return build_landing


def assert_published(
    spark, warehouse, counts_df, landing_dir, stored_names: dict[str, str]
) -> None:
    """Assert that each table in `counts_df` matches its SQL spec in stored rows, row count and company count."""
    for name, row_count, company_count in counts_df.collect():
        expected = run_spec_query(name, landing_dir)
        stored_df = Warehouse(spark, warehouse).read(stored_names.get(name, name))
        assert_same_rows(stored_df.select(*expected[0]), expected)
        assert row_count == len(expected)
        assert company_count == len(
            {row.get("company_key") or row["code"] for row in expected}
        )


def test_full_refresh_resumes_after_interruption(
    spark, sample, with_pages_of, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_write(patch, "ratio_series")
        refresh.full_refresh(spark, sample, warehouse)
    assert Warehouse(spark, warehouse).version("combined_numbers") is None

    counts_df = refresh.full_refresh(spark, sample, warehouse)
    stored_names = {
        "statements_update": "statement_history",
        "ratios_update": "ratio_history",
        "indicator_tables_update": "indicator_tables",
    }
    reference_dir = with_pages_of(
        "statement", "ratio", "invest", "earnings", "indicator", "five_year", "summary"
    )
    assert counts_df.count() == 12
    assert_published(spark, warehouse, counts_df, reference_dir, stored_names)
    store = Warehouse(spark, warehouse)
    assert {store.version(name).number for name in store.tables()} == {1}

    assert_published(
        spark,
        warehouse,
        refresh.full_refresh(spark, sample, warehouse),
        reference_dir,
        stored_names,
    )
    assert {
        Warehouse(spark, warehouse).version(name).number for name in store.tables()
    } == {1}


def test_company_page_refresh(spark, sample, with_pages_of, warehouse):
    reference_dir = with_pages_of(
        "profile", "highlight", "cost", "sales_mix", "market_share", "export"
    )
    for _ in range(2):
        counts_df = refresh.company_page_refresh(spark, sample, warehouse)
        assert counts_df.count() == 7
        assert_published(spark, warehouse, counts_df, reference_dir, {})


def test_figure_changes_reports_figures_added_or_restated_by_pages(
    spark, sample, with_pages_of
):
    before, after = (
        {
            tuple(row.values())[:-2]: tuple(row.values())[-2:]
            for row in run_spec_query("current_figures", landing_dir)
        }
        for landing_dir in (
            sample,
            with_pages_of("statement", "ratio", "invest", "highlight"),
        )
    )
    expected = Counter(
        (
            *key,
            "restated" if key in before else "added",
            *before.get(key, (None, None)),
            *state,
        )
        for key, state in after.items()
        if key not in before or before[key][0] != state[0]
    )
    changes = refresh.figure_changes(spark, sample).collect()
    assert Counter(row[:-1] for row in changes) == expected
    assert len({row.feed for row in changes}) == 4 and {
        row.change for row in changes
    } == {"added", "restated"}
    assert None not in {row.page_id for row in changes}


@pytest.mark.parametrize("name", FEED_REFRESHES)
def test_feed_refresh_matches_spec_and_is_idempotent(
    spark, sample, with_pages_of, side_by_side, name
):
    def check_refresh(job_name: str) -> None:
        result_table, *feeds = FEED_REFRESHES[job_name]
        expected = run_spec_query(result_table, with_pages_of(*feeds))
        warehouse = Warehouse(spark).root
        for _ in range(2):
            assert_same_rows(
                getattr(refresh, job_name)(spark, sample, warehouse).drop(
                    "origin", "added"
                ),
                expected,
            )

    side_by_side(check_refresh, name)


def test_screening_refresh_compares_tables_before_and_after_merging_pages(
    spark, sample, with_pages_of
):
    old, new = (
        {
            row["company_key"]: row
            for row in run_spec_query("combined_numbers", landing_dir)
        }
        for landing_dir in (sample, with_pages_of("earnings", "ratio"))
    )
    result_df = refresh.screening_refresh(spark, sample)

    def build_expected_row(key: str) -> dict:
        before = {f"{name}_before": value for name, value in old.get(key, {}).items()}
        status = "added" if key not in old else "dropped" if key not in new else "kept"
        row = new.get(key, {}) | before | {"company_key": key, "status": status}
        return {name: row.get(name) for name in result_df.columns}

    assert_same_rows(result_df, list(map(build_expected_row, old | new)))


def test_overview_refresh_includes_pages_in_bullet_counts(spark, sample, with_pages_of):
    reference_dir = with_pages_of("profile", "description")
    result_df = refresh.overview_refresh(spark, sample)
    counts = Counter(
        (
            row["company_key"],
            f"{'product' if row['label'] == '주요제품' else 'material'}_{unit}",
        )
        for table, unit in (
            ("description_pieces", "pieces"),
            ("description_details", "items"),
        )
        for row in run_spec_query(table, reference_dir)
    )
    overview = run_spec_query("company_overview", reference_dir)
    expected = [
        {
            name: row.get(name, counts[row["company_key"], name])
            for name in result_df.columns
        }
        for row in overview
    ]
    assert_same_rows(result_df, expected)


def test_origin_distinguishes_page_rows_from_landed_rows(spark, sample):
    landed_rows = {
        tuple(row.values()) for row in run_spec_query("statements_update", sample)
    }
    origins = {
        (row.origin, row[:-1] in landed_rows)
        for row in refresh.statements_refresh(spark, sample).collect()
    }
    assert origins == {("stored", True), ("page", False)}


def test_new_codes_are_added_once(spark, sample, with_pages_of, warehouse):
    existing_rows = run_spec_query("company_descriptions", sample)
    new_codes = {row["code"] for row in run_spec_query("tracked_companies", sample)} - {
        row["code"] for row in existing_rows
    }
    added_rows = [
        row
        for row in run_spec_query("company_descriptions", with_pages_of("description"))
        if row["code"] in new_codes
    ]
    assert added_rows
    for is_first_run in (True, False):
        expected = [
            {**row, "added": is_first_run and row in added_rows}
            for row in existing_rows + added_rows
        ]
        assert_same_rows(refresh.new_codes_refresh(spark, sample, warehouse), expected)


def test_new_codes_stay_new_until_all_their_sections_are_stored(
    spark, sample, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_write(patch, "market_share")
        refresh.company_page_refresh(spark, sample, warehouse, new_codes_only=True)
    resumed_df = refresh.company_page_refresh(
        spark, sample, warehouse, new_codes_only=True
    )
    assert_same_rows(
        resumed_df, refresh.company_page_refresh(spark, sample, new_codes_only=True)
    )
    assert Warehouse(spark, warehouse).read("market_share").count() > len(
        run_spec_query("market_share", sample)
    )


def test_refresh_requires_only_pages_and_company_lists(spark, sample, tmp_path):
    for name in ("landed_pages", "listing_sheets", "code_lists"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    assert set(
        values(
            refresh.statements_refresh(spark, str(tmp_path), new_codes_only=True),
            "origin",
        )
    ) == {("page",)}
    assert set(values(refresh.new_codes_refresh(spark, str(tmp_path)), "added")) == {
        (True,)
    }


def test_group_refresh_replaces_memberships(spark, sample, tmp_path, warehouse):
    tables = read_landing(sample)
    members = slow_pages.page_group_members(tables["landed_pages"])
    tables["group_members"] = [
        {**row, "kind": row["group_kind"]}
        for row in members
        if row["group_name"] is not None
    ]
    reference_dir = write_landing(tmp_path / "crawl", **tables)
    expected = {
        (kind, row[column], row["company_key"], row["code"], row["name"])
        for kind, column in (("theme", "theme"), ("industry", "portal_industry"))
        for row in run_spec_query(f"{kind}_members", reference_dir)
    }
    assert sorted(
        map(tuple, refresh.group_refresh(spark, sample, warehouse).collect())
    ) == sorted(expected)
    stored_rows = collect_rows(Warehouse(spark, warehouse).read("theme_members"))
    assert values(stored_rows, "code", "theme", "note") == values(
        run_spec_query("theme_members", reference_dir), "code", "theme", "note"
    )


def test_master_refresh_requires_only_changed_inputs(
    spark, sample, tmp_path, warehouse
):
    overview = run_spec_query("company_overview", sample)
    assert_same_rows(master_refresh(spark, sample, warehouse), overview)
    (tmp_path / "industry_classes.parquet").symlink_to(
        f"{sample}/industry_classes.parquet"
    )
    (tmp_path / "code_lists.csv").write_text(
        f"row_id,list_name,code\n1,exclude,{overview[0]['code']}\n"
    )
    codes = {
        code
        for (code,) in values(master_refresh(spark, str(tmp_path), warehouse), "code")
    }
    assert {row["code"] for row in overview} - codes == {overview[0]["code"]}
