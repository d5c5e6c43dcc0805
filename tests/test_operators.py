"""Test operators against brute-force implementations on small datasets with nulls, ties and hot keys."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from issuerbook.operators import overlap, reshape
from issuerbook.operators.asof import asof_join
from issuerbook.operators.components import find_connected_components
from issuerbook.operators.concat import concat_in_order
from issuerbook.operators.kmeans import with_cluster
from issuerbook.operators.newest import get_latest_records, get_latest_fetch
from issuerbook.operators.overlap import spanning_links
from issuerbook.operators.ranking import with_smaller_count
from tests.helpers import at, make_df, values

FETCHED_SCHEMA = (
    "key string, value int, fetched_at timestamp_ntz, page_id bigint, row_id bigint"
)


@pytest.mark.parametrize("partitions", [1, 7])
def test_get_latest_records_orders_by_fetch_time_then_landing_order(spark, partitions):
    rows = [
        ("late", 1, at(2), None, 0),
        ("late", 2, at(1), None, 9),
        ("twice", 1, at(1), None, -(2**63)),
        ("twice", 2, at(1), None, 3),
        ("page", 1, at(1), None, 50),
        ("page", 2, at(1), 0, 0),
        ("pages", 1, at(1), 4, 7),
        ("pages", 2, at(1), 5, 0),
        (None, None, at(2), None, 60),
        (None, 2, at(1), None, 61),
    ]
    latest_df = get_latest_records(
        make_df(spark, FETCHED_SCHEMA, rows * 2).repartition(partitions), ["key"]
    )
    assert values(latest_df, "key", "value") == [
        (None, None),
        ("late", 1),
        ("page", 1),
        ("pages", 1),
        ("twice", 1),
    ]


def test_get_latest_fetch_keeps_all_rows_of_the_fetch(spark):
    rows = [
        ("a", 1, at(1), None, 0),
        ("a", 2, at(2), None, 1),
        ("a", 3, at(2), None, 2),
        ("b", 4, at(1), None, 3),
    ]
    assert values(
        get_latest_fetch(make_df(spark, FETCHED_SCHEMA, rows), ["key"]), "value"
    ) == [(2,), (3,), (4,)]


def test_spread_averages_duplicates_and_round_trips_with_melt(spark):
    facts = [
        ("k", "x", 1),
        ("k", "x", 3),
        ("k", "it's", 5),
        ("m", "x", 7),
        ("other", "z", 9),
        ("k", None, 9),
    ]
    long_df = make_df(spark, "key string, item string, value double", facts)
    wide_df = reshape.spread(long_df, ["key"], {"x": "x", "it's": "y"})
    assert values(wide_df, "key", "x", "y") == [("k", 2, 5), ("m", 7, None)]
    round_trip_df = reshape.spread(
        reshape.melt(wide_df, ["key"], ["x", "y"]),
        ["key"],
        {"x": "x", "y": "y"},
        label="measure",
    )
    assert values(round_trip_df, "key", "x", "y") == values(wide_df, "key", "x", "y")


def test_drop_null_columns_drops_only_all_null_columns(spark):
    rows = [(None, 0, None, None), (None, 0, 1, None)]
    wide_df = make_df(spark, "key string, zero double, some double, none double", rows)
    assert reshape.drop_null_columns(wide_df, ["zero", "some", "none"]).columns == [
        "key",
        "zero",
        "some",
    ]


def test_concat_in_order_preserves_order_across_blocks(spark):
    rng = random.Random(3)
    positions = rng.sample(range(-300_000, 300_000), 500)
    rows = [
        ("hot", rng.choice([None, "", "a", "b, c", "가"]), position)
        for position in positions
    ]
    expected = ", ".join(
        text for _, text, _ in sorted(rows, key=lambda row: row[2]) if text is not None
    )
    texts_df = make_df(
        spark, "key string, text string, at bigint", [*rows, ("none", None, 1)]
    )
    result_df = concat_in_order(texts_df, ["key"], "text", "at")
    assert values(result_df, "key", "joined", "row_count") == [
        ("hot", expected, 500),
        ("none", None, 1),
    ]


def test_with_smaller_count_matches_brute_force(spark):
    rng = random.Random(4)
    skewed_values = [7.0] * 100 + [7 + rng.random() / 500 for _ in range(100)]
    edge_cases = [0.0, -0.0, 5e-324, -5e-324, 1e308, -1e308, *skewed_values]
    rows = [
        (rng.choice("aab"), value)
        for value in edge_cases + [rng.gauss(0, 3) for _ in range(100)]
    ]
    ranked_df = with_smaller_count(
        make_df(spark, "key string, value double", [*rows, ("a", None)]),
        ["key"],
        "value",
    )
    expected = [
        (
            key,
            value,
            sum(k == key and v < value for k, v in rows),
            sum(k == key for k, _ in rows),
        )
        for key, value in rows
    ]
    assert sorted(map(tuple, ranked_df.collect())) == sorted(expected)


def test_asof_join_ignores_future_records(spark):
    days_df = make_df(
        spark,
        "key string, day date",
        [(key, date(2025, 1, day)) for key in "ab" for day in (1, 2, 3, 9)],
    )
    facts = [
        ("a", date(2025, 1, day), rank)
        for day, rank in ((2, 5), (2, 4), (3, 1), (7, 8), (10, 99))
    ]
    joined_df = asof_join(
        days_df,
        make_df(spark, "key string, since date, rank int", facts),
        ["key"],
        "day",
        col("since"),
        col("rank"),
    )
    assert [row[2] for row in values(joined_df, "key", "day", "known")] == [
        None,
        5,
        5,
        8,
        None,
        None,
        None,
        None,
    ]


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its component, omitting nodes that would map to themselves."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        (5000, 5000),
        (0, 1),
    ]
    assert dict(
        find_connected_components(
            make_df(spark, "left int, right int", edges)
        ).collect()
    ) == reference_connected_components(edges)


def create_memberships_df(spark, groups: dict):
    return make_df(
        spark,
        "group int, member int",
        [(group, member) for group in groups for member in groups[group]],
    )


@pytest.mark.parametrize("hub_degree", [1, 3, 12, 1000])
def test_spanning_links_yield_same_components_as_all_pairs(spark, hub_degree):
    rng = random.Random(hub_degree)
    groups = {
        group: {hub for hub in range(6) if rng.random() < 0.5 / (hub + 1)}
        | set(rng.sample(range(10, 700), rng.randint(3, 9)))
        for group in range(150)
    }
    pairs = combinations(groups.items(), 2)
    all_edges = {
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= len(left | right)
    }
    spanning_edges = {
        tuple(sorted(edge))
        for edge in spanning_links(
            create_memberships_df(spark, groups), 5, hub_degree
        ).collect()
    }
    assert spanning_edges <= all_edges
    assert reference_connected_components(
        spanning_edges
    ) == reference_connected_components(all_edges)
    assert 10 < len(reference_connected_components(all_edges)) < 140


def test_member_shared_by_all_groups_does_not_produce_all_pairs(spark):
    groups = {group: {-1, -2, group} for group in range(2000)}
    edges = spanning_links(create_memberships_df(spark, groups), 5).collect()
    assert len(edges) == 1999
    assert {min(edge) for edge in edges} == {0}


def test_dense_component_with_many_hubs_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    original_shared_hubs = overlap._shared_hubs

    def shared_hubs_spy(pairs, hubs):
        pair_counts.append(pairs.count())
        return original_shared_hubs(pairs, hubs)

    monkeypatch.setattr(overlap, "_shared_hubs", shared_hubs_spy)
    groups = {group: set(rng.sample(range(40), 10)) for group in range(600)}
    # Add larger groups, most with one edge or none. Probing is almost certain to miss these edges.
    groups |= {
        1000 + n: groups[n] | set(range(100 * n, 100 * n + 36 + n)) for n in range(1, 9)
    }
    pairs = combinations(groups.items(), 2)
    all_edges = {
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= len(left | right)
    }
    spanning_edges = {
        tuple(sorted(edge))
        for edge in spanning_links(create_memberships_df(spark, groups), 5).collect()
    }
    components = reference_connected_components(spanning_edges)
    assert spanning_edges <= all_edges and components == reference_connected_components(
        all_edges
    )
    assert [group for group in groups if group not in components] == [
        0,
        1005,
        1006,
        1007,
        1008,
    ]
    assert sum(pair_counts) < 50 * len(groups)


def test_kmeans_recovers_separated_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(6)
    centers = np.array([(x, y) for x in (100, 500, 900) for y in (100, 900)])
    blobs = [0] * 200 + [*range(6)] * 30
    points = [
        (blob, *(centers[blob] + rng.integers(-60, 60, 2)).tolist(), 1000)
        for blob in blobs
    ]
    points_df = make_df(spark, "blob int, x bigint, y bigint, extent bigint", points)
    first, second = (
        values(
            with_cluster(points_df.repartition(partitions), ["x", "y"], "extent", 6),
            "blob",
            "cluster",
        )
        for partitions in (1, 5)
    )
    assert first == second
    assert len(set(first)) == len({cluster for _, cluster in first}) == 6


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    points_df = make_df(spark, "x bigint, extent bigint", [(0, 3), (0, 3), (2, 3)])
    assert len(set(values(with_cluster(points_df, ["x"], "extent", 8), "cluster"))) == 2
