"""Test lookups and temporal, distance and fuzzy joins against brute-force pairwise comparison."""

import math
from datetime import date
from functools import cache
from itertools import product
from random import Random

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.fuzzy import fuzzy_join
from tallyhouse.operators.joins import compare_key_counts, lookup, tiled_join
from tallyhouse.operators.proximity import join_within_distance
from tests.support import assert_rows, column, rows, table


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def great_circle_distance_km(
    one: tuple[float, float], other: tuple[float, float]
) -> float:
    def to_unit_vector(position: tuple[float, float]) -> tuple[float, float, float]:
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(one), to_unit_vector(other))
    return 2 * math.asin(min(chord / 2, 1)) * 3961 * 1.60934


def test_lookup_matches_null_keys_only_when_enabled():
    facts = column("key string", "a", "a", "b", None)
    lookup_df = table("key string, label int", ("a", 1), (None, 2))
    assert rows(lookup(facts, lookup_df, ["key"])) == [
        ("a", 1),
        ("a", 1),
        ("b", None),
        (None, None),
    ]
    assert rows(lookup(facts, lookup_df, ["key"], "left_anti")) == [("b",), (None,)]
    assert rows(lookup(facts, lookup_df, ["key"], "left_anti", nulls_match=True)) == [
        ("b",)
    ]


def test_lookup_matches_keys_of_different_types_by_value():
    lookup_df = table("key bigint, label string", (1, "one"))
    assert rows(lookup(column("key int", 1), lookup_df, ["key"])) == [(1, "one")]


def test_compare_key_counts_includes_unmatched_and_null_keys():
    left = column("key int", 1, 1, None)
    right = column("key int", 2, None)
    counts = compare_key_counts(left, right, ["key"], ("a", "b"))
    assert rows(counts) == [(1, 2, 0), (2, 0, 1), (None, 1, 1)]


def test_tiled_join_does_not_drop_or_duplicate_pairs():
    rng, keys = Random(3), [0] * 6 + [1, 2, 3, None]
    left, right = ([(rng.choice(keys), n % 40) for n in range(60)] for _ in range(2))
    joined = tiled_join(
        table("k int, a int", *left), table("k int, b int", *right), ["k"], 7
    )
    pairs = product(left, right)
    assert_rows(
        joined,
        [(k, a, b) for (k, a), (right_k, b) in pairs if k == right_k and k is not None],
    )


@pytest.mark.parametrize("radius", [0, 1, 30_000])
def test_distance_join_finds_all_pairs_near_pole_and_antimeridian(radius):
    rng = Random(6)

    def sample_point_near(
        lat: float, lon: float, lon_spread: float
    ) -> tuple[float, float]:
        lon = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
        return lat + rng.uniform(-0.01, 0.01), lon

    clusters = [(0.0, 0.0, 0.01), (-17.0, 180.0, 0.01), (89.99, 0.0, 180.0)]
    coords = dict(enumerate(sample_point_near(*cluster) for cluster in clusters * 20))
    invalid_records = [
        (-1, None, 0.0),
        (-2, 91.0, 0.0),
        (-3, math.nan, 0.0),
        (-4, 0.0, 360.0),
    ]
    records = [(n, *coord) for n, coord in coords.items()] + invalid_records
    centres = table("a int, a_lat double, a_lon double", *records)
    points = table("b int, b_lat double, b_lon double", *records)

    joined = join_within_distance(
        centres, ("a_lat", "a_lon"), points, ("b_lat", "b_lon"), radius
    )
    pairs = [
        (a, b, great_circle_distance_km(coords[a], coords[b]))
        for a, b in product(coords, coords)
    ]
    assert_rows(
        joined.select("a", "b", "distance"),
        [pair for pair in pairs if pair[2] <= radius],
    )


@pytest.mark.parametrize(
    ("max_edits", "crowded_above"), [(0, 48), (1, 2), (2, 48), (2, 3)]
)
def test_fuzzy_join_matches_brute_force_regardless_of_block_splits(
    max_edits, crowded_above
):
    rng = Random(7)

    def generate_name() -> str:
        return rng.choice(["", "brand"]) + "".join(
            rng.choices("abé", k=rng.randrange(8))
        )

    left, right = ([generate_name() for _ in range(90)] for _ in range(2))
    input_dfs = (column("name string", *names, None) for names in (left, right))
    pairs = {(a, b, edit_distance(a, b)) for a, b in product(left, right)}
    joined = fuzzy_join(*input_dfs, max_edits, crowded_above)
    assert_rows(joined, [pair for pair in pairs if pair[2] <= max_edits])


def test_connected_components_handles_long_chain_star_and_self_loop():
    chain = [(n, n + 1) for n in range(300)]
    star = [(1_000, n) for n in range(1_001, 1_200)]
    edges = table("a int, b int", *chain, *star, *star, (2_000, 2_000), (3_000, None))
    nodes_by_component: dict[int, list[int]] = {}
    for node, component in rows(connected_components(edges), "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1_000, 1_200)),
        [2_000],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
