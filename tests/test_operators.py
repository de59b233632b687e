"""Test generic operators against brute-force results, with thresholds lowered to exercise hot-key code paths."""

import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.sets import arrays_to_sets
from starloom.operators import overlaps, ranking
from starloom.operators.equations import solve_linear_system
from starloom.operators.graphs import (
    connected_components,
    with_group_id_and_size,
    find_nearest_origins,
)
from starloom.operators.keys import get_latest_by_key
from starloom.operators.network import ShardedGraph, to_bidirectional_edges
from starloom.operators.overlaps import find_similar_pairs, find_top_overlaps
from starloom.operators.sequences import (
    with_window_columns,
    lead_struct,
    previous,
    running_count,
)
from starloom.operators.spatial import cluster_by_distance, summarize_neighbourhoods
from starloom.scratch import materialize
from tests.brute_force import groups_of, shortest_paths
from tests.comparing import assert_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "A", "", None]), st.sampled_from([1, 2, None]))
    )
)
def test_get_latest_by_key_keeps_entire_latest_row_and_is_idempotent(spark, records):
    rows = [(line_no, *record) for line_no, record in enumerate(records)]
    latest_df = get_latest_by_key(
        spark.createDataFrame(rows[::-1], "line_no long, key string, value int"),
        ["key"],
    )
    assert_rows(
        get_latest_by_key(latest_df, ["key"]),
        {row[1]: row for row in rows if row[1] is not None}.values(),
    )


@few_examples
@given(st.lists(st.none() | st.lists(st.none() | st.text("aBé ", max_size=2))))
def test_arrays_to_sets_sorts_deduplicates_and_drops_nulls(spark, arrays):
    result_df = arrays_to_sets(
        spark.createDataFrame([(values,) for values in arrays], "`a.b` array<string>")
    )
    assert_rows(
        result_df, [(values and sorted(set(values) - {None}),) for values in arrays]
    )


def test_arrays_to_sets_recurses_into_nested_arrays(spark):
    nested_df = spark.createDataFrame(
        [([[2, 1], None, [1, 2, 2, None], []],)], "lists array<array<int>>"
    )
    assert_rows(arrays_to_sets(nested_df), [([[], [1, 2]],)])


def test_explode_positions_is_complete_across_blocks(spark):
    max_position = 2 * ranking.POSITIONS_PER_BLOCK + 1
    positions_df = ranking.explode_positions(
        spark.createDataFrame([("a", 1), ("b", max_position)], "id string, n long"), "n"
    )
    summary_df = positions_df.groupBy("id").agg(
        F.count("*"), F.count_distinct("place"), F.min("place"), F.max("place")
    )
    assert_rows(
        summary_df,
        [("a", 1, 1, 1, 1), ("b", max_position, max_position, 1, max_position)],
    )


def test_window_columns_are_correct_across_partitions_of_a_hot_key(spark, many_tasks):
    sizes = {"a": 1, "b": 3, "hot": 400, "y": 2, "z": 90}
    df = spark.createDataFrame(
        [(key, i) for key, size in sizes.items() for i in range(size)],
        "key string, at int",
    )
    window_columns = {
        "before": previous("at"),
        "after": lead_struct("at"),
        "thirds": running_count(F.col("at") % 3 == 0),
    }
    assert_rows(
        with_window_columns(df, ["key"], ["at"], **window_columns).select(
            "key", "at", "before.at", "after.at", "thirds"
        ),
        [
            (key, i, i - 1 if i else None, i + 1 if i + 1 < size else None, i // 3 + 1)
            for key, size in sizes.items()
            for i in range(size)
        ],
    )


def make_mixed_graph_edges() -> list[tuple[int, int]]:
    """Return edges for a long chain with shuffled node IDs, a star graph, and random small components."""
    rng = random.Random(3)
    chain = rng.sample(range(1500), 1500)
    random_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3400, 3800)) for _ in range(350)
    ]
    return [
        *itertools.pairwise(chain),
        *[(2000, leaf) for leaf in range(2001, 2900)],
        *set(random_edges),
    ]


def test_connected_components_handles_long_chains(spark, many_tasks):
    edges = make_mixed_graph_edges()
    components_df = connected_components(
        materialize(spark.createDataFrame(edges, "a long, b long").repartition(8))
    )
    expected = groups_of({node for edge in edges for node in edge}, edges)
    assert_rows(
        with_group_id_and_size(components_df, "node"),
        [(node, *group) for node, group in expected.items()],
    )


def test_nearest_origins_across_tasks(spark, many_tasks):
    rng = random.Random(5)
    edges = list({tuple(sorted(rng.sample(range(300), 2))) for _ in range(420)})
    origins = [*rng.sample(range(300), 12), 999]
    result_df = find_nearest_origins(
        materialize(spark.createDataFrame(edges, "a long, b long")),
        materialize(spark.createDataFrame([(node,) for node in origins], "node long")),
    )
    assert_rows(
        result_df,
        [(node, *path) for node, path in shortest_paths(edges, origins).items()],
    )


def test_solve_linear_system_with_sharded_hub(spark):
    edges = [(0, leaf, 2) for leaf in range(1, 40)] + [
        (node, node + 1, 1) for node in range(1, 39, 3)
    ]
    adjacency = np.zeros((40, 40))
    for a, b, weight in edges:
        adjacency[a, b] = adjacency[b, a] = weight
    expected = np.linalg.solve(
        adjacency + np.diag(adjacency.sum(axis=1) + 9), np.arange(40.0)
    )
    with ShardedGraph(
        to_bidirectional_edges(
            spark.createDataFrame(edges, "a long, b long, weight long")
        ),
        links_per_shard=5,
    ) as graph:
        assert graph.nodes.agg(F.max("shards")).first()[0] == 8
        system_df = graph.nodes.selectExpr(
            "*", "degree + 9 AS diagonal", "double(node) AS wanted"
        )
        actual = dict(
            solve_linear_system(
                graph, system_df, coupling=1.0, tolerance=1e-4
            ).collect()
        )
    assert [actual[node] for node in range(40)] == pytest.approx(expected, abs=1e-4)


def random_sets(n_hubs: int) -> dict[int, set[int]]:
    rng = random.Random(n_hubs)
    return {
        owner: set(rng.sample(range(100, 260), rng.randint(0, 6)))
        | {hub for hub in range(n_hubs) if rng.random() < (0.6 if n_hubs < 9 else 0.2)}
        for owner in range(90)
    }


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(overlaps, "ROWS_PER_BLOCK", 12)


def make_members_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return materialize(spark.createDataFrame(rows, "owner long, item long"))


@pytest.mark.parametrize(
    ("n_hubs", "hubs_per_profile", "by_similarity"),
    [
        (0, 99, True),
        (1, 99, True),
        (4, 99, True),
        (4, 99, False),
        (70, 99, True),
        (70, 14, False),
    ],
)
def test_top_overlaps_match_brute_force_across_hub_counts(
    spark, small_tiles, n_hubs, hubs_per_profile, by_similarity
):
    sets = random_sets(n_hubs)
    excluded = {(owner, other) for owner in range(0, 90, 7) for other in range(owner)}
    expected = []
    for owner, items in sets.items():
        scored = [
            (
                other,
                len(items & other_items),
                len(items & other_items) / len(items | other_items),
            )
            for other, other_items in sets.items()
            if other != owner
            and len(items & other_items) >= 2
            and (owner, other) not in excluded
        ]
        scored.sort(key=lambda row: (-row[2] * by_similarity, -row[1], row[0]))
        expected += [
            (owner, *row, rank) for rank, row in enumerate(scored[:3], start=1)
        ]
    excluded_df = materialize(
        spark.createDataFrame(list(excluded), "owner long, other long")
    )
    result_df = find_top_overlaps(
        make_members_df(spark, sets),
        3,
        2,
        by_similarity,
        excluded_df,
        8,
        hubs_per_profile,
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_similar_pairs_match_brute_force(spark, small_tiles, threshold):
    sets = random_sets(6)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(
            [owner for owner in sets if len(sets[owner]) >= 3], 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert expected
    assert_rows(
        find_similar_pairs(make_members_df(spark, sets), threshold, min_size=3),
        expected,
    )


def make_skewed_points() -> list[tuple]:
    """Return dense clusters, sparse background points, and many duplicates at two nearby coordinates."""
    rng = random.Random(8)
    coords = [
        (rng.gauss(x, 6), rng.gauss(0, 6), rng.gauss(0, 1))
        for x in (0, 35, 90)
        for _ in range(110)
    ]
    coords += [(rng.uniform(-150, 150), rng.uniform(-60, 60), 0.0) for _ in range(120)]
    coords += [(-80.0, 0.0, 0.0)] * 100 + [(-80.0, 0.5, 0.0)] * 30
    return [
        (f"p{i}", rng.choice("kl"), *coord)
        for i, coord in enumerate(rng.sample(coords, len(coords)))
    ]


def make_points_df(spark, points):
    return materialize(
        spark.createDataFrame(
            points, "id string, kind string, x double, y double, z double"
        )
    )


def test_neighbourhoods_match_brute_force_on_skewed_points(spark):
    points = make_skewed_points()
    neighbours = defaultdict(list)
    for probe, point in itertools.permutations(points, 2):
        if (distance := math.dist(probe[2:], point[2:])) <= 10:
            neighbours[probe[0]].append((distance, point[0]))
    expected = [
        (
            point_id,
            len(neighbours[point_id]) + 1,
            *min(neighbours[point_id], default=(None, None))[::-1],
        )
        for point_id, *_ in points
    ]
    points_df = make_points_df(spark, points)
    assert_rows(
        summarize_neighbourhoods(points_df.drop("kind"), points_df, 10.0, crowd=3),
        expected,
    )


def test_distance_clusters_match_brute_force_on_skewed_points(spark):
    points = make_skewed_points()
    same_brand_pairs = [
        (a, b) for a, b in itertools.combinations(points, 2) if a[1] == b[1]
    ]
    edges = [(a[0], b[0]) for a, b in same_brand_pairs if math.dist(a[2:], b[2:]) <= 10]
    points_df = make_points_df(spark, points).withColumnRenamed("kind", "brand")
    clusters_df = cluster_by_distance(points_df, 10.0, ["brand"], crowd=3).select(
        "id", "group_id", "group_size"
    )
    assert_rows(
        clusters_df,
        [
            (point_id, *group)
            for point_id, group in groups_of(
                [point[0] for point in points], edges
            ).items()
        ],
    )
