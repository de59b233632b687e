"""Tests for the friend graph reports that have no reference SQL query."""

from collections import Counter

import pytest

from starloom.reports import friends
from starloom.sources.tables import USER
from tests.brute_force import groups_of, build_adjacency, shortest_paths
from tests.comparing import assert_rows
from tests.dumps import read_latest_rows


def read_friend_graph(folder):
    users = {user["user_id"]: user for user in read_latest_rows(folder, USER)}
    friend_pairs = [
        (user_id, friend_id)
        for user_id, user in users.items()
        for friend_id in user["friends"] or []
    ]
    return users, {
        tuple(sorted(pair))
        for pair in friend_pairs
        if pair[1] in users and pair[0] != pair[1]
    }


def test_hops_from_elite(spark, any_dump):
    users, edges = read_friend_graph(any_dump)
    valid_years = {f"{year:04}" for year in range(10_000)}
    paths = shortest_paths(
        edges,
        [
            user_id
            for user_id, user in users.items()
            if valid_years & set(user["elite"] or [])
        ],
    )
    assert_rows(
        friends.hops_from_elite(spark, any_dump),
        [(user_id, *paths.get(user_id, (None, None))) for user_id in users],
    )


def test_pagerank_matches_reference_within_tolerance(spark, any_dump):
    users, edges = read_friend_graph(any_dump)
    adjacency, expected = build_adjacency(edges), dict.fromkeys(users, 1.0)
    for _ in range(150):
        expected = {
            user_id: 0.15
            + 0.85
            * sum(
                expected[friend_id] / len(adjacency[friend_id])
                for friend_id in adjacency[user_id]
            )
            for user_id in users
        }
    actual = friends.friend_pagerank(spark, any_dump).collect()
    assert sorted((row.user_id, row.n_friends) for row in actual) == sorted(
        (user_id, len(adjacency[user_id])) for user_id in users
    )
    assert {row.user_id: row.influence for row in actual} == pytest.approx(
        expected, rel=1e-3
    )


def test_communities_use_min_member_id_and_stay_within_components(spark, any_dump):
    users, edges = read_friend_graph(any_dump)
    actual = friends.friend_communities(spark, any_dump).collect()
    community_by_user = {row.user_id: row.community_id for row in actual}
    sizes = Counter(community_by_user.values())
    components = groups_of(users, edges)
    assert sorted(row.user_id for row in actual) == sorted(users)
    for user_id, community_id, size in actual:
        assert (
            community_id <= user_id
            and community_by_user[community_id] == community_id
            and size == sizes[community_id]
        )
        assert components[user_id] == components[community_id]
    if len(build_adjacency(edges)) >= 500:
        volumes = Counter(
            community_by_user[endpoint] for edge in edges for endpoint in edge
        )
        internal_edge_fraction = sum(
            community_by_user[a] == community_by_user[b] for a, b in edges
        ) / len(edges)
        assert (
            internal_edge_fraction
            - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
            >= 0.7
        )
