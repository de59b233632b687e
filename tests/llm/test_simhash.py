"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.columns import create_small_df
from starloom.llm.gray_index import find_near_duplicate_edges
from starloom.llm.gray_tree import GrayTree, find_spanning_edges
from starloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, split_words


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return component_by_node


def near_pairs(codes, max_distance):
    return [
        pair
        for pair in itertools.combinations(codes, 2)
        if distance(*pair) <= max_distance
    ]


def make_clustered_codes(rng, count):
    """Generate codes by random walks of a few bit flips, giving chains and pairs on both sides of any distance threshold."""
    codes = [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes.append(
            rng.choice(codes) ^ flip_mask if rng.random() < 0.9 else rng.getrandbits(64)
        )
    return sorted(set(codes))


@settings(deadline=None, max_examples=30)
@given(st.integers(), st.integers(1, 120), st.integers(0, 8))
def test_tree_search_matches_brute_force(seed, count, max_distance):
    codes = make_clustered_codes(random.Random(seed), count)[:count]
    code_array = np.array(codes, np.uint64)
    actual = [
        pair
        for batch in GrayTree(code_array).search(code_array, max_distance, np.uint64(0))
        for pair in zip(*batch)
    ]
    index_pairs = itertools.product(range(len(codes)), repeat=2)
    assert sorted(actual) == [
        (a, b) for a, b in index_pairs if distance(codes[a], codes[b]) <= max_distance
    ]


def test_dense_page_yields_spanning_tree_instead_of_all_pairs():
    codes = np.arange(4096, dtype=np.uint64)
    assert len(find_spanning_edges(codes, codes, 4, np.uint64(0))[0]) == len(codes) - 1


@pytest.mark.parametrize("max_distance, page_size", [(4, 3), (2, 50), (0, None)])
def test_index_connected_components_match_brute_force(spark, max_distance, page_size):
    codes = [
        to_signed_int64(code) for code in make_clustered_codes(random.Random(3), 900)
    ]
    fingerprints_df = create_small_df(
        spark, [(code,) for code in codes], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, len(codes), max_distance, page_size
    ).collect()
    assert components(codes, edges) == components(
        codes, near_pairs(codes, max_distance)
    )


@pytest.fixture(scope="module")
def grouped():
    """Return each edge-case row with its fingerprint and the first row of its near-duplicate group."""
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = {row: reference_simhash(row[1]) for row in rows}
    groups = components(
        fingerprints.values(), near_pairs(set(fingerprints.values()), 4)
    )
    return [
        (
            row,
            fingerprints[row],
            next(
                other
                for other in rows
                if fingerprints[other] in groups[fingerprints[row]]
            ),
        )
        for row in rows
    ]


def test_near_duplicate_groups_match_brute_force(spark, grouped):
    expected = [
        (row[0], fingerprint, canonical_row[0])
        for row, fingerprint, canonical_row in grouped
    ]
    assert (204, 203) in [
        (doc_id, canonical_id) for doc_id, _, canonical_id in expected
    ]
    assert_rows(
        group_near_duplicates(documents(spark, make_edge_case_rows())), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, grouped):
    canonical_rows = list({canonical_row for _, _, canonical_row in grouped})
    assert_rows(
        drop_near_duplicates(documents(spark, make_edge_case_rows())),
        documents(spark, canonical_rows).collect(),
    )
