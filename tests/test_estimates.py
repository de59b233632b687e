"""Tests that approximate aggregates stay within their error bounds of the exact values."""

import itertools
from collections import Counter, defaultdict

import pytest

from starloom.reports import estimates
from starloom.sources.tables import BUSINESS, REVIEW
from tests.dumps import parse_row_date, read_latest_rows, read_table, write_dump


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write a dump whose user cardinality is too high for any sketch to count exactly."""
    reviews = [
        {
            "user_id": f"u{n if n % 50 else n % 450}",
            "business_id": business_id,
            "date": f"201{n % 2}-01-01",
        }
        for business_id, indices in (
            ("b1", range(90_000)),
            ("b2", range(60_000, 120_000)),
        )
        for n in indices
    ]
    businesses = [
        {"business_id": f"b{index}", "city": f"city {index}"} for index in (1, 2, 3)
    ]
    return write_dump(
        tmp_path_factory.mktemp("crowd"), businesses=businesses, reviews=reviews
    )


@pytest.fixture(params=["sample", "awkward", "empty", "crowd"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_business_cities(folder):
    return {
        row["business_id"]: row["city"]
        for row in read_latest_rows(folder, BUSINESS)
        if row["city"] is not None
    }


def test_distinct_reviewers_per_city_and_year(spark, folder):
    cities = read_business_cities(folder)
    reviewers = defaultdict(list)
    for review in read_table(folder, REVIEW):
        if (
            review["business_id"] in cities
            and review["user_id"] is not None
            and parse_row_date(review)
        ):
            for period in (review["date"][:4], "all"):
                reviewers[cities[review["business_id"]], period].append(
                    review["user_id"]
                )
    actual = estimates.approx_city_reviewers(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(users)) for key, users in reviewers.items()
    )
    for city, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(reviewers[city, period])), rel=0.05, abs=2
        )


def test_length_quantiles(spark, folder):
    lengths = defaultdict(list)
    for review in read_table(folder, REVIEW):
        if review["text"] is not None:
            lengths[review["stars"]].append(len(review["text"]))
    actual = estimates.review_length_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        itertools.product(lengths, (10, 25, 50, 75, 90, 99))
    )
    for stars, percentile, n, length in actual:
        ranks = [
            rank
            for rank, value in enumerate(sorted(lengths[stars]), start=1)
            if value == length
        ]
        assert n == len(lengths[stars])
        assert any(abs(rank - n * percentile / 100) <= 0.005 * n + 1 for rank in ranks)


def test_hot_keys(spark, folder):
    reviews = read_table(folder, REVIEW)
    actual = estimates.approx_hot_keys(spark, folder).collect()
    for column in ("business_id", "user_id"):
        counts = Counter(
            review[column] for review in reviews if review[column] is not None
        )
        total, rows = counts.total(), [
            row for row in actual if row.key_column == column
        ]
        assert {value for value, count in counts.items() if count > total / 1000} <= {
            row.key_value for row in rows
        }
        for row in rows:
            assert row.n_rows == total and counts[row.key_value] >= total / 2000
            assert abs(row.approx_rows - counts[row.key_value]) <= total / 2000


def test_audience_overlap(spark, folder):
    cities = read_business_cities(folder)
    audience = defaultdict(set)
    for review in read_table(folder, REVIEW):
        if review["user_id"] is not None:
            audience[cities.get(review["business_id"])].add(review["user_id"])
    business_counts = Counter(cities.values())
    top_cities = sorted(
        sorted(business_counts, key=lambda city: (-business_counts[city], city))[:10]
    )
    actual = estimates.approx_city_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == list(
        itertools.combinations(top_cities, 2)
    )
    for a, b, union_size, intersection_size in actual:
        tolerance = max(0.05 * len(audience[a] | audience[b]), 2)
        assert 0 <= intersection_size <= union_size
        assert abs(union_size - len(audience[a] | audience[b])) <= tolerance
        assert abs(intersection_size - len(audience[a] & audience[b])) <= tolerance
