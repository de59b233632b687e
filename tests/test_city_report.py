"""Tests for the city census and fan reports against hand-computed results."""

from starloom.reports import census
from tests.comparing import assert_rows


def make_listings(*pairs):
    return [{"business_id": business_id, "city": city} for business_id, city in pairs]


def ratings(**ratings_by_user):
    rows = [
        (user_id, *rating)
        for user_id, user_ratings in ratings_by_user.items()
        for rating in user_ratings
    ]
    return [
        {
            "review_id": f"r{index}",
            "user_id": user_id,
            "business_id": business_id,
            "stars": stars,
        }
        for index, (user_id, business_id, stars) in enumerate(rows)
    ]


def at(business_id, *stars):
    return [(business_id, value) for value in stars]


BUSINESSES = make_listings(
    ("b1", "A"), ("b2", "A"), ("b3", "A"), ("b4", "B"), ("b5", None), (None, "B")
)
REVIEWS = ratings(
    best=at("b1", 5, 5, 5) + at("b2", 5, 5, 4),
    only_five=at("b1", 5, 5, 5, 5, 5),
    level=at("b1", 4, 4, 4, 4, 4, 4, None),
    five_rated=at("b1", 5, 5, 5, 5, 5, None),
    elsewhere=at("b4", *[5] * 10),
    unknown=at("b1", *[5] * 6),
    nameless=at("b3", *[4] * 6),
    nowhere=at("gone", *[5] * 6),
)
NAMED_USER_IDS = ["best", "only_five", "level", "five_rated", "elsewhere", "nowhere"]
USERS = [{"user_id": user, "name": user.title()} for user in NAMED_USER_IDS] + [
    {"user_id": "nameless"}
]


def test_census_includes_null_city_and_excludes_null_ids(spark, dump_of):
    assert_rows(
        census.city_census(spark, dump_of(businesses=BUSINESSES)),
        [(1, "A", 3, 3), (2, "B", 1, 3), (3, None, 1, 3)],
    )


def test_leading_city_returns_all_ties_and_selects_first_by_name(spark, dump_of):
    tied_dump = dump_of(
        businesses=make_listings(("b1", "a"), ("b2", None), ("b3", "Z"))
    )
    assert_rows(
        census.leading_city(spark, tied_dump),
        [("Z", 1, True), ("a", 1, False), (None, 1, False)],
    )


def test_spellings_merge_across_unicode_compatibility_forms(spark, dump_of):
    cities = [
        "Sainte-\ufb01ne",
        "SAINTE  FINÉ ",
        "Ｓainte fine",
        "Ｓainte fine",
        "?",
        None,
    ]
    dump = dump_of(
        businesses=make_listings(
            *[(f"b{index}", city) for index, city in enumerate(cities)]
        )
    )
    assert_rows(
        census.city_spelling_census(spark, dump),
        [("sainte fine", "Ｓainte fine", 3, 4), (None, "?", 1, 2)],
    )
