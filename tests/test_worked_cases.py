"""Edge-case tests for each report, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import date, timedelta

from starloom.plans import maintenance
from starloom.quality import audits, schemas
from starloom.reports import authors, businesses, census, checkins, friends, texts
from tests.comparing import assert_rows
from tests.dumps import NEW_YEAR


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def reviews(columns: str, *rows: tuple) -> list[dict]:
    """Build review records with sequential IDs (r00, r01, ...)."""
    return [
        {"review_id": f"r{index:02d}"} | row
        for index, row in enumerate(table(columns, *rows))
    ]


TWO_CITIES = table("business_id city", ("a", "Ash"), ("o", "Oak"), ("n", None))


def test_trailing_year_window_includes_eleven_preceding_months(spark, dump_of):
    rows = [
        ("b", 1, "2015-01-31"),
        ("b", 2, "2015-02-01"),
        ("b", 3, "2015-02-28"),
        ("b", 4, "2016-01-01"),
    ]
    dump = dump_of(
        reviews=reviews(
            "business_id stars date",
            *rows,
            ("b", 5, "2015-02-29"),
            ("b", None, "2015-03-01"),
        )
    )
    assert_rows(
        businesses.business_rating_trend(spark, dump),
        [
            ("b", date(2015, 1, 1), 1, 1.0, 1.0, 1.0),
            ("b", date(2015, 2, 1), 2, 2.5, 2.0, 2.0),
            ("b", date(2016, 1, 1), 1, 4.0, 3.0, 2.5),
        ],
    )


def test_engagement_counts_distinct_users_and_deduplicates_checkins_per_row(
    spark, dump_of
):
    dump = dump_of(
        businesses=TWO_CITIES[:2],
        reviews=reviews(
            "business_id user_id date",
            ("a", "u", "2016-01-01"),
            ("a", None, "2016-13-01"),
        ),
        tips=table(
            "business_id user_id date",
            ("a", "u", "2016-05-01"),
            ("a", "u", "2016-02-01"),
            ("a", "v", None),
        ),
        checkins=table(
            "business_id time",
            ("a", ["Mon-1:2", "Mon-1:2", "Mon-24:9"]),
            ("a", ["Mon-1:2"]),
        ),
    )
    assert_rows(
        businesses.business_engagement(spark, dump),
        [("a", "Ash", 2, 2, 4, 2, date(2016, 2, 1)), ("o", "Oak", 0, 0, 0, 0, None)],
    )


def test_attributes_split_on_first_colon(spark, dump_of):
    dump = dump_of(
        businesses=table(
            "business_id attributes",
            ("a", ["Opens: 9:30", " Opens :9:30", None]),
            ("b", ["Quiet"]),
        ),
        reviews=reviews("business_id stars", ("a", 2), ("a", 5), ("a", None)),
    )
    assert_rows(
        businesses.attribute_ratings(spark, dump),
        [("Opens", "9:30", 1, 2, 3.5), ("Quiet", None, 1, 0, None)],
    )


def test_burst_must_strictly_exceed_both_thresholds(spark, dump_of):
    daily_counts = {"2016-01-01": 36, "2016-01-31": 6, "2016-02-01": 6, "2016-06-01": 5}
    rows = [
        ("b", "u", 4, day) for day, count in daily_counts.items() for _ in range(count)
    ]
    assert_rows(
        businesses.review_burst_days(
            spark, dump_of(reviews=reviews("business_id user_id stars date", *rows))
        ),
        [("b", date(2016, 1, 1), 36, 0, 1, 4.0), ("b", date(2016, 2, 1), 6, 6, 1, 4.0)],
    )


def test_category_ranking_requires_six_ratings_and_breaks_ties_by_count_and_id(
    spark, dump_of
):
    ratings = {"few": [5] * 5, "a": [4] * 6, "B": [4] * 6, "more": [4] * 7}
    dump = dump_of(
        businesses=table(
            "business_id city categories",
            *[(name, "Ash", ["Bar", "Bar", None]) for name in ratings],
        ),
        reviews=reviews(
            "business_id stars",
            *[(name, stars) for name, values in ratings.items() for stars in values],
        ),
    )
    ranking_df = businesses.top_businesses_per_category(spark, dump).select(
        "category", "rank", "business_id"
    )
    assert_rows(ranking_df, [("Bar", 1, "more"), ("Bar", 2, "B"), ("Bar", 3, "a")])


def test_heatmap_computes_shares_from_valid_entries(spark, dump_of):
    rows = [
        ("n", ["Sun-23:3", "Mon-00:1", "Tue-5:0", "mon-1:7"]),
        ("unknown", ["Mon-1:1"]),
    ]
    dump = dump_of(businesses=TWO_CITIES, checkins=table("business_id time", *rows))
    assert_rows(
        checkins.checkin_heatmap(spark, dump),
        [(None, 7, 23, 3, 0.75), (None, 1, 0, 1, 0.25)],
    )


def test_opening_hours_wrap_around_week_and_are_end_exclusive(spark, dump_of):
    dump = dump_of(
        businesses=table(
            "business_id hours", ("b", ["Sunday 22:59-2:0", "Monday 9:0-24:0"])
        ),
        checkins=table(
            "business_id time",
            ("b", ["Sun-21:1", "Sun-22:2", "Mon-1:4", "Mon-2:8", "Mon-10:16"]),
        ),
    )
    assert_rows(checkins.checkins_outside_hours(spark, dump), [("b", 31, 25)])


def test_home_city_ties_break_lexicographically(spark, dump_of):
    rows = [
        ("u", "a", 5),
        ("u", "o", 1),
        ("u", "n", 3),
        ("u", "n", 3),
        ("v", "o", 4),
        ("u", "o", None),
    ]
    dump = dump_of(
        businesses=TWO_CITIES, reviews=reviews("user_id business_id stars", *rows)
    )
    assert_rows(
        authors.locals_vs_visitors(spark, dump),
        [("Ash", 1, 5.0, 0, None, 0), ("Oak", 1, 4.0, 1, 1.0, 1)],
    )


def test_travel_flows_order_same_day_reviews_by_review_id(spark, dump_of):
    visits = [
        ("a", "01"),
        ("o", "01"),
        ("n", "02"),
        ("a", "04"),
        ("a", "05"),
        ("o", "09"),
    ]
    rows = [("u", business, f"2016-01-{day}") for business, day in visits]
    dump = dump_of(
        businesses=TWO_CITIES, reviews=reviews("user_id business_id date", *rows)
    )
    assert_rows(
        authors.city_travel_flows(spark, dump),
        [("Ash", "Oak", 2, 1, 2.0), ("Oak", "Ash", 1, 1, 3.0)],
    )


def test_peer_average_excludes_all_reviews_by_same_author(spark, dump_of):
    rows = [("u", "a", 1)] * 5 + [
        ("u", "b", 4),
        ("u", "alone", 5),
        ("v", "a", 3),
        ("w", "a", 5),
        ("v", "b", 1),
    ]
    dump = dump_of(reviews=reviews("user_id business_id stars", *rows))
    assert_rows(authors.reviewer_harshness(spark, dump), [("u", 6, 1.5, 3.5)])


def test_cohort_includes_inactive_members_and_ignores_years_before_signup(
    spark, dump_of
):
    dump = dump_of(
        reviewers=table(
            "user_id member_since",
            ("u", "2014-12-31"),
            ("v", "2014-01-01"),
            ("w", "2014"),
        ),
        reviews=reviews(
            "user_id date",
            ("u", "2013-01-01"),
            ("u", "2014-01-01"),
            ("w", "2015-01-01"),
        ),
        tips=table(
            "user_id business_id date",
            ("u", "a", "2016-01-01"),
            ("u", "b", "2016-02-01"),
        ),
    )
    assert_rows(
        authors.reviewer_cohort_retention(spark, dump),
        [(2014, 0, 1, 2, 0.5), (2014, 2, 1, 2, 0.5)],
    )


def test_friend_led_reviews_require_lag_of_one_to_thirty_days(spark, dump_of):
    day_offsets = [
        ("first", 0),
        ("same", 0),
        ("next", 1),
        ("last", 30),
        ("late", 31),
        ("first", 20),
    ]
    rows = [
        (user, "b", str(date(2016, 1, 1) + timedelta(days)))
        for user, days in day_offsets
    ]
    dump = dump_of(
        reviewers=table(
            "user_id friends", *[(user, ["first"]) for user, _ in day_offsets]
        ),
        reviews=reviews("user_id business_id date", *rows),
    )
    assert_rows(friends.friend_led_reviews(spark, dump), [("b", 5, 2, 0.4)])


def test_triangle_count_treats_friendships_as_undirected(spark, dump_of):
    friend_lists = [
        ("a", ["b", "a", "None"]),
        ("b", ["c"]),
        ("c", ["a", "a"]),
        ("d", ["a", "ghost"]),
        ("e", None),
    ]
    assert_rows(
        friends.friend_triangles(
            spark, dump_of(reviewers=table("user_id friends", *friend_lists))
        ),
        [
            ("a", 3, 1, 1 / 3),
            ("b", 2, 1, 1.0),
            ("c", 2, 1, 1.0),
            ("d", 1, 0, None),
            ("e", 0, 0, None),
        ],
    )


def test_search_scoring_excludes_reviews_without_tokens(spark, dump_of):
    dump = dump_of(
        reviews=reviews("text", ("Rude, RUDE!",), ("rudely served",), ("123",), (None,))
    )
    assert_rows(
        texts.review_search(spark, dump),
        [("rude staff", 1, "r00", None, math.log(2) * 4.4 / 3.2)],
    )


def test_terms_use_document_frequency_within_each_sentiment_class(spark, dump_of):
    rows = [("b", 2, "Cold cold soup")] * 5 + [
        ("b", 4, "cold"),
        ("b", 5, None),
        ("b", 3, "soup"),
    ]
    dump = dump_of(
        businesses=table("business_id categories", ("b", ["Bar"])),
        reviews=reviews("business_id stars text", *rows),
    )
    assert_rows(
        texts.praise_and_complaint_terms(spark, dump),
        [("Bar", "cold", 5, 1, (6 / 7) / (2 / 4))],
    )


def test_rollup_counts_distinct_reviewers_at_each_level(spark, dump_of):
    dump = dump_of(
        businesses=table("business_id state city", ("a", "N", "Ash"), ("n", "N", None)),
        reviews=reviews(
            "business_id user_id stars",
            ("a", "u", 1),
            ("n", "u", 4),
            ("n", None, 4),
            ("x", "v", 5),
        ),
    )
    assert_rows(
        census.state_city_rollup(spark, dump),
        [
            ("city", "N", "Ash", 1, 1, 1, 1.0),
            ("city", "N", None, 1, 2, 1, 4.0),
            ("state", "N", None, 2, 3, 1, 3.0),
            ("all", None, None, 2, 3, 1, 3.0),
        ],
    )


def test_history_closes_version_on_delete_and_breaks_timestamp_ties_by_change_id(
    spark, dump_of
):
    next_day = NEW_YEAR + timedelta(1)
    changes = [
        (2, "edit", NEW_YEAR),
        (1, "create", NEW_YEAR),
        (2, "edit", NEW_YEAR),
        (3, "delete", next_day),
    ]
    rows = [
        ("r", *change)
        for change in [*changes, (4, "edit", next_day), (5, "edit", None)]
    ]
    dump = dump_of(review_feed=table("review_id change_id op event_ts", *rows))
    history_df = maintenance.review_version_history(spark, dump)
    assert_rows(
        history_df.select(
            "change_id", "version", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, 1, NEW_YEAR, NEW_YEAR, False),
            (2, 2, NEW_YEAR, next_day, False),
            (4, 3, next_day, None, True),
        ],
    )


def test_profile_counts_code_points_and_preserves_array_order(spark, dump_of):
    rows = [("😀é", ["a", None]), ("", [None, "a"]), ("", []), (None, None)]
    profile_df = schemas.column_profile(
        spark, dump_of(checkins=table("business_id time", *rows))
    )
    assert_rows(
        profile_df.filter("n_rows > 0"),
        [
            ("checkins", "business_id", 4, 1, 2, 2, 2),
            ("checkins", "time", 4, 1, 3, 1, 2),
        ],
    )


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark, dump_of):
    rows = [
        ("u", "a", 1),
        ("u", "a", 1),
        ("u", "a", 1),
        ("u", "b", 1),
        ("u", "b", None),
        ("u", None, 1),
        ("v", "a", 1),
    ]
    dump = dump_of(tips=table("user_id business_id likes", *rows))
    assert_rows(
        audits.key_audit(spark, dump).filter("n_rows > 0"), [("tips", 7, 1, 3, 2, 1, 3)]
    )
    assert_rows(
        audits.null_key_rows(spark, dump)
        .filter("table_name = 'tips'")
        .select("null_key_rows"),
        [(1,)],
    )


def test_orphan_audit_matches_foreign_keys_exactly(spark, dump_of):
    dump = dump_of(
        reviewers=table(
            "user_id friends", ("u", ["u", "U", "u ", "U", None, "None"]), ("u", None)
        )
    )
    assert_rows(
        audits.orphan_reference_audit(spark, dump).filter("n_refs > 0"),
        [("reviewers.friends", 5, 1, 3, 2)],
    )


def test_reconciliation_rounds_computed_stars_half_up(spark, dump_of):
    dump = dump_of(
        businesses=table(
            "business_id review_count stars", ("a", 3, 3.5), ("b", None, 2.0)
        ),
        reviews=reviews(
            "business_id stars", *[("a", stars) for stars in (3, 3, 3, 4, None)]
        ),
    )
    assert_rows(
        audits.listed_totals_reconcile(spark, dump),
        [("a", 3, 5, -2, 3.5, 3.5, True), ("b", None, 0, None, 2.0, None, None)],
    )


def test_diff_compares_arrays_as_sets(spark, dump_of):
    columns = "business_id city latitude categories hours"
    dump = dump_of(
        businesses=table(
            columns,
            ("same", "A", math.nan, ["x", "y"], None),
            ("moved", "A", 1.0),
            ("gone",),
        ),
        businesses_next=table(
            columns,
            ("same", "A", math.nan, ["y", None, "x", "x"], []),
            ("moved",),
            ("new",),
        ),
    )
    assert_rows(
        audits.business_dump_diff(spark, dump),
        [
            ("moved", "changed", "city,latitude"),
            ("gone", "removed", None),
            ("new", "added", None),
        ],
    )
