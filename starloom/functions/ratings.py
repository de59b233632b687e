"""Mergeable aggregates for star rating counts and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mean is reported only when the rating count is strictly greater than this threshold.
LOW_RATING_COUNT = 5
# Sort order for rating leaderboards, before any tie-breakers.
TOP_RATED_ORDER = ("-avg_rating", "-count_ratings")
MEAN_RATING_EXPR = "try_divide(sum_ratings, count_ratings) AS avg_rating"


def rating_totals() -> list[Column]:
    """Return the `count_ratings` and `sum_ratings` aggregates over non-null `stars`."""
    return [
        F.expr("count(stars) AS count_ratings"),
        F.expr("sum(double(stars)) AS sum_ratings"),
    ]


def merge_rating_totals() -> list[Column]:
    """Return the aggregates that merge partial results from `rating_totals`."""
    return [
        F.expr("sum(count_ratings) AS count_ratings"),
        F.expr("sum(sum_ratings) AS sum_ratings"),
    ]


def mean_rating() -> Column:
    """Compute `avg_rating` from `sum_ratings` and `count_ratings`, or null if there are no ratings."""
    return F.expr(MEAN_RATING_EXPR)


def is_valid_rating(rating_col: str = "stars") -> Column:
    return F.col(rating_col).between(1, 5)


def clip_rating(rating: Column) -> Column:
    return F.least(F.greatest(rating, F.lit(1.0)), F.lit(5.0))
