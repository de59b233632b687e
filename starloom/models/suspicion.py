"""Heuristic scoring of potentially fake reviews.

The dumps have no labels for fake reviews, so the weights are set manually rather than learnt. The score is
intended for ranking reviews for a moderator, who also sees the underlying signals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import logistic, sum_of
from starloom.functions.dates import parse_iso_date
from starloom.functions.ratings import is_valid_rating
from starloom.functions.sets import to_sorted_set
from starloom.operators.joins import skew_join
from starloom.reports.authors import compute_peer_means
from starloom.reports.businesses import BASELINE_DAYS, aggregate_daily_reviews
from starloom.scratch import materialize
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import BUSINESS, EMPTY_LIST_SENTINEL, REVIEW, USER

# The log-odds when all signals are 0, followed by each signal's weight and SQL expression (clamped to [0, 1]).
BASE_LOG_ODDS = -5.0
SIGNALS = {
    "crowded_day": (
        3.0,
        f"(n_reviews / (1 + prior_reviews / {BASELINE_DAYS}) - 1) / 5",
    ),
    "writing_spree": (1.5, "(same_day_reviews - 1) / 3"),
    "new_account": (1.0, "1 - datediff(day, joined) / 60"),
    "thin_history": (0.5, "1 / own_reviews"),
    "only_extremes": (1.5, "2 * own_extremes / (own_reviews + 1) - 1"),
    "no_friends": (1.0, "1 / (1 + coalesce(n_friends, 0))"),
    "far_from_others": (
        2.0,
        "(abs(stars - coalesce(peer_mean, listed_stars)) - 0.5) / 2",
    ),
}


def suspicious_review_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review's `suspicion` score in [0, 1] and its `SIGNALS` values. Null signals default to 0."""
    dump = open_dump(spark, source)
    rating = F.when(is_valid_rating(), F.col("stars"))
    reviews = materialize(
        dump.current(
            REVIEW,
            "review_id",
            "user_id",
            "business_id",
            stars=rating,
            day=parse_iso_date("date"),
        )
    )
    n_friends = F.array_size(
        F.array_remove(to_sorted_set("friends"), EMPTY_LIST_SENTINEL)
    )
    accounts = dump.current(
        USER, "user_id", joined=parse_iso_date("member_since"), n_friends=n_friends
    )
    user_stats = reviews.groupBy("user_id").agg(
        F.count("*").alias("own_reviews"),
        F.count_if(F.col("stars").isin(1, 5)).alias("own_extremes"),
    )
    feature_tables = {
        ("business_id",): dump.current(BUSINESS, "business_id", listed_stars=rating),
        ("business_id", "day"): aggregate_daily_reviews(reviews),
        ("user_id",): user_stats.join(accounts, "user_id", "left"),
        ("user_id", "day"): reviews.groupBy("user_id", "day").agg(
            F.count("*").alias("same_day_reviews")
        ),
        ("user_id", "business_id"): compute_peer_means(reviews),
    }
    enriched = reviews
    for join_key, table in feature_tables.items():
        enriched = skew_join(enriched, table, join_key, "left")
    signals = [
        F.expr(f"least(greatest({formula}, 0D), 1D)").alias(name)
        for name, (_, formula) in SIGNALS.items()
    ]
    log_odds = BASE_LOG_ODDS + sum_of(
        F.col(name) * weight for name, (weight, _) in SIGNALS.items()
    )
    id_cols = ["review_id", "user_id", "business_id"]
    return enriched.select(*id_cols, *signals).select(
        *id_cols, logistic(log_odds).alias("suspicion"), *SIGNALS
    )
