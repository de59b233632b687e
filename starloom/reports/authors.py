"""Reports on reviewer behaviour: home cities, travel, rating patterns and retention."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.functions.dates import parse_iso_date
from starloom.functions.ratings import (
    LOW_RATING_COUNT,
    merge_rating_totals,
    mean_rating,
    rating_totals,
)
from starloom.operators.joins import skew_join
from starloom.operators.overlaps import find_similar_pairs
from starloom.operators.ranking import first_per_group
from starloom.operators.sequences import with_window_columns, previous
from starloom.reports.fans import totals_by_author
from starloom.scratch import materialize
from starloom.sources.dump import Dump, Source, open_dump
from starloom.sources.tables import BUSINESS, REVIEW, TIP, USER

RING_SIMILARITY_THRESHOLD = Fraction(3, 5)


def locals_vs_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Compare local and visitor ratings for each city. A user's home city is the one they rated most often."""
    dump = open_dump(spark, source)
    reviews = dump.current(REVIEW, "business_id", "user_id", "stars").dropna()
    user_cities = totals_by_author(_get_business_cities(dump), reviews)
    home_cities = first_per_group(user_cities, ["user_id"], ["-count_ratings", "city"])
    overall, local = (
        df.groupBy("city").agg(F.count("*"), *merge_rating_totals())
        for df in (user_cities, home_cities)
    )
    return (
        overall.toDF("city", "users", "ratings", "stars")
        .join(
            local.toDF("city", "local_users", "local_ratings", "local_stars"),
            "city",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "city",
            "local_ratings",
            "try_divide(local_stars, local_ratings) AS local_avg",
            "ratings - local_ratings AS visitor_ratings",
            "try_divide(stars - local_stars, ratings - local_ratings) AS visitor_avg",
            "users - local_users AS n_visitors",
        )
    )


def city_travel_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count city-to-city transitions between users' consecutive reviews, with the average gap in days."""
    dump = open_dump(spark, source)
    reviews = dump.current(
        REVIEW, "review_id", "user_id", "business_id", day=parse_iso_date("date")
    ).dropna()
    city_reviews = skew_join(reviews, _get_business_cities(dump), "business_id").drop(
        "business_id"
    )
    return (
        with_window_columns(
            city_reviews,
            ["user_id"],
            ["day", "review_id"],
            before=previous("city", "day"),
        )
        .filter(F.col("before.city") != F.col("city"))
        .groupBy(
            F.col("before.city").alias("from_city"), F.col("city").alias("to_city")
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(F.datediff("day", "before.day")).alias("avg_gap_days"),
        )
    )


def compute_peer_means(reviews: DataFrame) -> DataFrame:
    """Return rating totals per user and business, with `peer_mean`, the other users' mean rating (null if none)."""
    per_user = (
        reviews.select("user_id", "business_id", "stars")
        .dropna()
        .groupBy("user_id", "business_id")
    )
    per_user = per_user.agg(*rating_totals())
    per_business = (
        per_user.groupBy("business_id")
        .agg(*merge_rating_totals())
        .toDF("business_id", "count_all", "sum_all")
    )
    peer_mean = F.expr(
        "try_divide(sum_all - sum_ratings, count_all - count_ratings) AS peer_mean"
    )
    return skew_join(per_user, per_business, "business_id").select(
        *per_user.columns, peer_mean
    )


def reviewer_harshness(spark: SparkSession, source: Source) -> DataFrame:
    """Compare user and peer mean ratings of the same businesses, for users with over five comparable ratings."""
    return (
        compute_peer_means(open_dump(spark, source).current(REVIEW))
        .filter(F.col("peer_mean").isNotNull())
        .groupBy("user_id")
        .agg(
            *merge_rating_totals(),
            F.expr("sum(peer_mean * count_ratings) / sum(count_ratings) AS peer_avg"),
        )
        .filter(F.col("count_ratings") > LOW_RATING_COUNT)
        .select("user_id", "count_ratings", mean_rating(), "peer_avg")
    )


def reviewer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each yearly signup cohort that writes a review or tip in that year and each later one."""
    dump = open_dump(spark, source)
    user_cohorts = dump.current(
        USER, "user_id", cohort_year=F.year(parse_iso_date("member_since"))
    ).dropna()
    activity = union_all(
        dump.current(spec, "user_id", year=F.year(parse_iso_date("date")))
        for spec in (REVIEW, TIP)
    )
    cohort_sizes = user_cohorts.groupBy("cohort_year").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        activity.distinct()
        .join(user_cohorts, "user_id")
        .filter("year >= cohort_year")
        .groupBy("cohort_year", F.expr("year - cohort_year AS years_since"))
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_year")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def reviewer_rings(
    spark: SparkSession, source: Source, threshold: Fraction = RING_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all user pairs with similar sets of reviewed businesses (Jaccard), each with more than five businesses."""
    interactions = (
        open_dump(spark, source)
        .current(REVIEW, "user_id", "business_id")
        .dropna()
        .distinct()
    )
    pairs = find_similar_pairs(
        materialize(interactions.toDF("owner", "item")),
        threshold,
        min_size=LOW_RATING_COUNT + 1,
    )
    return pairs.withColumnsRenamed({"a": "user_a", "b": "user_b"})


def _get_business_cities(dump: Dump) -> DataFrame:
    return dump.current(BUSINESS, "business_id", "city").dropna()
