"""Reports on business ratings and activity.

Reviews are always pre-aggregated per business before any join or window, so a business with a large
share of all reviews does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import union_all, zero_if_null
from starloom.functions.dates import parse_iso_date
from starloom.functions.ratings import (
    TOP_RATED_ORDER,
    LOW_RATING_COUNT,
    merge_rating_totals,
    mean_rating,
    rating_totals,
)
from starloom.functions.sets import to_sorted_set
from starloom.operators.overlaps import find_top_overlaps
from starloom.operators.ranking import top_n_per_group
from starloom.reports.checkins import explode_checkins
from starloom.scratch import materialize
from starloom.sources.dump import Dump, Source, open_dump
from starloom.sources.tables import BUSINESS, REVIEW, TIP

STAR_VALUES = (1, 2, 3, 4, 5)
BASELINE_DAYS = 30
BURST_FACTOR = 5


def business_rating_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each business's rating count, mean, exact median and star histogram."""
    dump = open_dump(spark, source)
    stars = F.col("stars")
    bins = {f"stars_{value}": stars == value for value in STAR_VALUES} | {
        "stars_other": ~stars.isin(*STAR_VALUES)
    }
    rating_stats = (
        dump.current(REVIEW)
        .filter(stars.isNotNull())
        .groupBy("business_id", "stars")
        .agg(*rating_totals())
        .groupBy("business_id")
        .agg(
            *merge_rating_totals(),
            F.percentile(stars, 0.5, F.col("count_ratings")).alias("median_rating"),
            *[
                F.sum(F.when(condition, F.col("count_ratings"))).alias(name)
                for name, condition in bins.items()
            ],
        )
    )
    return (
        dump.current(BUSINESS, "business_id")
        .join(rating_stats, "business_id", "left")
        .fillna(0, ["count_ratings", *bins])
        .select("business_id", "count_ratings", mean_rating(), "median_rating", *bins)
    )


def top_businesses_per_category(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the `n` top-rated businesses per non-null city and category, among those with more than five ratings."""
    dump = open_dump(spark, source)
    candidates = (
        dump.current(BUSINESS, "business_id", "name", "city", "categories")
        .join(_aggregate_business_ratings(dump), "business_id")
        .filter(F.col("city").isNotNull() & (F.col("count_ratings") > LOW_RATING_COUNT))
        .select(
            "*", mean_rating(), F.explode(to_sorted_set("categories")).alias("category")
        )
    )
    ranked = top_n_per_group(
        candidates, ["city", "category"], [*TOP_RATED_ORDER, "business_id"], n
    )
    return ranked.select(
        "city", "category", "rank", "business_id", "name", "avg_rating", "count_ratings"
    )


def business_rating_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each business's monthly mean rating, with trailing 12-month and cumulative averages."""
    reviews = open_dump(spark, source).current(
        REVIEW, "business_id", "stars", month=F.trunc(parse_iso_date("date"), "MM")
    )
    business_window = Window.partitionBy("business_id").orderBy("month_no")
    windows = {
        "trailing_avg": business_window.rangeBetween(-11, 0),
        "running_avg": business_window,
    }
    return (
        reviews.dropna()
        .groupBy("business_id", "month")
        .agg(*rating_totals())
        .withColumn("month_no", F.year("month") * 12 + F.month("month"))
        .withColumns(
            {
                name: F.sum("sum_ratings").over(w) / F.sum("count_ratings").over(w)
                for name, w in windows.items()
            }
        )
        .select("business_id", "month", "count_ratings", mean_rating(), *windows)
    )


def business_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return review, tip, check-in and distinct author counts and the last activity date for each business."""
    dump = open_dump(spark, source)
    reviews_and_tips = [
        dump.current(
            spec, "business_id", "user_id", day=parse_iso_date("date")
        ).withColumn(count_col, F.lit(1))
        for spec, count_col in ((REVIEW, "n_reviews"), (TIP, "n_tips"))
    ]
    count_cols = ["n_reviews", "n_tips", "n_checkins"]
    agg_exprs = [
        *[F.sum(name).alias(name) for name in count_cols],
        F.max("day").alias("day"),
    ]
    activity = (
        union_all([*reviews_and_tips, explode_checkins(dump)])
        .groupBy("business_id", "user_id")
        .agg(*agg_exprs)
        .groupBy("business_id")
        .agg(*agg_exprs, F.count("user_id").alias("n_people"))
    )
    return (
        dump.current(BUSINESS, "business_id", "city")
        .join(activity, "business_id", "left")
        .fillna(0, [*count_cols, "n_people"])
        .select(
            "business_id",
            "city",
            *count_cols,
            "n_people",
            F.col("day").alias("last_activity"),
        )
    )


def attribute_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate business counts and ratings by attribute and value, parsed from entries such as 'PriceBand: 2'."""
    dump = open_dump(spark, source)
    pairs = F.transform(
        "attributes",
        lambda entry: F.transform(F.split(entry, ":", 2), lambda part: F.trim(part)),
    )
    return (
        dump.current(BUSINESS, "business_id", "attributes")
        .join(_aggregate_business_ratings(dump), "business_id", "left")
        .withColumn("pair", F.explode(to_sorted_set(pairs)))
        .groupBy(F.get("pair", 0).alias("attribute"), F.get("pair", 1).alias("value"))
        .agg(F.count("*").alias("nr_businesses"), *merge_rating_totals())
        .select("attribute", "value", "nr_businesses", "count_ratings", mean_rating())
        .fillna(0, ["count_ratings"])
    )


def aggregate_daily_reviews(reviews: DataFrame) -> DataFrame:
    """Compute review count, distinct reviewers, mean rating and prior 30-day review count per business and `day`."""
    baseline_window = (
        Window.partitionBy("business_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    return (
        reviews.dropna(subset=["business_id", "day"])
        .groupBy("business_id", "day")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("stars").alias("avg_rating"),
        )
        .withColumn(
            "prior_reviews", zero_if_null(F.sum("n_reviews").over(baseline_window))
        )
    )


def review_burst_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find days on which a business received more than five reviews and over five times its 30-day daily mean."""
    reviews = open_dump(spark, source).current(
        REVIEW, "business_id", "user_id", "stars", day=parse_iso_date("date")
    )
    daily_count = F.col("n_reviews")
    return (
        aggregate_daily_reviews(reviews)
        .filter(
            (daily_count > LOW_RATING_COUNT)
            & (daily_count * BASELINE_DAYS > F.col("prior_reviews") * BURST_FACTOR)
        )
        .select(
            "business_id", "day", "n_reviews", "prior_reviews", "n_users", "avg_rating"
        )
    )


def co_reviewed_businesses(
    spark: SparkSession, source: Source, n: int = 5
) -> DataFrame:
    """Return each business's top `n` matches by Jaccard similarity of reviewers, requiring at least two in common."""
    interactions = (
        open_dump(spark, source)
        .current(REVIEW, "business_id", "user_id")
        .dropna()
        .distinct()
    )
    matches = find_top_overlaps(
        materialize(interactions.toDF("owner", "item")),
        n,
        min_shared=2,
        by_similarity=True,
    )
    return matches.selectExpr(
        "owner AS business_id", "rank", "other AS other_id", "n_shared", "similarity"
    )


def _aggregate_business_ratings(dump: Dump) -> DataFrame:
    return dump.current(REVIEW).groupBy("business_id").agg(*rating_totals())
