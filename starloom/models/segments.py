"""Segment frequent reviewers with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import zero_if_null
from starloom.functions.ratings import LOW_RATING_COUNT
from starloom.models import MAX_ITERATIONS, SEED, warn_if_unconverged
from starloom.scratch import materialize_with_metrics
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import REVIEW

# Per-user review count, average rating, average review length and average number of useful votes.
FEATURES = ("ln(count_ratings)", "avg_rating", "log1p(avg_length)", "log1p(avg_useful)")
SPREAD_EPSILON = 1e-12


def reviewer_segments(
    spark: SparkSession, source: Source, n_segments: int = 5
) -> DataFrame:
    """Cluster users with more than five ratings on standardised `FEATURES`, and return their stats and `segment`."""
    reviews = open_dump(spark, source).current(
        REVIEW,
        "user_id",
        "stars",
        length=zero_if_null(F.length("text")),
        votes=F.greatest("useful", F.lit(0)),
    )
    user_stats = (
        reviews.dropna()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("count_ratings"),
            F.avg("stars").alias("avg_rating"),
            F.avg("length").alias("avg_length"),
            F.avg("votes").alias("avg_useful"),
        )
        .filter(F.col("count_ratings") > LOW_RATING_COUNT)
    )
    user_stats, metrics = materialize_with_metrics(
        user_stats,
        **{
            f"mean_{index}": F.avg(F.expr(feature))
            for index, feature in enumerate(FEATURES)
        },
        **{
            f"spread_{index}": F.stddev_pop(F.expr(feature))
            for index, feature in enumerate(FEATURES)
        },
    )
    standardised = [
        (F.expr(feature) - metrics[f"mean_{index}"]) / metrics[f"spread_{index}"]
        for index, feature in enumerate(FEATURES)
        if (metrics[f"spread_{index}"] or 0) > SPREAD_EPSILON
    ]
    if not standardised:
        return user_stats.withColumn("segment", F.lit(0))
    points = user_stats.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(
        k=n_segments,
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        seed=SEED,
    ).fit(points)
    warn_if_unconverged("segmentation", model.summary.numIter)
    return model.transform(points).drop("features")
