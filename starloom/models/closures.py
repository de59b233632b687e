"""Predict whether a business has closed from its listing and reviews."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import logistic, sum_of
from starloom.functions.dates import parse_iso_date
from starloom.functions.ratings import is_valid_rating
from starloom.models import MAX_ITERATIONS, NEUTRAL_STARS, warn_if_unconverged
from starloom.scratch import materialize_with_metrics
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import BUSINESS, REVIEW

# Matches about a quarter of all ids. These businesses' labels are held out of training for evaluation.
HOLDOUT_ID_PATTERN = r"\A[A-P]"

# `silence` is the number of days since the last review. The second feature is the expected review count in that period.
FEATURES = (
    "log1p(silence)",
    "log1p(silence * n_reviews / (last_day - first_day + 180))",
    "log1p(last_day - first_day)",
    "log1p(n_reviews)",
    "IF(last_day IS NULL, 1, 0)",
    f"found_stars - {NEUTRAL_STARS}",
    f"IF(stars BETWEEN 1 AND 5, stars - {NEUTRAL_STARS}, 0)",
    "log1p(greatest(review_count, 0))",
    "IF(array_size(hours) > 0, 1, 0)",
)


def closed_business_scores(
    spark: SparkSession, source: Source, holdout_pattern: str = HOLDOUT_ID_PATTERN
) -> DataFrame:
    """Return every business with `closed_score`, its probability of having closed according to logistic regression."""
    dump = open_dump(spark, source)
    review_stats = (
        dump.current(
            REVIEW, "business_id", "stars", day=F.unix_date(parse_iso_date("date"))
        )
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg(F.when(is_valid_rating(), F.col("stars"))).alias("found_stars"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    held_out = F.col("business_id").rlike(holdout_pattern)
    listings = dump.current(
        BUSINESS,
        "business_id",
        "is_open",
        "stars",
        "review_count",
        "hours",
        held_out=held_out,
    )
    label = F.expr("IF(NOT held_out AND is_open IN (0, 1), 1D - is_open, NULL)")
    businesses, metrics = materialize_with_metrics(
        listings.join(review_stats, "business_id", "left").withColumn("label", label),
        examples=F.count("label"),
        closed=F.count_if(F.col("label") == 1),
    )
    if 0 < metrics["closed"] < metrics["examples"]:
        # Use the 99th percentile, not the maximum, so a few misdated reviews cannot make every business look inactive.
        reference_day = F.lit(
            businesses.agg(F.percentile_approx("last_day", 0.99)).first()[0]
        )
        features = [
            F.coalesce(F.expr(feature).cast("double"), F.lit(0.0))
            for feature in FEATURES
        ]
        with_inactivity = businesses.withColumn(
            "silence", F.greatest(reference_day - F.col("last_day"), F.lit(0))
        )
        examples = with_inactivity.dropna(subset="label").withColumn(
            "features", array_to_vector(F.array(*features))
        )
        model = LogisticRegression(
            regParam=0.005, maxIter=MAX_ITERATIONS, tol=1e-4
        ).fit(examples)
        warn_if_unconverged("model of closures", model.summary.totalIterations)
        log_odds = sum_of(
            feature * weight
            for feature, weight in zip(features, model.coefficients.tolist())
        )
        scored = with_inactivity.withColumn(
            "closed_score", logistic(log_odds + model.intercept)
        )
    else:
        scored = businesses.withColumn(
            "closed_score", F.lit((metrics["closed"] + 1) / (metrics["examples"] + 2))
        )
    return scored.select("business_id", "is_open", "held_out", "closed_score")
