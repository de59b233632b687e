"""Baseline rating model: the global mean plus a user bias and a business bias (the offsets)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import zero_if_null
from starloom.functions.dates import parse_iso_date
from starloom.functions.ratings import (
    clip_rating,
    merge_rating_totals,
    is_valid_rating,
    mean_rating,
    rating_totals,
)
from starloom.models import NEUTRAL_STARS, TRAINING_END
from starloom.operators.equations import solve_linear_system
from starloom.operators.graphs import relabel_edges
from starloom.operators.joins import skew_join
from starloom.operators.network import ShardedGraph, to_bidirectional_edges
from starloom.scratch import materialize, materialize_with_metrics
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import REVIEW

RATING_TOTAL_COLUMNS = ("count_ratings", "sum_ratings")


def fit_offsets(
    ratings: DataFrame, penalty: float, max_error: float
) -> tuple[DataFrame, DataFrame, float]:
    """Return the `offset` and rating totals per `user_id`, the same per `business_id`, and the global mean rating.

    The offsets minimise the squared error with L2 regularisation of strength `penalty`. The normal equations are
    diagonally dominant by a margin of `penalty`, so every offset is within `max_error` stars of the exact solution
    once no residual exceeds `penalty * max_error`.
    """
    endpoints = [
        F.concat(F.lit("u"), "user_id").alias("a"),
        F.concat(F.lit("b"), "business_id").alias("b"),
    ]
    edges = materialize(ratings.groupBy(*endpoints).agg(*rating_totals()))
    # Assign numeric ids to users and businesses, so that solver iterations shuffle 8-byte integers instead of strings.
    totals, metrics = materialize_with_metrics(
        to_bidirectional_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(*merge_rating_totals())
        .withColumn("label", F.monotonically_increasing_id()),
        mean=F.sum("sum_ratings") / F.sum("count_ratings"),
    )
    indexed_edges = materialize(
        relabel_edges(edges, totals).selectExpr("a", "b", "count_ratings AS weight")
    )
    totals = totals.selectExpr("node AS id", "label AS node", *RATING_TOTAL_COLUMNS)
    mean = metrics["mean"] or NEUTRAL_STARS
    with ShardedGraph(to_bidirectional_edges(indexed_edges)) as graph:
        system = graph.nodes.join(totals, "node").withColumns(
            {
                "diagonal": F.col("degree") + penalty,
                "wanted": F.col("sum_ratings") - F.col("degree") * mean,
            }
        )
        offsets = solve_linear_system(
            graph, system, coupling=1.0, tolerance=penalty * max_error
        )
    fitted = totals.join(offsets, "node")
    users, businesses = (
        fitted.filter(F.col("id").startswith(key[0])).selectExpr(
            f"substr(id, 2) AS {key}", "x AS offset", *RATING_TOTAL_COLUMNS
        )
        for key in ("user_id", "business_id")
    )
    return users, businesses, mean


def debiased_business_ratings(
    spark: SparkSession, source: Source, penalty: float = 5, max_error: float = 5e-4
) -> DataFrame:
    """Return each business's raw mean rating and its `fair_rating`, which is adjusted for user bias."""
    ratings = (
        open_dump(spark, source)
        .current(REVIEW, "user_id", "business_id", "stars")
        .dropna()
        .filter(is_valid_rating())
    )
    _, businesses, mean = fit_offsets(ratings, penalty, max_error)
    fair_rating = (F.col("offset") + mean).alias("fair_rating")
    return businesses.select("business_id", "count_ratings", mean_rating(), fair_rating)


def predict_ratings(
    spark: SparkSession,
    source: Source,
    cutoff: datetime.date = TRAINING_END,
    penalty: float = 3,
    max_error: float = 0.05,
) -> DataFrame:
    """Predict each rating on or after `cutoff` from its user and business ids, training on earlier ratings.

    Ids not seen in training get an offset of zero.
    """
    ratings = open_dump(spark, source).current(
        REVIEW,
        "review_id",
        "user_id",
        "business_id",
        "stars",
        is_past=parse_iso_date("date") < cutoff,
    )
    ratings = materialize(ratings.dropna().filter(is_valid_rating()))
    users, businesses, mean = fit_offsets(ratings.filter("is_past"), penalty, max_error)
    test = ratings.filter("NOT is_past")
    for key, offsets in (("business_id", businesses), ("user_id", users)):
        test = skew_join(
            test, offsets.selectExpr(key, f"offset AS {key}_offset"), key, "left"
        )
    predicted = clip_rating(
        mean + zero_if_null("business_id_offset") + zero_if_null("user_id_offset")
    )
    return test.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        predicted.alias("predicted_stars"),
    )
