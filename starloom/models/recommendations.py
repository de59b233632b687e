"""Recommend businesses by time-decayed popularity in the cities where a user is active."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_iso_date
from starloom.functions.text import name_key
from starloom.models import TRAINING_END
from starloom.operators.joins import skew_join
from starloom.operators.ranking import top_n_per_group, explode_positions
from starloom.operators.sequences import with_window_columns, running_count
from starloom.scratch import materialize
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import BUSINESS, REVIEW

HALF_LIFE_DAYS = 365
# Weight of a visit before decay. Weights are integers, so that their sums do not depend on row order.
FRESH_VISIT = 100_000
# Sentinel key for the global ranking. It cannot collide with a city key.
ALL_LOCATIONS = "*"


def recommend_businesses(
    spark: SparkSession,
    source: Source,
    cutoff: datetime.date = TRAINING_END,
    n: int = 10,
) -> DataFrame:
    """For every user with reviews before `cutoff`, recommend the top `n` businesses they had not yet reviewed.

    Businesses are ranked per city and globally by time-decayed reviewer count. A business scores its share of a
    ranking's popularity times the user's visits to that city. To avoid a cross join, candidates are limited to each
    ranking's top `n`, plus one per business in it that the user has reviewed, which leaves `n` after filtering.
    """
    dump = open_dump(spark, source)
    reviews = dump.current(
        REVIEW, "user_id", "business_id", day=parse_iso_date("date")
    ).dropna()
    half_lives = F.datediff(F.lit(cutoff), F.max("day")) / HALF_LIFE_DAYS
    recency = F.ceil(FRESH_VISIT * F.pow(0.5, half_lives)).alias("recency")
    visits = (
        reviews.filter(F.col("day") < cutoff)
        .groupBy("user_id", "business_id")
        .agg(recency)
    )
    visits = materialize(
        skew_join(
            visits,
            dump.current(BUSINESS, "business_id", town=name_key("city")),
            "business_id",
        )
    )
    location_visits = visits.withColumn(
        "chart", F.explode(F.array("town", F.lit(ALL_LOCATIONS)))
    ).dropna(subset="chart")

    popularity = location_visits.groupBy("chart", "business_id").agg(
        F.sum("recency").alias("popularity")
    )
    with_sort_key = popularity.withColumn("obscurity", -F.col("popularity"))
    rankings = with_window_columns(
        with_sort_key, ["chart"], ["obscurity", "business_id"], place=running_count()
    )
    location_totals = location_visits.groupBy("chart").agg(
        (F.sum("recency") + FRESH_VISIT).alias("chart_size")
    )

    is_global = F.col("chart") == ALL_LOCATIONS
    affinities = location_visits.groupBy("user_id", "chart").agg(
        F.count("*").alias("known")
    )
    affinities = skew_join(affinities, location_totals, "chart").select(
        "user_id",
        "chart",
        (F.when(is_global, 1).otherwise(F.col("known")) / F.col("chart_size")).alias(
            "affinity"
        ),
        (F.col("known") + n).alias("needed"),
    )
    scored = (
        skew_join(explode_positions(affinities, "needed"), rankings, ["chart", "place"])
        .groupBy("user_id", "business_id")
        .agg(F.sum(F.col("affinity") * F.col("popularity")).alias("score"))
        .join(visits, ["user_id", "business_id"], "left_anti")
    )
    ranked = top_n_per_group(scored, ["user_id"], ["-score", "business_id"], n)
    return ranked.select("user_id", "rank", "business_id")
