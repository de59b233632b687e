"""Reports on business counts by city. City names are matched exactly, and null forms its own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import create_small_df, union_all, zero_if_null
from starloom.functions.ratings import merge_rating_totals, mean_rating, rating_totals
from starloom.functions.text import normalise_name
from starloom.operators.joins import skew_join
from starloom.operators.ranking import take_ordered, top_n
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import BUSINESS, REVIEW

TOP_CITIES_LIMIT = 10
CITY_RANK_ORDER = ("-nr_businesses", "city")


def count_by_city(businesses: DataFrame) -> DataFrame:
    """Count rows with a non-null business id per city, as `nr_businesses`."""
    return businesses.groupBy("city").agg(F.expr("count(business_id) AS nr_businesses"))


def leader(businesses: DataFrame) -> DataFrame:
    """Return the single city with the most businesses, or no rows if the input is empty."""
    return take_ordered(count_by_city(businesses), CITY_RANK_ORDER, 1)


def filter_to_leading_city(businesses: DataFrame) -> DataFrame:
    """Filter to businesses in the top-ranked city. The result is empty if that city is null."""
    return businesses.filter(
        F.col("city") == leader(businesses).select("city").scalar()
    )


def census(businesses: DataFrame, n: int = TOP_CITIES_LIMIT) -> DataFrame:
    """Rank the top `n` cities by business count, adding the total number of cities as `n_cities`."""
    city_counts = count_by_city(businesses)
    return top_n(city_counts, CITY_RANK_ORDER, n).withColumn(
        "n_cities", city_counts.agg(F.count("*")).scalar()
    )


def city_census(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten cities with the most businesses, along with the total number of cities."""
    return census(_read_listings(spark, source))


def city_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct cities in the raw business file, including null."""
    return (
        open_dump(spark, source)
        .rows(BUSINESS)
        .select("city")
        .distinct()
        .agg(F.count("*").alias("n_cities"))
    )


def largest_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten cities with the most listings in the raw business file, without deduplicating ids."""
    return take_ordered(
        count_by_city(open_dump(spark, source).rows(BUSINESS)),
        CITY_RANK_ORDER,
        TOP_CITIES_LIMIT,
    )


def max_businesses(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the highest business count of any city (null if there are no businesses)."""
    return count_by_city(_read_listings(spark, source)).agg(
        F.max("nr_businesses").alias("max_nr")
    )


def top_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top-ranked city, which the fan report covers, and its business count."""
    return leader(_read_listings(spark, source))


def top_city_businesses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the businesses in the top-ranked city."""
    return filter_to_leading_city(_read_listings(spark, source))


def leading_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return all cities tied for the most businesses; `is_chosen` flags the one used by downstream reports."""
    businesses = _read_listings(spark, source)
    chosen_city = leader(businesses).select(F.struct("city", "nr_businesses")).scalar()
    return (
        count_by_city(businesses)
        .withColumn("chosen", chosen_city)
        .filter(F.col("nr_businesses") == F.col("chosen.nr_businesses"))
        .select(
            "city",
            "nr_businesses",
            F.col("city").eqNullSafe(F.col("chosen.city")).alias("is_chosen"),
        )
    )


def businesses_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count businesses per city before (`nr_businesses`) and after (`nr_stored`) deduplication by key."""
    dump = open_dump(spark, source)
    raw = dump.rows(BUSINESS).select("city", "business_id")
    deduplicated = _read_listings(spark, dump).withColumnRenamed(
        "business_id", "stored_id"
    )
    return (
        union_all([raw, deduplicated])
        .groupBy("city")
        .agg(
            F.count("business_id").alias("nr_businesses"),
            F.count("stored_id").alias("nr_stored"),
        )
    )


def city_spelling_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count businesses per normalised city name, ignoring case, accents, punctuation and spacing."""
    frequency_sort_key = F.when(
        F.col("city").isNotNull(), F.struct(-F.col("nr_businesses"), "city")
    )
    return (
        count_by_city(_read_listings(spark, source))
        .withColumn("city_key", normalise_name("city"))
        .groupBy("city_key")
        .agg(
            F.min_by("city", frequency_sort_key).alias("main_spelling"),
            F.count("city").alias("n_spellings"),
            F.sum("nr_businesses").alias("nr_businesses"),
        )
    )


def state_city_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up business, review and distinct reviewer counts and mean rating to 'city', 'state' and 'all' levels."""
    dump = open_dump(spark, source)
    businesses = dump.current(BUSINESS, "business_id", "state", "city")
    reviewer_totals = (
        skew_join(
            dump.current(REVIEW, "business_id", "user_id", "stars"),
            businesses,
            "business_id",
        )
        .groupBy("state", "city", "user_id")
        .agg(F.count("*").alias("n_reviews"), *rating_totals())
    )
    level = F.lit(["city", "state", "all"])[F.grouping("state") + F.grouping("city")]
    totals = (
        union_all([businesses, reviewer_totals])
        .rollup("state", "city")
        .agg(
            level.alias("level"),
            F.count("business_id").alias("nr_businesses"),
            F.sum("n_reviews").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_reviewers"),
            *merge_rating_totals(),
        )
    )
    # A rollup returns no rows for empty input, so add a placeholder row to always report the grand total.
    count_cols = ["nr_businesses", "n_reviews", "n_reviewers"]
    return (
        union_all([totals, create_small_df(spark, [("all",)], "level string")])
        .groupBy("level", "state", "city")
        .agg(
            *[zero_if_null(F.sum(name)).alias(name) for name in count_cols],
            *merge_rating_totals(),
        )
        .select("level", "state", "city", *count_cols, mean_rating())
    )


def _read_listings(spark: SparkSession, source: Source) -> DataFrame:
    return open_dump(spark, source).current(BUSINESS, "business_id", "city")
