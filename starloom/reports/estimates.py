"""Approximate reports from bounded-size sketches. Every raw review row counts, so reviews need no deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.filesystem import Location
from starloom.functions.dates import parse_iso_date
from starloom.operators.joins import skew_join
from starloom.operators.ranking import take_ordered
from starloom.reports.census import CITY_RANK_ORDER, TOP_CITIES_LIMIT, count_by_city
from starloom.scratch import scratch_folder
from starloom.sources.dump import Source, open_dump
from starloom.sources.folders import write_once
from starloom.sources.tables import BUSINESS, REVIEW

# 2^14 registers or retained hashes per sketch, for a standard error below 1%.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# A key is hot if it accounts for more than 1 / HOT_KEY_DIVISOR of the rows.
HOT_KEY_DIVISOR = 1_000
# Partial sketches are first merged in this many buckets, so no single task has to merge all of them.
MERGE_BUCKETS = 512
MERGE_BUCKET_EXPR = f"pmod(spark_partition_id(), {MERGE_BUCKETS}) AS lane"


def approx_city_reviewers(
    spark: SparkSession, source: Source, sketch_path: str | None = None
) -> DataFrame:
    """Estimate distinct reviewers per non-null city and `period` (a year or 'all') using HyperLogLog.

    One sketch per city and year is written to `sketch_path`, and all results are computed from the stored sketches.
    """
    dump = open_dump(spark, source)
    sketch_dir = Location(spark, sketch_path or scratch_folder(spark, "sketches").path)
    reviews = (
        dump.rows(REVIEW)
        .select("business_id", "user_id", F.year(parse_iso_date("date")).alias("year"))
        .dropna()
    )
    merge_exprs = [
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("authors").alias("authors"),
    ]
    yearly_sketches = (
        skew_join(
            reviews,
            dump.current(BUSINESS, "business_id", "city").dropna(),
            "business_id",
        )
        .selectExpr("*", MERGE_BUCKET_EXPR)
        .groupBy("city", "year", "lane")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("authors"),
        )
        .groupBy("city", "year")
        .agg(*merge_exprs)
    )
    write_once(
        sketch_dir, lambda staging_dir: yearly_sketches.write.parquet(staging_dir.path)
    )
    return (
        spark.read.schema(yearly_sketches.schema)
        .parquet(sketch_dir.path)
        .withColumn(
            "period", F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
        )
        .groupBy("city", "period")
        .agg(*merge_exprs)
        .select(
            "city",
            "period",
            "n_rows",
            F.hll_sketch_estimate("authors").alias("approx_reviewers"),
        )
    )


def review_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute percentiles of review text length for each star value.

    Uses a histogram of lengths, whose size is bounded by the longest text, so the results are in fact exact.
    """
    stars_window = Window.partitionBy("stars")
    return (
        open_dump(spark, source)
        .rows(REVIEW)
        .filter("text IS NOT NULL")
        .groupBy("stars", F.length("text").cast("bigint").alias("approx_length"))
        .count()
        .withColumn("n_rows", F.sum("count").over(stars_window))
        .withColumn(
            "so_far", F.sum("count").over(stars_window.orderBy("approx_length"))
        )
        .withColumn("percentile", F.explode(F.lit(list(PERCENTILES))))
        .filter(
            "(so_far - count) * 100 < n_rows * percentile AND n_rows * percentile <= so_far * 100"
        )
        .select("stars", "percentile", "n_rows", "approx_length")
    )


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the businesses and users that account for more than 0.1% of reviews, in a single pass.

    Only frequent-items sketches are shuffled, never the raw keys. A sketch never undercounts, and with 10,000
    counters it overcounts by less than one row in 2,500.
    """
    n_counters = 10 * HOT_KEY_DIVISOR
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {2 * HOT_KEY_DIVISOR}) AS frequent"
    return (
        open_dump(spark, source)
        .rows(REVIEW)
        .unpivot([], ["business_id", "user_id"], "key_column", "key_value")
        .dropna()
        .selectExpr("*", MERGE_BUCKET_EXPR)
        .groupBy("key_column", "lane")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(key_value, {n_counters}) AS sketch"),
        )
        .groupBy("key_column")
        .agg(F.sum("n_rows").alias("n_rows"), F.expr(top_k_expr))
        .select(
            "key_column",
            F.inline("frequent").alias("key_value", "approx_rows"),
            "n_rows",
        )
        .filter(F.col("approx_rows") * HOT_KEY_DIVISOR > F.col("n_rows"))
    )


def approx_city_audience_overlap(
    spark: SparkSession, source: Source, n_cities: int = TOP_CITIES_LIMIT
) -> DataFrame:
    """Estimate reviewer union and intersection sizes for each pair of top non-null cities using theta sketches."""
    dump = open_dump(spark, source)
    businesses = dump.current(BUSINESS, "business_id", "city").dropna()
    top_cities = take_ordered(
        count_by_city(businesses), CITY_RANK_ORDER, n_cities
    ).select("city")
    reviews = dump.rows(REVIEW).select("business_id", "user_id").dropna()
    city_reviews = skew_join(
        reviews, businesses.join(F.broadcast(top_cities), "city"), "business_id"
    )
    sketches = (
        city_reviews.selectExpr(
            "city", "xxhash64(user_id) AS author", MERGE_BUCKET_EXPR
        )
        .unionByName(top_cities, allowMissingColumns=True)
        .groupBy("city", "lane")
        .agg(F.theta_sketch_agg("author", SKETCH_BITS).alias("authors"))
        .groupBy("city")
        .agg(F.theta_union_agg("authors", SKETCH_BITS).alias("authors"))
    )
    # Only `n_cities` sketches are collected and paired, regardless of the input size.
    city_pairs = (
        sketches.agg(
            F.sort_array(F.collect_list(F.struct("city", "authors"))).alias("cities")
        )
        .select("cities", F.posexplode("cities").alias("place", "a"))
        .select(
            "a", F.explode(F.slice("cities", F.col("place") + 2, n_cities)).alias("b")
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.authors", "b.authors", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.authors", "b.authors")
    )
    estimates = city_pairs.select(
        "a.city", "b.city", union_size, F.least(intersection_size, union_size)
    )
    return estimates.toDF("city_a", "city_b", "approx_union", "approx_shared")
