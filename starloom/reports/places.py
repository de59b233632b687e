"""Geospatial reports based on business coordinates. Distances are great-circle distances in metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.functions.geo import (
    chord_to_arc,
    to_cartesian,
    arc_to_chord,
    has_valid_coordinates,
)
from starloom.functions.sets import to_sorted_set
from starloom.functions.text import name_key
from starloom.operators.joins import skew_join
from starloom.operators.spatial import (
    AXES,
    DENSE_CELL_THRESHOLD,
    cluster_by_distance,
    find_kinds_within_radius,
    summarize_neighbourhoods,
    patch,
)
from starloom.scratch import materialize
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import BUSINESS

# Category lists up to this length are expanded into all non-empty subsets for inclusion-exclusion counting.
SHORT_CATEGORY_LIST_LIMIT = 5


def nearby_competitors(
    spark: SparkSession,
    source: Source,
    metres: float = 500,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """For each business with valid coordinates, count nearby businesses that share a category and find the nearest.

    Pairs of businesses with short category lists are counted by inclusion-exclusion: add the matches on each
    category, subtract the matches on each pair of categories, and so on. Each count is independent of the rest of
    the list, so dense cells can be aggregated in bulk however varied their lists are. Long lists have too many
    subsets, so those businesses are matched per category and each pair is counted under its first shared category.
    For that check, `kind` holds the categories that precede the matched one.
    """
    locations = materialize(
        _read_business_locations(spark, source).select(
            "id", *AXES, to_sorted_set("categories").alias("categories")
        )
    )
    categorized = locations.filter("size(categories) > 0").withColumn(
        "is_long", F.size("categories") > SHORT_CATEGORY_LIST_LIMIT
    )
    subsets = categorized.filter("NOT is_long").selectExpr(
        "*", "explode(sequence(1, (1 << size(categories)) - 1)) AS bits"
    )
    subsets = subsets.selectExpr(
        "*", "filter(categories, (_, at) -> getbit(bits, at) = 1) AS shared"
    )
    subsets = subsets.withColumns(
        {"kind": F.slice("categories", 1, 0), "lane": F.lit("short")}
    )
    exploded = categorized.selectExpr(
        "*", "posexplode(categories) AS (place, category)"
    )
    exploded = exploded.selectExpr(
        "*", "array(category) AS shared", "slice(categories, 1, place) AS kind"
    )

    def build_join_input(long_list_tags: str, short_list_tags: str) -> DataFrame:
        tagged = exploded.withColumn(
            "lane",
            F.expr(
                f"explode(IF(is_long, array({long_list_tags}), array({short_list_tags})))"
            ),
        )
        return union_all([subsets, tagged]).select(
            "id", *AXES, "lane", "shared", "kind"
        )

    points = build_join_input("'from long', 'to long'", "'from long'")
    probes = build_join_input("'from long'", "'to long'").withColumnRenamed(
        "kind", "earlier"
    )
    probes = probes.withColumn("weight", F.expr("size(shared) % 2 * 2 - 1"))
    is_first_shared = F.expr(
        "size(earlier) = 0 OR size(kind) = 0 OR NOT arrays_overlap(earlier, kind)"
    )
    competitors = summarize_neighbourhoods(
        probes, points, arc_to_chord(metres), ["lane", "shared"], is_first_shared, crowd
    )
    return locations.join(competitors, "id", "left").select(
        F.col("id").alias("business_id"),
        F.coalesce(F.col("n_nearby") - 1, F.lit(0)).alias("n_competitors"),
        "nearest_id",
        chord_to_arc(F.col("distance")).alias("nearest_m"),
    )


def business_hotspots(
    spark: SparkSession,
    source: Source,
    metres: float = 150,
    min_neighbours: int = 5,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Cluster businesses with valid coordinates into hotspots with DBSCAN, labelling each 'core', 'border' or 'noise'.

    A hotspot's ID is its smallest core business ID. A border business is assigned the smallest hotspot ID in range.
    """
    radius = arc_to_chord(metres)
    points = _read_business_locations(spark, source).select(
        "id", *AXES, F.lit(0).alias("kind"), patch(radius).alias("patch")
    )
    points = materialize(
        skew_join(points, points.groupBy("patch").count(), "patch").drop("patch")
    )
    # Every point in a grid cell with more than `min_neighbours` points is core, so no distance check is needed.
    in_core_cell = F.col("count") > min_neighbours
    neighbour_counts = summarize_neighbourhoods(
        points.filter(~in_core_cell).select("id", *AXES), points, radius, crowd=crowd
    )
    is_core = in_core_cell | (F.col("n_nearby") > min_neighbours)
    points = materialize(
        points.join(neighbour_counts, "id", "left").select(
            "id", *AXES, is_core.alias("is_core")
        )
    )

    core_points = cluster_by_distance(points.filter("is_core"), radius, crowd=crowd)
    core_points = materialize(
        core_points.select("id", *AXES, F.col("group_id").alias("kind"))
    )
    non_core_points = points.filter("NOT is_core").select(
        F.col("id").alias("label"), *AXES
    )
    border_points = (
        find_kinds_within_radius(non_core_points, core_points, radius, crowd=crowd)
        .groupBy("label")
        .agg(F.min("kind").alias("kind"))
    )
    border_and_noise = non_core_points.join(border_points, "label", "left").selectExpr(
        "label", "IF(kind IS NULL, 'noise', 'border')", "kind"
    )
    return (
        core_points.select("id", F.lit("core"), "kind")
        .union(border_and_noise)
        .toDF("business_id", "role", "hotspot_id")
    )


def duplicate_listings(
    spark: SparkSession,
    source: Source,
    metres: float = 100,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Map each business to its place: the connected component of nearby listings with the same normalized name."""
    named_points = (
        _read_business_locations(spark, source)
        .select("id", *AXES, name_key("name").alias("name_key"))
        .dropna()
    )
    clusters = cluster_by_distance(
        named_points, arc_to_chord(metres), ["name_key"], crowd
    )
    business_ids = (
        open_dump(spark, source)
        .rows(BUSINESS)
        .select(F.col("business_id").alias("id"))
        .dropna()
    )
    return (
        union_all([clusters, business_ids])
        .groupBy("id")
        .agg(
            F.coalesce(F.min("group_id"), "id"),
            F.coalesce(F.max("group_size"), F.lit(1)),
        )
        .toDF("business_id", "place_id", "n_listings")
    )


def _read_business_locations(spark: SparkSession, source: Source) -> DataFrame:
    businesses = (
        open_dump(spark, source).current(BUSINESS).filter(has_valid_coordinates())
    )
    return businesses.select(
        F.col("business_id").alias("id"), *to_cartesian(), "name", "categories"
    )
