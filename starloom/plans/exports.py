"""Export a dump in the formats that downstream teams need. A completed export is never overwritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import side_by_side
from starloom.filesystem import Location
from starloom.functions.columns import union_all
from starloom.functions.dates import parse_iso_date
from starloom.operators.joins import skew_join
from starloom.reports.census import filter_to_leading_city
from starloom.scratch import materialize, scratch_folder
from starloom.sources.dump import Source, open_dump
from starloom.sources.folders import write_once
from starloom.sources.json_lines import JsonFolders
from starloom.sources.tables import (
    BUSINESS,
    CHECKIN,
    DATASET,
    REVIEW,
    TIP,
    USER,
    TableSpec,
)

WIDE_COLUMNS = [
    *["review_id", "review_year", "business_id", "business_name", "city", "state"],
    *["user_id", "user_name", "stars", "text"],
]


def export_reviews_as_json(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export all review rows unchanged as JSON Lines, including null fields, and read them back."""
    folders = JsonFolders(_resolve_target(spark, target))
    folders.create(REVIEW, open_dump(spark, source).delivered(REVIEW))
    return folders.read(REVIEW)


def export_wide_reviews(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export reviews with business and author details as Parquet partitioned by year, and read them back."""
    dump = open_dump(spark, source)
    folder = _resolve_target(spark, target)
    reviews = dump.current(
        REVIEW,
        "line_no",
        "review_id",
        "business_id",
        "user_id",
        "stars",
        review_year=F.year(parse_iso_date("date")),
    )
    businesses = dump.current(
        BUSINESS, "business_id", "city", "state", business_name=F.col("name")
    )
    users = dump.current(USER, "user_id", user_name=F.col("name"))
    enriched = skew_join(
        skew_join(reviews, businesses, "business_id", "left"), users, "user_id", "left"
    )
    wide_reviews = dump.with_review_text(enriched).select(WIDE_COLUMNS)
    write_once(
        folder,
        lambda staging: wide_reviews.write.parquet(
            staging.path, partitionBy="review_year"
        ),
    )
    return (
        spark.read.schema(wide_reviews.schema).parquet(folder.path).select(WIDE_COLUMNS)
    )


def extract_leading_city(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the leading city's data to five JSON folders, and return row and id counts of the written tables.

    The extract contains the city's businesses, their reviews, tips and check-ins, and the review and tip authors.
    """
    dump = open_dump(spark, source)
    folders = JsonFolders(_resolve_target(spark, target))
    city_business_ids = materialize(
        filter_to_leading_city(dump.current(BUSINESS, "business_id", "city")).select(
            "business_id"
        )
    )

    def filter_to_city(df: DataFrame) -> DataFrame:
        return skew_join(df, city_business_ids, "business_id", "left_semi")

    def select_lines_to_export(spec: TableSpec) -> DataFrame:
        """Select the `line_no` of each row to export, using a narrow projection so text is shuffled only once."""
        if spec is not USER:
            return filter_to_city(dump.current(spec, "line_no", "business_id"))
        authors = union_all(
            filter_to_city(dump.current(table, "business_id", "user_id"))
            for table in (REVIEW, TIP)
        )
        return dump.current(USER, "line_no", "user_id").join(
            authors.select("user_id").distinct(), "user_id"
        )

    def export_table(spec: TableSpec) -> DataFrame:
        df = dump.delivered(spec)
        if spec is CHECKIN:
            selected = filter_to_city(df)
        else:
            selected = df.join(
                select_lines_to_export(spec).select("line_no"), "line_no", "left_semi"
            ).select(df.columns)
        folders.create(spec, selected)
        exported = folders.read(spec)
        return exported.select(
            F.lit(spec.dump_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            _count_distinct_ids(exported, "business_id").alias("n_businesses"),
            _count_distinct_ids(exported, "user_id").alias("n_users"),
        )

    return union_all(side_by_side(spark, export_table, DATASET))


def _count_distinct_ids(df: DataFrame, column: str) -> Column:
    return F.count_distinct(column) if column in df.columns else F.lit(0).cast("bigint")


def _resolve_target(spark: SparkSession, target: str | None) -> Location:
    return Location(spark, target or scratch_folder(spark, "export").path)
