"""Reports on check-in times, parsed from arrays of entries such as 'Fri-18:4'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.week import (
    parse_checkin_count,
    parse_checkin_hour,
    is_checkin_entry,
    open_hours,
)
from starloom.operators.joins import skew_join
from starloom.sources.dump import Dump, Source, open_dump
from starloom.sources.tables import BUSINESS, CHECKIN


def explode_checkins(dump: Dump, businesses: DataFrame | None = None) -> DataFrame:
    """Return one row per valid entry, with `week_hour` and `n_checkins`, deduplicating within each array.

    If given, `businesses` is inner-joined before the explode, so the join shuffles arrays rather than entries.
    """
    checkins = dump.rows(CHECKIN)
    entry = F.col("entry")
    if businesses is not None:
        checkins = skew_join(checkins, businesses, "business_id")
    return (
        checkins.select(
            *checkins.drop("time").columns,
            F.explode(F.array_distinct("time")).alias("entry"),
        )
        .filter(is_checkin_entry(entry))
        .withColumns(
            {
                "week_hour": parse_checkin_hour(entry),
                "n_checkins": parse_checkin_count(entry),
            }
        )
        .drop("entry")
    )


def checkin_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Count check-ins by city, weekday (1 is Monday) and hour, with their share of the city's total."""
    dump = open_dump(spark, source)
    return (
        explode_checkins(dump, dump.current(BUSINESS, "business_id", "city"))
        .groupBy("city", "week_hour")
        .agg(F.sum("n_checkins").alias("n_checkins"))
        .filter(F.col("n_checkins") > 0)
        .select(
            "city",
            (F.floor(F.col("week_hour") / 24) + 1).cast("int").alias("weekday"),
            F.pmod("week_hour", 24).alias("hour"),
            "n_checkins",
            (
                F.col("n_checkins")
                / F.sum("n_checkins").over(Window.partitionBy("city"))
            ).alias("share"),
        )
    )


def checkins_outside_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and out-of-hours check-ins, at hourly granularity, for each business that lists opening hours."""
    dump = open_dump(spark, source)
    businesses = dump.current(
        BUSINESS, "business_id", open_hours=open_hours("hours")
    ).filter(F.size("open_hours") > 0)
    outside_count = F.when(
        F.array_contains("open_hours", F.col("week_hour")), 0
    ).otherwise(F.col("n_checkins"))
    return (
        explode_checkins(dump, businesses)
        .groupBy("business_id")
        .agg(
            F.sum("n_checkins").alias("n_checkins"),
            F.sum(outside_count).alias("n_outside"),
        )
    )
