"""Event-time streaming jobs over the review change feed.

None of these jobs sets an event-time watermark, which would drop a change depending on what happened to arrive
before it. Where lateness matters, it is determined only by the change's own event and received timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.columns import union_all
from starloom.functions.ratings import (
    LOW_RATING_COUNT,
    merge_rating_totals,
    mean_rating,
    rating_totals,
)
from starloom.operators.joins import skew_join
from starloom.sources.tables import REVIEW_CHANGE
from starloom.streaming.job import FeedJob
from starloom.streaming.live_tables import LiveSums, LiveTable

COUNTED_OPS = {"create": "n_created", "edit": "n_edited", "delete": "n_deleted"}
HOURLY_COUNTS = ("n_changes", *COUNTED_OPS.values())
LOW_RATING = 2


def arrived_later_than(hours: int) -> Column:
    """Return whether a change was received strictly more than `hours` hours after its event time."""
    return F.expr(f"received_ts > event_ts + INTERVAL {hours} HOURS")


class FeedLanding(FeedJob):
    """Lands each change exactly once, partitioning valid changes by received date and quarantining the rest."""

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        is_invalid = (
            F.col("review_id").isNull()
            | F.col("event_ts").isNull()
            | ~F.col("op").isin(*COUNTED_OPS)
        )
        route = (
            F.when(is_invalid, "rejected")
            .when(arrived_later_than(1), "late")
            .otherwise("on_time")
        )
        routed = stream.withColumns(
            {"received_day": F.col("received_ts").cast("date"), "route": route}
        )
        accepted = self.once_per_change(
            routed.filter(~is_invalid), *routed.columns
        ).writeStream
        rejected = self.once_per_change(
            routed.filter(is_invalid), *routed.columns
        ).writeStream
        return [
            accepted.format("parquet")
            .partitionBy("received_day")
            .option("path", (self.folder / "landed").path),
            rejected.format("parquet").option(
                "path", (self.folder / "quarantine").path
            ),
        ]

    def result(self) -> DataFrame:
        """Return landed and quarantined changes; `route` is 'on_time', 'late' (by over an hour) or 'rejected'."""
        reader = self.spark.read.schema(
            f"{REVIEW_CHANGE.columns}, route string, received_day date"
        )
        return union_all(
            reader.parquet((self.folder / name).path)
            for name in ("landed", "quarantine")
        )


class HourlyCityActivity(FeedJob):
    """Counts changes per city and event-time hour, excluding those received more than a day late."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        forget_after: str | None = None,
    ) -> None:
        super().__init__(spark, folder, forget_after)
        self.businesses = self.keep(
            "businesses", businesses.select("business_id", "city")
        )
        count_fields = ", ".join(
            f"{name} bigint" for name in (*HOURLY_COUNTS, "count_ratings")
        )
        schema = (
            f"city string, hour_start timestamp_ntz, {count_fields}, sum_ratings double"
        )
        self.hours = LiveSums(self.folder / "hours", schema, ["city", "hour_start"])

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        accepted = self.once_per_change(
            stream.filter(~arrived_later_than(24)),
            "op",
            "business_id",
            "stars",
            "event_ts",
        )
        return [accepted.writeStream.foreachBatch(self._process)]

    def result(self) -> DataFrame:
        return self.hours.read().select(
            "city", "hour_start", *HOURLY_COUNTS, mean_rating().alias("avg_new_rating")
        )

    def _process(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert hourly totals, aggregating before the city join so a hot business joins only one row per hour."""
        by_business = (
            changes.withColumn("stars", F.when(F.col("op") == "create", F.col("stars")))
            .groupBy(
                "business_id",
                F.window("event_ts", "1 hour")["start"].alias("hour_start"),
            )
            .agg(
                F.count("*").alias("n_changes"),
                *[
                    F.count_if(F.col("op") == op).alias(name)
                    for op, name in COUNTED_OPS.items()
                ],
                *rating_totals(),
            )
        )
        by_city = skew_join(by_business, self.businesses, "business_id").groupBy(
            "city", "hour_start"
        )
        count_aggs = [F.sum(name).alias(name) for name in HOURLY_COUNTS]
        self.hours.upsert(by_city.agg(*count_aggs, *merge_rating_totals()), batch_id)


class LowRatingAlerts(FeedJob):
    """Flags businesses with more than five new ratings averaging 2 or less in a 24-hour window sliding by six hours.

    An alert is retracted if late data raises its window's mean above the threshold.
    """

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ) -> None:
        super().__init__(spark, folder, forget_after)
        schema = "business_id string, window_start timestamp_ntz, count_ratings bigint, avg_rating double"
        self.busy_windows = LiveTable(
            self.folder / "alerts", schema, ["business_id", "window_start"]
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        required_cols = ["business_id", "stars", "event_ts"]
        candidate_windows = (
            self.once_per_change(
                stream.filter(F.col("op") == "create").dropna(subset=required_cols),
                *required_cols,
            )
            .groupBy("business_id", F.window("event_ts", "24 hours", "6 hours"))
            .agg(*rating_totals())
            .filter(F.col("count_ratings") > LOW_RATING_COUNT)
            .select(
                "business_id",
                F.col("window.start").alias("window_start"),
                "count_ratings",
                mean_rating(),
            )
        )
        return [
            candidate_windows.writeStream.outputMode("update").foreachBatch(
                self.busy_windows.upsert
            )
        ]

    def result(self) -> DataFrame:
        return self.busy_windows.read().filter(F.col("avg_rating") <= LOW_RATING)
