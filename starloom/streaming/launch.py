"""Registry of streaming jobs and their input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.dump import Dump
from starloom.sources.tables import (
    ARCHIVE,
    BUSINESS,
    REVIEW,
    REVIEW_CHANGE,
    USER,
    TableSpec,
)
from starloom.streaming.archives import ArchiveIngest, archive_stream
from starloom.streaming.feed import FeedLanding, HourlyCityActivity, LowRatingAlerts
from starloom.streaming.job import StreamingJob, table_stream
from starloom.streaming.sessions import ReviewerSessions
from starloom.streaming.standings import BusinessRatings, CityCensus, TopFans


@dataclass(frozen=True)
class StreamKind:
    """A job class, its streaming source table, and the static dump tables it is initialized with."""

    job_class: type[StreamingJob]
    arriving: TableSpec
    static: tuple[TableSpec, ...] = ()

    def job(
        self, spark: SparkSession, folder: str, dump: Dump | None = None
    ) -> StreamingJob:
        return self.job_class(
            spark, folder, *[dump.current(spec) for spec in self.static]
        )

    def stream(self, spark: SparkSession, folder: str) -> DataFrame:
        return (
            archive_stream(spark, folder)
            if self.arriving is ARCHIVE
            else table_stream(spark, folder, self.arriving)
        )


STREAMS = {
    "archive_ingest": StreamKind(ArchiveIngest, ARCHIVE),
    "feed_landing": StreamKind(FeedLanding, REVIEW_CHANGE),
    "business_ratings": StreamKind(BusinessRatings, REVIEW_CHANGE, (REVIEW,)),
    "city_census": StreamKind(CityCensus, BUSINESS),
    "top_fans": StreamKind(TopFans, REVIEW, (BUSINESS, USER)),
    "hourly_city_activity": StreamKind(HourlyCityActivity, REVIEW_CHANGE, (BUSINESS,)),
    "reviewer_sessions": StreamKind(ReviewerSessions, REVIEW_CHANGE),
    "low_rating_alerts": StreamKind(LowRatingAlerts, REVIEW_CHANGE),
}
