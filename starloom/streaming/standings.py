"""Incrementally maintain business ratings, the city census and the fan report as their source records change."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.functions.columns import union_all
from starloom.functions.ratings import merge_rating_totals, mean_rating
from starloom.operators.joins import skew_join
from starloom.operators.ranking import take_ordered
from starloom.reports.census import CITY_RANK_ORDER, filter_to_leading_city
from starloom.reports.fans import happiest, with_names
from starloom.session import SHUFFLE_PARTITIONS, small_arrow_batches
from starloom.sources.folders import VersionedTable
from starloom.streaming.differences import (
    KEYS_PER_BUCKET,
    ROWS_PER_BATCH,
    compute_rating_deltas,
)
from starloom.streaming.job import StreamingJob, file_stream
from starloom.streaming.live_tables import LiveSums

LINE_VERSION_EXPRS = ("line_no AS version", "0 AS tiebreak")
MIN_VERSION = -(2**63)
# Default sizing estimates, used when `expected_keys` is not given.
KEYS_PER_PARTITION, REVIEWS_PER_USER = 10_000, 10


class _RatingsJob(StreamingJob):
    """Base class for jobs that apply each micro-batch's `compute_rating_deltas` output to a `ratings` table.

    State buckets are sized for `expected_keys` on the first start. Far exceeding it only raises the cost per change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, expected_keys: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.expected_keys = expected_keys
        schema = "group string, count_ratings bigint, sum_ratings double"
        self._totals = LiveSums(self.folder / "totals", schema, ["group"])

    @abstractmethod
    def records(self, stream: DataFrame) -> DataFrame:
        """Convert the stream to the input schema of `compute_rating_deltas`."""

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        bucket_count_file = self.folder / "_buckets"
        if not bucket_count_file.exists():
            bucket_count_file.write_text(
                str((self.expected_keys or self._usual_keys()) // KEYS_PER_BUCKET + 1)
            )
        deltas = compute_rating_deltas(
            self.records(stream), int(bucket_count_file.read_text())
        )
        return [deltas.writeStream.foreachBatch(self._process)]

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        with small_arrow_batches(self.spark, ROWS_PER_BATCH):
            return super().start(stream, every, state_partitions)

    def ratings(self) -> DataFrame:
        """Return `count_ratings` and `sum_ratings` for each group with at least one rating."""
        return self._totals.read().filter(F.col("count_ratings") > 0)

    def _usual_keys(self) -> int:
        return KEYS_PER_PARTITION * int(self.spark.conf.get(SHUFFLE_PARTITIONS))

    def _process(self, deltas: DataFrame, batch_id: int) -> None:
        self._totals.upsert(
            deltas.groupBy("group").agg(*merge_rating_totals()), batch_id
        )


class BusinessRatings(_RatingsJob):
    """Maintains each business's rating from a feed that creates, edits, moves and deletes reviews.

    The first run bootstraps from the keyed `reviews` snapshot. Any change supersedes its review's snapshot row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reviews: DataFrame,
        expected_keys: int | None = None,
    ) -> None:
        super().__init__(spark, folder, expected_keys)
        self._start = self.keep(
            "reviews", reviews.select("review_id", "business_id", "stars")
        )

    def records(self, stream: DataFrame) -> DataFrame:
        snapshot = file_stream(self.spark, self._start.schema.toDDL()).parquet(
            (self.folder / "reviews").path
        )
        ts = f"coalesce(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', event_ts), {MIN_VERSION + 1})"
        version_exprs = [
            f"IF(op IS NULL, {MIN_VERSION}, {ts}) AS version",
            "coalesce(change_id, 0) AS tiebreak",
        ]
        rating_exprs = [
            "business_id AS group",
            "IF(op = 'delete', NULL, stars) AS stars",
        ]
        return union_all([snapshot, stream]).selectExpr(
            "review_id AS key", *version_exprs, *rating_exprs
        )

    def result(self) -> DataFrame:
        totals = self.ratings().filter(F.col("group").isNotNull())
        return totals.select(
            F.col("group").alias("business_id"), "count_ratings", mean_rating()
        )

    def _usual_keys(self) -> int:
        return super()._usual_keys() + 2 * self._start.count()


class CityCensus(_RatingsJob):
    """Maintains business counts per city and flags the leading city. Updates may move a business between cities."""

    def records(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "business_id AS key", *LINE_VERSION_EXPRS, "city AS group", "1 AS stars"
        )

    def result(self) -> DataFrame:
        counts = self.ratings().selectExpr(
            "group AS city", "count_ratings AS nr_businesses"
        )
        leading_city = take_ordered(counts, CITY_RANK_ORDER, 1).select("city").scalar()
        return counts.withColumn("is_leader", F.col("city").eqNullSafe(leading_city))


class TopFans(_RatingsJob):
    """Republishes the leading city's fan report after each micro-batch of reviews.

    Businesses and users are static: the first run snapshots the required data into the job's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        users: DataFrame,
        expected_keys: int | None = None,
    ) -> None:
        super().__init__(spark, folder, expected_keys)
        self.businesses = self.keep(
            "businesses",
            filter_to_leading_city(businesses.select("business_id", "city")),
        )
        self.users = self.keep("users", users.select("user_id", "name"))
        self.reports = VersionedTable(self.folder / "report")

    def records(self, stream: DataFrame) -> DataFrame:
        # Keep reviews from other cities too: they may supersede a version that was counted or that arrives late.
        reviews = stream.select(
            "review_id", "line_no", "user_id", "business_id", "stars"
        )
        return skew_join(reviews, self.businesses, "business_id", "left").selectExpr(
            "review_id AS key",
            *LINE_VERSION_EXPRS,
            "user_id AS group",
            "IF(city IS NULL, NULL, stars) AS stars",
        )

    def result(self) -> DataFrame:
        return self.reports.read() if self.reports.current() else self._report()

    def _process(self, deltas: DataFrame, batch_id: int) -> None:
        super()._process(deltas, batch_id)
        self.reports.publish(lambda version: self._report().write.parquet(version.path))

    def _usual_keys(self) -> int:
        return super()._usual_keys() + REVIEWS_PER_USER * self.users.count()

    def _report(self) -> DataFrame:
        city = self.businesses.select("city").limit(1).scalar()
        totals = (
            self.ratings()
            .withColumnRenamed("group", "user_id")
            .withColumn("city", city)
        )
        return happiest(with_names(totals, self.users))
