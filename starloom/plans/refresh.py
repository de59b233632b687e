"""Refresh a loaded dataset atomically and compare the fan report before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import side_by_side
from starloom.functions.columns import union_all
from starloom.functions.ratings import LOW_RATING_COUNT
from starloom.operators.keys import ROW_NUMBER_COLUMN
from starloom.operators.sequences import with_window_columns, running_count
from starloom.plans.maintenance import apply_changes
from starloom.reports.fans import leading_city_ratings
from starloom.scratch import materialize
from starloom.sources.dump import Dump, Source, open_dump
from starloom.sources.editions import Edition, Editions
from starloom.sources.store import TableStore, scratch_store
from starloom.sources.tables import BUSINESS, NEXT_BUSINESS, REVIEW, REVIEW_CHANGE, USER


def refresh(store: TableStore, businesses: DataFrame, feed: DataFrame) -> Edition:
    """Replace the businesses and merge the review feed in a single edition. Already processed input is a no-op."""
    editions = Editions(store)
    digest = _content_digest(businesses, feed)
    if digest not in [edition.label for edition in editions.history()]:
        reviews = apply_changes(store.read(REVIEW), feed)
        # Loaded rows are numbered from zero, so reviews inserted by the feed get negative numbers to avoid collisions.
        synthetic_row_number = F.xxhash64("review_id").bitwiseOR(-(2**63))
        row_numbers = {
            name: F.coalesce(name, synthetic_row_number)
            for name in (ROW_NUMBER_COLUMN, "line_no")
            if name in reviews.columns
        }
        editions.publish(
            digest, {BUSINESS: businesses, REVIEW: reviews.withColumns(row_numbers)}
        )
    return next(edition for edition in editions.history() if edition.label == digest)


def refresh_dataset(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Refresh a dump's stored tables from its next businesses and change feed, and compare the fan rankings.

    Returns one row per leading city and fan, with their rank and average rating before and after the refresh.
    The metrics are null for a snapshot in which that city and fan do not appear.
    """
    store, dump = store or scratch_store(spark, any_type=True), open_dump(spark, source)
    side_by_side(
        spark,
        lambda spec: store.create(spec, dump.delivered(spec)),
        (BUSINESS, REVIEW, USER),
    )
    old, new = refresh(
        store, dump.delivered(NEXT_BUSINESS), dump.rows(REVIEW_CHANGE)
    ).open(spark)
    fans = union_all(
        _get_fan_ratings(snapshot).withColumn("is_new", F.lit(snapshot is new))
        for snapshot in (old, new)
    )
    sort_key = F.struct(
        (-F.col("avg_rating")).alias("mean"),
        (-F.col("count_ratings")).alias("count"),
        "user_id",
    )
    ranked = with_window_columns(
        materialize(fans.withColumn("standing", sort_key)),
        ["is_new"],
        ["standing"],
        rank=running_count(),
    )
    metrics = [
        F.max(F.when(F.col("is_new") == (prefix == "new"), value)).alias(
            f"{prefix}_{metric}"
        )
        for prefix in ("old", "new")
        for metric, value in (
            ("rank", F.col("rank").cast("int")),
            ("avg", F.col("avg_rating")),
        )
    ]
    return ranked.groupBy("city", "user_id").agg(*metrics)


def _get_fan_ratings(dump: Dump) -> DataFrame:
    tables = (
        dump.current(BUSINESS, "business_id", "city"),
        dump.rows(REVIEW),
        dump.current(USER, "user_id", "name"),
    )
    return leading_city_ratings(*tables).filter(
        F.col("count_ratings") > LOW_RATING_COUNT
    )


def _content_digest(*dfs: DataFrame) -> str:
    """Return a content fingerprint of the given DataFrames that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")
    return " ".join(
        "{}:{}".format(*df.agg(F.count("*"), F.sum(row_hash)).first()) for df in dfs
    )
