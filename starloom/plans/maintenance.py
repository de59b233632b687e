"""Update stored tables from the change feed and the next dump.

Each merge writes a new table version, so an interrupted merge leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.operators.keys import get_latest_by_key
from starloom.operators.sequences import with_window_columns, lead_struct, running_count
from starloom.sources.dump import Source, open_dump
from starloom.sources.store import TableStore, enforce_unique_key, scratch_store
from starloom.sources.tables import (
    BUSINESS,
    CHANGE_ORDER,
    NEXT_BUSINESS,
    REVIEW,
    REVIEW_CHANGE,
    TableSpec,
)

CHANGED_COLUMNS = ("user_id", "business_id", "stars", "text")
REVIEW_VERSION = TableSpec(
    "review_version",
    "review_versions",
    ("change_id",),
    "change_id bigint, review_id string, version int, business_id string, stars bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
)


def latest_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest change for each review by event time, regardless of arrival order."""
    return get_latest_by_key(
        open_dump(spark, source).rows(REVIEW_CHANGE), REVIEW.key, CHANGE_ORDER
    )


def apply_changes(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a change feed into deduplicated reviews, setting `origin` to 'kept', 'updated' or 'inserted'.

    A change always overrides the stored row, so successive feeds must be applied in order; applying a feed is
    idempotent. Columns absent from the feed, such as votes, are preserved. Stored review text is not shuffled
    if the feed is small enough to broadcast, or if the table is bucketed.
    """
    latest = get_latest_by_key(feed, REVIEW.key, CHANGE_ORDER)
    changes = latest.select(
        "review_id", F.struct("op", *CHANGED_COLUMNS).alias("change")
    )
    if "origin" not in reviews.columns:
        reviews = reviews.withColumn("origin", F.lit("kept"))
    change, origin = F.col("change"), F.col("origin")
    updates = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in CHANGED_COLUMNS
    }
    updates["origin"] = (
        F.when(origin.isNull(), "inserted")
        .when(change.isNotNull() & (origin == "kept"), "updated")
        .otherwise(origin)
    )
    merged = union_all(
        [
            reviews.join(changes, "review_id", "left"),
            changes.join(reviews, "review_id", "left_anti"),
        ]
    )
    return (
        merged.filter(~change["op"].eqNullSafe("delete"))
        .withColumns(updates)
        .select(reviews.columns)
    )


def upsert(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `incoming` into `existing` by key, replacing matched rows entirely and keeping the columns of both."""
    return union_all([existing.join(incoming, list(key), "left_anti"), incoming])


def merge_review_feed(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Merge the change feed into the stored review table, creating the table if needed, and read it back."""
    store = store or scratch_store(spark)
    dump = open_dump(spark, source)
    store.create(REVIEW, dump.delivered(REVIEW))
    store.rewrite(REVIEW, apply_changes(store.read(REVIEW), dump.rows(REVIEW_CHANGE)))
    return store.read(REVIEW).select("review_id", *CHANGED_COLUMNS, "origin")


def upsert_next_dump(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Upsert the next dump's businesses, including any new columns, and read the table back.

    `action` indicates whether a business was 'inserted', 'replaced' or 'kept'. The store must allow any column type.
    """
    store = store or scratch_store(spark, any_type=True)
    dump = open_dump(spark, source)
    store.create(BUSINESS, dump.delivered(BUSINESS))
    existing = store.read(BUSINESS)
    incoming = enforce_unique_key(dump.delivered(NEXT_BUSINESS), BUSINESS)
    store.rewrite(BUSINESS, upsert(existing, incoming, BUSINESS.key))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        store.read(BUSINESS)
        .join(
            existing.select("business_id", F.lit(True).alias("old")),
            "business_id",
            "left",
        )
        .join(
            incoming.select("business_id", F.lit(True).alias("new")),
            "business_id",
            "left",
        )
        .select(
            *["business_id", "name", "city", "is_open", "review_count", "is_claimed"],
            *["services.delivery", "services.min_order", action.alias("action")],
        )
    )


def review_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 review history from a feed. Each version is valid until the review's next change."""
    is_upsert = F.col("op") != "delete"
    changes = feed.select(
        "change_id", "review_id", "op", "business_id", "stars", "event_ts"
    )
    changes = changes.dropna(subset=["review_id", "event_ts"]).distinct()
    versioned = with_window_columns(
        changes,
        REVIEW.key,
        CHANGE_ORDER,
        version=running_count(is_upsert),
        next=lead_struct("event_ts"),
    )
    return versioned.filter(is_upsert).select(
        "change_id",
        "review_id",
        F.col("version").cast("int"),
        "business_id",
        "stars",
        F.col("event_ts").alias("valid_from"),
        F.col("next.event_ts").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def review_version_history(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Store the feed's full review version history, which a keyed table would overwrite, and read it back."""
    store = store or scratch_store(spark, any_type=True)
    store.replace(
        REVIEW_VERSION, review_versions(open_dump(spark, source).rows(REVIEW_CHANGE))
    )
    return store.read(REVIEW_VERSION)
