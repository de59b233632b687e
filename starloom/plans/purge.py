"""Purge accounts from a store, including their reviews, tips and entries in other users' friend lists.

A purge deletes the fake reviews that identify the accounts. It therefore keeps a write-ahead ledger in the store's
folder, recording each step before applying it:

    _purges/banned/v.../   all user ids that were ever banned
    _purges/review/v.../   the rows of that table that one purge removes or changes, without their content
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.concurrency import side_by_side
from starloom.functions.columns import quoted_col, create_empty_df, union_all
from starloom.functions.sets import format_set
from starloom.operators.joins import skew_join
from starloom.sources.dump import LoadedDump, Source, open_dump
from starloom.sources.folders import VersionedTable, is_finished
from starloom.sources.store import TableStore, scratch_store
from starloom.sources.tables import REVIEW, TIP, USER, VERDICT, TableSpec

PURGED_TABLES = (REVIEW, TIP, USER)
MIN_FAKE_REVIEWS = 2
LEDGER_COLUMNS = "line_no bigint, user_id string, action string"

log = logging.getLogger(__name__)


class Purge:
    """Purges accounts from one store. Runs are idempotent, and an interrupted run is completed by the next."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self._ledger = store.folder / "_purges"
        self._banned = VersionedTable(self._ledger / "banned")

    def run(self, accounts: DataFrame) -> list[str]:
        """Purge the given `user_id`s and all previously banned ones.

        Table versions that this run wrote and then superseded are deleted. Older versions are not owned by this
        run, so their folders are returned and logged in a warning for their owner to delete.
        """
        banned = self._ban(accounts.select("user_id").dropna())
        side_by_side(
            self.store.spark, lambda spec: self._purge(spec, banned), PURGED_TABLES
        )
        stale_folders = [
            folder
            for spec in PURGED_TABLES
            for folder in self.store.erase_history(spec)
        ]
        if stale_folders:
            log.warning(
                "earlier versions may still hold purged rows; delete %s",
                ", ".join(stale_folders),
            )
        return stale_folders

    def touched(self, spec: TableSpec) -> DataFrame:
        """Return the `line_no`, `user_id` and `action` of rows affected by any purge; 'removed' overrides 'changed'."""
        spark = self.store.spark
        schema = StructType.fromDDL(LEDGER_COLUMNS)
        paths = [
            version.path
            for version in VersionedTable(self._ledger / spec.name).attempts()
            if is_finished(version)
        ]
        entries = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
        return entries.groupBy("line_no", "user_id").agg(
            F.max("action").alias("action")
        )

    def _ban(self, accounts: DataFrame) -> DataFrame:
        already_banned = (
            self._banned.read() if self._banned.current() else accounts.limit(0)
        )
        if (
            not self._banned.current()
            or not accounts.subtract(already_banned).isEmpty()
        ):
            self._banned.publish(
                lambda version: already_banned.union(accounts)
                .distinct()
                .write.parquet(version.path)
            )
        return self._banned.read()

    def _purge(self, spec: TableSpec, banned: DataFrame) -> None:
        df = self.store.read(spec)
        remaining = skew_join(df, banned, "user_id", "left_anti")
        actions = banned.selectExpr("user_id", "'removed' AS action")
        if spec is USER and "friends" in df.columns:
            friendships = remaining.select(
                "user_id", F.explode("friends").alias("friend")
            )
            banned_friends = skew_join(
                friendships, banned.toDF("friend"), "friend", "left_semi"
            ).groupBy("user_id")
            banned_friends = banned_friends.agg(
                F.collect_list("friend").alias("__lost")
            )
            friends = F.coalesce(F.array_except("friends", "__lost"), "friends")
            remaining = remaining.join(banned_friends, "user_id", "left").withColumn(
                "friends", friends
            )
            actions = actions.union(banned_friends.selectExpr("user_id", "'changed'"))
        affected = skew_join(
            _with_line_numbers(df, spec).select("line_no", "user_id"),
            actions,
            "user_id",
        )
        if not affected.isEmpty():
            VersionedTable(self._ledger / spec.name).publish(
                lambda version: affected.write.parquet(version.path)
            )
            self.store.rewrite(
                spec, remaining.select([quoted_col(name) for name in df.columns])
            )


def fake_accounts(reviews: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the `user_id`s with at least two reviews flagged as fake. Expects deduplicated reviews."""
    fake_reviews = reviews.join(
        verdicts.filter("verdict = 'fake'"), "review_id", "left_semi"
    )
    return (
        fake_reviews.groupBy("user_id")
        .count()
        .filter(F.col("count") >= MIN_FAKE_REVIEWS)
        .select("user_id")
    )


def purge_fake_accounts(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Store a dump's reviews, tips and users, then purge users with at least two reviews moderated as fake.

    The result lists each stored row as 'removed', 'changed' or 'kept', and includes `friends` for remaining users.
    """
    store, dump = store or scratch_store(spark), open_dump(spark, source)
    side_by_side(
        spark, lambda spec: store.create(spec, dump.delivered(spec)), PURGED_TABLES
    )
    purge = Purge(store)
    purge.run(
        fake_accounts(store.read(REVIEW), dump.current(VERDICT, "review_id", "verdict"))
    )

    def build_report(spec: TableSpec) -> DataFrame:
        friends = format_set("friends") if spec is USER else F.lit(None).cast("string")
        df = _with_line_numbers(store.read(spec), spec)
        affected = purge.touched(spec)
        remaining = df.select("line_no", "user_id", friends.alias("friends"))
        remaining = remaining.join(affected.drop("user_id"), "line_no", "left").fillna(
            {"action": "kept"}
        )
        report = union_all([remaining, affected.filter("action = 'removed'")])
        return report.select(
            F.lit(spec.dump_name).alias("table_name"),
            "line_no",
            "user_id",
            "action",
            "friends",
        )

    return union_all(map(build_report, PURGED_TABLES))


def _with_line_numbers(df: DataFrame, spec: TableSpec) -> DataFrame:
    return LoadedDump({spec.name: df}).rows(spec)
