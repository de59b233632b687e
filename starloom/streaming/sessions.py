"""Sessionize the change feed: a session is a run of one user's changes with gaps of at most 30 minutes.

Spark's state store is keyed by user and day, so a micro-batch only touches the days it has changes for, however old
they are, and a hot user is spread over one key per day. A session that crosses midnight is stored as one fragment
per day, and the fragments are merged on read.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starloom.streaming.job import FeedJob
from starloom.streaming.live_tables import LiveTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Timestamps are represented as microseconds since this epoch.
EPOCH_EXPR = "TIMESTAMP_NTZ '0001-01-01'"
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
DAY_MICROS = 48 * SESSION_GAP_MICROS
DAY_COLUMNS = "user_id string, day bigint, pieces string"
SESSION_FRAGMENTS_TYPE = "array<struct<first: bigint, last: bigint, n_changes: bigint, businesses: array<string>>>"


class ReviewerSessions(FeedJob):
    """Maintains the sessions table. A late change may extend a session or merge two."""

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ) -> None:
        super().__init__(spark, folder, forget_after)
        self.days = LiveTable(
            self.folder / "sessions", DAY_COLUMNS, key=["user_id", "day"]
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        valid_changes = stream.dropna(subset=["user_id", "event_ts"])
        ts = f"timestampdiff(MICROSECOND, {EPOCH_EXPR}, event_ts)"
        spans = self.once_per_change(
            valid_changes, "user_id", "business_id", "event_ts"
        ).selectExpr(
            "user_id",
            f"{ts} DIV {DAY_MICROS} AS day",
            "business_id",
            f"{ts} AS first",
            f"{ts} AS last",
            "1L AS n",
        )
        by_day = spans.mapInPandas(_preaggregate_spans, spans.schema).groupBy(
            "user_id", "day"
        )
        timeout = GroupStateTimeout.NoTimeout
        updates = by_day.applyInPandasWithState(
            _merge_daily_sessions, DAY_COLUMNS, "pieces string", "append", timeout
        )
        return [updates.writeStream.foreachBatch(self.days.upsert)]

    def result(self) -> DataFrame:
        fragments = self.days.read().select(
            "user_id", F.inline(F.from_json("pieces", SESSION_FRAGMENTS_TYPE))
        )
        user_window = Window.partitionBy("user_id").orderBy("first")
        sessionized = (
            fragments.drop("businesses")
            .withColumn(
                "opens",
                F.col("first") > F.lag("last").over(user_window) + SESSION_GAP_MICROS,
            )
            .withColumn("sitting", F.count_if("opens").over(user_window))
        )
        exploded = fragments.select(
            "user_id",
            "first",
            F.posexplode_outer("businesses").alias("place", "business_id"),
        )
        by_session = exploded.join(sessionized, ["user_id", "first"]).groupBy(
            "user_id", "sitting"
        )
        return by_session.agg(
            F.expr(f"timestampadd(MICROSECOND, min(first), {EPOCH_EXPR}) AS first_ts"),
            F.expr(f"timestampadd(MICROSECOND, max(last), {EPOCH_EXPR}) AS last_ts"),
            F.expr("sum(IF(place > 0, 0, n_changes)) AS n_changes"),
            F.count_distinct("business_id").alias("n_businesses"),
        ).drop("sitting")


def _preaggregate_spans(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate by user, business and 30-minute slot before the shuffle; such changes always share a session."""
    for chunk in chunks:
        slots = chunk.assign(slot=chunk["first"] // SESSION_GAP_MICROS).groupby(
            [*chunk.columns[:3], "slot"], dropna=False
        )
        yield slots.agg({"first": "min", "last": "max", "n": "sum"}).reset_index()[
            chunk.columns
        ]


def _merge_daily_sessions(
    key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new spans into the session fragments of one user and day, and emit the fragments as JSON."""
    fragments = json.loads(state.get[0]) if state.exists else []
    for chunk in chunks:
        incoming = [
            {
                "first": first,
                "last": last,
                "n_changes": n,
                "businesses": [] if pd.isna(business_id) else [business_id],
            }
            for _, _, business_id, first, last, n in chunk.to_numpy()
        ]
        spans = sorted(fragments + incoming, key=lambda span: span["first"])
        fragments = []
        for span in spans:
            if (
                not fragments
                or span["first"] > fragments[-1]["last"] + SESSION_GAP_MICROS
            ):
                fragments.append(span | {"n_changes": 0, "businesses": set()})
            fragments[-1]["last"] = max(fragments[-1]["last"], span["last"])
            fragments[-1]["n_changes"] += span["n_changes"]
            fragments[-1]["businesses"].update(span["businesses"])
    state.update((json.dumps(fragments, default=sorted),))
    yield pd.DataFrame([(*key, *state.get)], columns=["user_id", "day", "pieces"])
