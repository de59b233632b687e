"""Convert a stream of keyed upserts into additive deltas.

Spark's state store holds the latest record per key, so a micro-batch only touches its own keys and never rescans
history. Keys are hashed into buckets of one state row each, because a Python call costs far more than a key does.

Spark sizes Arrow batches by row count only, although each row may carry a whole bucket's state. Worker memory is
therefore bounded only if batches are small and every touched bucket emits a row.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_COLUMNS = (
    "key string, version bigint, tiebreak bigint, group string, stars double"
)
KEYS_PER_BUCKET = 256
ROWS_PER_BATCH = 1_000
BATCHES_PER_CHUNK = 10


def compute_rating_deltas(records: DataFrame, num_buckets: int) -> DataFrame:
    """Return the signed deltas that a record stream applies to each `group`'s `count_ratings` and `sum_ratings`.

    Records have a `key`, a `group` and `stars`. The record with the highest (`version`, `tiebreak`) wins for each key,
    regardless of arrival order. Null stars are not counted, and records with a null key are dropped. `num_buckets`
    must never change, and should give about KEYS_PER_BUCKET keys per bucket. Start the stream with
    `small_arrow_batches` set to ROWS_PER_BATCH.
    """
    keyed = records.dropna(subset="key").to(StructType.fromDDL(RECORD_COLUMNS))
    latest = keyed.mapInPandas(_deduplicate_chunks, keyed.schema)
    by_bucket = latest.selectExpr(
        "*", f"pmod(xxhash64(key), {num_buckets}) AS bucket"
    ).groupBy("bucket")
    schema = "group string, stars double, sign bigint"
    timeout = GroupStateTimeout.NoTimeout
    deltas = by_bucket.applyInPandasWithState(
        _emit_signed_ratings, schema, "records string", "append", timeout
    )
    return deltas.where("sign != 0").selectExpr(
        "group", "sign AS count_ratings", "sign * stars AS sum_ratings"
    )


def _deduplicate_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest record per key in each chunk, so that a hot key shuffles only one row per chunk."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        records = pd.concat(chunk, ignore_index=True)
        yield records.sort_values(["version", "tiebreak"]).drop_duplicates(
            "key", keep="last"
        )


def _emit_signed_ratings(
    bucket: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit added ratings with sign 1 and retracted ones with sign -1, or one sign-0 row if a chunk has neither."""
    latest_by_key = json.loads(state.get[0]) if state.exists else {}
    for chunk in chunks:
        deltas = []
        for key, *incoming, _ in chunk.to_numpy():
            previous = latest_by_key.get(key)
            if previous is None or incoming[:2] > previous[:2]:
                latest_by_key[key], signed = incoming, ((incoming, 1), (previous, -1))
                deltas += [
                    (*record[2:], sign)
                    for record, sign in signed
                    if record and pd.notna(record[3])
                ]
        yield pd.DataFrame(deltas or [("", 0.0, 0)], columns=["group", "stars", "sign"])
    state.update((json.dumps(latest_by_key),))
