"""An inverted trigram index over lowercased texts, built using only DataFrame operations.

Each posting is a bitmap over a block of 64 consecutive ids, so intersections and unions are bitwise, and even a
frequent trigram has at most one small row per block. Duplicate ids share a bit, which can only add false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import text_or_empty
from starloom.llm.trigram_query import AllOf, Query, trigrams_in
from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.scratch import materialize_with_metrics


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build a bitmap (`bits`) of the documents that contain each `trigram`, per `block` of ids.

    Write the result out to reuse it for later rules. If it is queried directly, Spark builds only the postings needed.
    """
    lowercased = _with_bitmap_positions(docs).select(
        "block", "bit", F.lower("text").cast("binary").alias("bytes")
    )
    starts = lowercased.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS start"
    )
    trigrams = starts.selectExpr(
        "block", "bit", "string(substring(bytes, start, 3)) AS trigram"
    )
    return trigrams.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bits"))


def with_candidate_flags(
    docs: DataFrame, postings: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    """Return each row's `doc_id`, `text` and `candidate`, an array flagging the queries that the row may match."""
    query_postings = postings.filter(
        F.col("trigram").isin(sorted(set().union(*map(trigrams_in, queries))))
    )
    blocks = query_postings.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias("held")
    )
    bitmaps = blocks.select(
        "block", F.array(*map(_candidate_bitmap, queries)).alias("admitted")
    )
    bitmaps, metrics = materialize_with_metrics(bitmaps, blocks=F.count("*"))
    joined = skew_join(
        _with_bitmap_positions(docs),
        broadcast_if_small(bitmaps, metrics["blocks"]),
        "block",
        "left",
    )
    flags = [
        (
            F.expr(f"coalesce(admitted[{index}] & bit != 0, false)")
            if trigrams_in(query)
            else F.lit(True)
        )
        for index, query in enumerate(queries)
    ]
    return joined.select("doc_id", "text", F.array(*flags).alias("candidate"))


def _with_bitmap_positions(docs: DataFrame) -> DataFrame:
    numeric_id = F.coalesce(F.col("doc_id").try_cast("bigint"), F.xxhash64("text"))
    numbered = docs.select(
        "doc_id", text_or_empty().alias("text"), numeric_id.alias("number")
    )
    return numbered.selectExpr(
        "doc_id", "text", "number >> 6 AS block", "1L << int(number & 63) AS bit"
    )


def _candidate_bitmap(query: Query) -> Column:
    """Return the bitmap of the documents in a block that satisfy `query`."""
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("held", F.lit(query)), F.lit(0))
    bitmaps = [
        _candidate_bitmap(part)
        for part in sorted(query.parts, key=lambda part: sorted(trigrams_in(part)))
    ]
    if isinstance(query, AllOf):
        return reduce(
            lambda left, right: left.bitwiseAND(right),
            bitmaps,
            F.lit(-1).cast("bigint"),
        )
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)
