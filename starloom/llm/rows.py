"""Helpers for joining results computed on narrow projections back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import quoted_col
from starloom.operators.ranking import first_per_group

COPIES_PER_BLOCK = 10_000


def content_hash(docs: DataFrame) -> Column:
    """Hash all columns, regardless of their types."""
    other_cols = [quoted_col(name) for name in docs.columns if name != "text"]
    return F.xxhash64("text", F.isnull("text"), F.to_json(F.struct(*other_cols)))


def identity(docs: DataFrame) -> Column:
    """Return a compact row key shared only by exact duplicate rows. It sorts by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        content_hash(docs).alias("content"),
    )


def replicate_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Emit each distinct document `copies` times, joining to `copy_counts` on `identity`. Unmatched rows are dropped.

    The texts are shuffled only once, after map-side deduplication.
    """
    # Joining on the struct itself would add a cast and shuffle the texts a second time.
    join_keys = ["id", "content"]
    key_exprs = ["xxhash64(identity.doc_id) AS id", "identity.content"]
    keyed = docs.select(
        identity(docs).alias("identity"), F.struct("*").alias("row")
    ).selectExpr(*key_exprs, "row")
    matched = first_per_group(keyed, join_keys, join_keys).join(
        copy_counts.filter("copies > 0").selectExpr(*key_exprs, "copies"), join_keys
    )
    blocks = matched.selectExpr(
        "row", "copies", f"explode(sequence(1L, copies, {COPIES_PER_BLOCK})) AS first"
    )
    explode_expr = (
        f"explode(sequence(first, least(first + {COPIES_PER_BLOCK - 1}, copies)))"
    )
    return blocks.selectExpr("row", explode_expr).select("row.*")
