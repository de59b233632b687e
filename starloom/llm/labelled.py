"""Prepare labelled training data for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import take_ordered

MAX_LABELLED = 20_000


def resolve_majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id` by majority vote. Ties resolve to 1 and nulls are ignored."""
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Return `text` and `label` for up to `max_labelled` document IDs, sampled by hash.

    `labels` is the output of `resolve_majority_labels`. The sample is broadcast to avoid shuffling the texts.
    """
    sampled_labels = take_ordered(
        labels.withColumn("draw", F.xxhash64("doc_id")),
        ["draw", "doc_id"],
        max_labelled,
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
