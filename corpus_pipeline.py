"""Pipeline from raw documents to packed training sequences: toxicity filter, exact and near dedup, mixing, packing.

Every stage takes the Spark session, the previous stage's output and the corpus directory. All but the last preserve
the input schema, including any extra columns. Null text is treated as empty, a null ID or source is treated as a
regular value, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.mixing import mix_sources
from starloom.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_layout,
    table,
    build_toxicity_model,
)
from starloom.llm.simhash import drop_near_duplicates
from starloom.scratch import IterationCheckpoint
from starloom.session import transient_shuffles


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the documents and labels in `sf_dir`."""
    return docs.filter(build_toxicity_model(spark, sf_dir).score() < TOXICITY_THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component of SimHash matches."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each document zero, one or two times."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment, with its sequence and offset. Repeated documents are packed separately."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    with transient_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
