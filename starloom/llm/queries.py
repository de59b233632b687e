"""Queries that run each operator with default settings on a folder of Parquet tables and return a narrow report.

The folder contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic) and `pages` (page_id, url,
html). Models are trained on a fixed split of the documents, leaving the `held_out` rows for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import text_or_empty
from starloom.llm.exact_dedup import mark_exact_duplicates
from starloom.llm.extraction import extract_main_text
from starloom.llm.labelled import sample_labelled_texts, resolve_majority_labels
from starloom.llm.language_model import train_language_model
from starloom.llm.mixing import plan_mix
from starloom.llm.packing import split_into_pieces, pack_pieces
from starloom.llm.quality import train_quality_model
from starloom.llm.secret_scan import BASE_RULES, find_secrets
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.toxicity import ToxicityModel, train_toxicity_model

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Load the majority-vote labels for the training split, which covers four fifths of the ids."""
    return resolve_majority_labels(
        table(spark, folder, "labels").filter(~in_fold(0, 5)), label_col
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model with documents labelled toxic as positives and all documents as the unlabelled set.

    The other labels are only used to estimate the class prior.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = load_training_labels(spark, folder, "toxic")
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    return train_toxicity_model(
        sample_labelled_texts(docs, labels.filter("label = 1")), docs, prior
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence assignment, with its token ids replaced by their CRC-32."""
    pieces = split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text with a trigram model trained on six sevenths of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the id retained among its exact duplicates and the SHA-256 digest of its text."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    marked = mark_exact_duplicates(
        table(spark, folder, "documents").select("doc_id", "text", digest),
        ["doc_id", "text_sha256"],
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from 0 to 1 and its `predicted` label (1 if good)."""
    docs = table(spark, folder, "documents")
    model = train_quality_model(
        sample_labelled_texts(docs, load_training_labels(spark, folder, "quality"))
    )
    return _predict_with_threshold(docs, model.score(), QUALITY_THRESHOLD)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint as 16 hex digits and the smallest id in its near-duplicate group."""
    return group_near_duplicates(table(spark, folder, "documents")).withColumn(
        "fingerprint", to_hex(F.col("fingerprint"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return packing_layout(table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's extracted main text and its length in code points."""
    pages = extract_main_text(
        table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 3, 1, 2."""
    plan = plan_mix(table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1 and its `predicted` label (1 if toxic)."""
    return _predict_with_threshold(
        table(spark, folder, "documents"),
        build_toxicity_model(spark, folder).score(),
        TOXICITY_THRESHOLD,
    )


def to_hex(number: Column) -> Column:
    """Format a bigint's 64 bits as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def _predict_with_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
