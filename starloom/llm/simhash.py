"""Near-duplicate detection: transitively group documents with similar SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import per_text
from starloom.llm.gray_index import find_near_duplicate_edges
from starloom.llm.rows import identity, replicate_documents
from starloom.operators.graphs import connected_components, with_group_id_and_size
from starloom.operators.joins import skew_join
from starloom.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bitwise strict majority of its word shingles' XXH64 hashes, with A-Z lowercased.

    A text with fewer than `shingle_words` words is a single shingle. Null or blank texts have fingerprint zero.
    """
    return per_text(partial(_compute_fingerprints, shingle_words), "bigint", text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    `component_id` is null only if all ids in the component are null. Sharing an id does not by itself connect rows.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    grouped = skew_join(fingerprints, clusters.drop("identity"), "fingerprint")
    return grouped.selectExpr(
        "identity.doc_id", "fingerprint", "group_id.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, one with the smallest id, even if rows are identical."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return replicate_documents(
        docs,
        clusters.filter("identity = group_id").selectExpr("identity", "1L AS copies"),
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `identity` and `fingerprint`, and the minimum identity of each fingerprint and its group."""
    fingerprints = materialize(
        docs.select(identity(docs), simhash("text", shingle_words)).toDF(
            "identity", "fingerprint"
        )
    )
    min_identities = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("identity")
    )
    distinct, metrics = materialize_with_metrics(min_identities, count=F.count("*"))
    edges = materialize(
        find_near_duplicate_edges(distinct, metrics["count"], max_distance)
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return fingerprints, with_group_id_and_size(
        skew_join(distinct, labels, "fingerprint", "left"), "identity"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority = np.zeros((len(texts), 64), bool)
    for bits, text in zip(majority, texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
