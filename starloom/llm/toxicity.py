"""Toxicity classifier trained on labelled toxic texts and unlabelled texts. No negative labels are required.

A text's terms are its lowercased words and their stems. Spark computes each term's document frequency in the toxic
and unlabelled sets, and terms that are significantly more common in toxic texts are selected as features (cues). The
unlabelled texts are then hash-partitioned into shards. Each shard fits a positive-unlabelled classifier
(`pu_learning`) against the toxic texts, and their parameters are averaged. All unlabelled texts are used.

Features are binary, so a cue has the same weight regardless of its position or the length of the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    TokenizedTexts,
    find,
    hash_strings,
    map_text_chunks,
    per_text,
)
from starloom.llm.descent import sigmoid
from starloom.llm.labelled import MAX_LABELLED
from starloom.llm.pu_learning import SparseExamples, fit_classifier
from starloom.llm.rows import content_hash
from starloom.operators.ranking import take_ordered
from starloom.scratch import materialize_with_metrics

MAX_TERMS = 250_000
STEM_LENGTH = 5
TEXTS_PER_SHARD = 50_000
# Term extraction uses about 30 times as much memory as the input texts.
CHUNK_BYTES = 1 << 20
# Log-likelihood ratio thresholds for selecting a term as a cue, and for initialising its weight to FULL_WEIGHT.
LEAST_EVIDENCE, SURE_EVIDENCE = 3, 8
FULL_WEIGHT, START_BIAS = 3.8, -4.0
# Strength of the regularisation towards the initial weights, relative to the loss on toxic examples.
L2_PENALTY = 0.06


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier. `cues` holds the sorted term hashes, and `parameters` their weights followed by the bias."""

    cues: np.ndarray
    parameters: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, where 0.5 or more is toxic. Null and empty texts score like texts without cues."""
        return per_text(self._scores, "double", text, CHUNK_BYTES)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_indices, cue_indices, _ = _find_term_occurrences(texts, self.cues)
        return pa.array(
            sigmoid(
                SparseExamples(text_indices, cue_indices, np.ones(len(texts))).margins(
                    self.parameters
                )
            )
        )


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on the `text` column. `prior` is the fraction of unlabelled rows that are toxic.

    At most `max_toxic` toxic rows are sampled by hash, and their `max_terms` most frequent terms are candidate cues.
    If either input is empty, the model scores every text as 0.
    """
    fraction = max_toxic / max(toxic.count(), 1)
    hashed = toxic.select("text", F.pmod(content_hash(toxic), 1 << 40).alias("draw"))
    sample = take_ordered(
        hashed.filter(F.col("draw") < fraction * (1 << 40)), ["draw"], max_toxic
    )
    toxic, metrics = materialize_with_metrics(
        sample.repartition("draw"), texts=F.count("*")
    )
    n_toxic = metrics["texts"]
    n_unlabelled = unlabelled.count()
    if not (n_toxic and n_unlabelled and prior):
        return ToxicityModel(np.empty(0, np.uint64), np.array([-np.inf]))
    terms, toxic_counts = _collect_term_counts(
        take_ordered(
            _document_frequencies(toxic).filter("texts > 1"),
            ["-texts", "term"],
            max_terms,
        )
    )
    unlabelled_terms, unlabelled_counts = _collect_term_counts(
        _document_frequencies(unlabelled, terms)
    )
    expected_counts = np.zeros(len(terms))
    expected_counts[np.searchsorted(terms, unlabelled_terms)] = unlabelled_counts * (
        n_toxic / n_unlabelled
    )
    # Poisson log-likelihood ratio: the term occurs only in toxic texts, versus independently of toxicity.
    evidence = toxic_counts * np.log(1 / prior) - expected_counts * (1 / prior - 1)
    cues = terms[evidence > LEAST_EVIDENCE]
    evidence = evidence[evidence > LEAST_EVIDENCE]
    initial_parameters = np.append(
        FULL_WEIGHT * np.minimum(evidence / SURE_EVIDENCE, 1) ** 2, START_BIAS
    )

    cue_set = per_text(
        partial(_extract_cue_lists, cues), "array<bigint>", chunk_bytes=CHUNK_BYTES
    ).alias("cues")
    positives = _build_examples(toxic.groupBy(cue_set).count().toArrow())

    def fit_shard(cue_sets: pa.Table) -> pa.Table:
        parameters = fit_classifier(
            positives,
            _build_examples(cue_sets),
            prior,
            initial_parameters,
            L2_PENALTY * prior / n_toxic,
        )
        return pa.table({"place": np.arange(len(parameters)), "value": parameters})

    shard = F.pmod(
        content_hash(unlabelled), math.ceil(n_unlabelled / TEXTS_PER_SHARD)
    ).alias("shard")
    shards = (
        unlabelled.select(shard, cue_set)
        .groupBy("shard", "cues")
        .count()
        .groupBy("shard")
    )
    mean_parameters = (
        shards.applyInArrow(fit_shard, "place bigint, value double")
        .groupBy("place")
        .avg("value")
        .toArrow()
    )
    return ToxicityModel(cues, mean_parameters.sort_by("place").column(1).to_numpy())


def _document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Count the `texts` that contain each `term`, optionally restricted to `vocabulary`."""

    def count_terms(texts: pa.Array) -> pa.RecordBatch:
        _, term_indices, terms = _find_term_occurrences(texts, vocabulary)
        unique_indices, counts = np.unique(term_indices, return_counts=True)
        return pa.record_batch(
            {"term": terms[unique_indices].view(np.int64), "texts": counts}
        )

    partial_counts = map_text_chunks(
        docs, count_terms, "term bigint, texts bigint", CHUNK_BYTES
    )
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _collect_term_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    terms = table["term"].to_numpy().view(np.uint64)
    return np.sort(terms), table["texts"].to_numpy()[np.argsort(terms)]


def _build_examples(cue_sets: pa.Table) -> SparseExamples:
    """Build examples from sets of `cues` weighted by `count`, sorted to be independent of the input row order."""
    order = sorted(
        range(cue_sets.num_rows), key=cue_sets["cues"].to_pylist().__getitem__
    )
    cue_lists = cue_sets["cues"].take(order).combine_chunks()
    counts = cue_sets["count"].to_numpy()[order]
    return SparseExamples(
        pc.list_parent_indices(cue_lists).to_numpy(),
        cue_lists.flatten().to_numpy(),
        counts / counts.sum(),
    )


def _extract_cue_lists(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    text_indices, cue_indices, _ = _find_term_occurrences(texts, cues)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), cue_indices
    )


def _find_term_occurrences(
    texts: pa.Array, terms: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term index) pairs as two arrays, followed by the terms.

    `terms` must be sorted. If it is None, all terms in `texts` are used.
    """
    runs = TokenizedTexts.of(texts)
    words = TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(runs.distinct), r"[^\pL\pM\pN]+", " ")
    )
    stems = pc.utf8_slice_codeunits(words.distinct, 0, STEM_LENGTH).dictionary_encode()
    term_hashes = np.column_stack(
        [
            hash_strings(words.distinct),
            ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
        ]
    )
    terms = np.unique(term_hashes) if terms is None else terms
    found, term_indices = find(terms, term_hashes[words.index].ravel())

    terms_per_run = np.bincount(
        np.repeat(words.owner, 2)[found], minlength=len(runs.distinct)
    )
    counts = terms_per_run[runs.index]
    match_indices = np.repeat(
        np.cumsum(terms_per_run)[runs.index] - np.cumsum(counts), counts
    ) + np.arange(counts.sum())
    pairs = np.sort(np.repeat(runs.owner, counts) << 32 | term_indices[match_indices])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF, terms
