"""Probabilistic latent semantic analysis (Hofmann, 1999) of documents whose words are hashed into slots.

The slot-topic probability matrix covers only the slots in use, has a bounded size and is broadcast. In each EM
iteration, tasks fit their documents' topic mixtures, and Spark sums the expected mass per slot and topic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.models import MAX_ITERATIONS, SEED, warn_if_unconverged
from starloom.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence threshold for topics and mixtures, as the total variation distance between successive iterations.
TOLERANCE = 0.01
ENTRIES_PER_STEP = 500_000
# Mixtures are fitted by matrix multiplication over blocks of documents that fit in the CPU cache.
ENTRIES_PER_BLOCK = 25_000
# Maximum length ratio between the longest and shortest documents in a block.
BLOCK_LENGTH_RATIO = 1.25
# Added to every mass to avoid division by zero.
EPSILON = 1e-30


def fit_topics(entries: DataFrame, n_topics: int) -> tuple[DataFrame, DataFrame]:
    """Fit topics to (`document`, `slot`, `mass`) rows; return their `share` by document and `probability` by slot.

    Entries with the same document and slot are treated as their sum.
    """
    spark = entries.sparkSession
    grouped = entries.groupBy("document").agg(
        F.collect_list(F.struct("slot", "mass")).alias("entries")
    )
    documents = materialize(
        grouped.selectExpr(
            "document", "entries.slot AS slots", "entries.mass AS masses"
        )
    )
    slots = np.sort(
        documents.select(F.explode("slots")).distinct().toArrow().column(0).to_numpy()
    )
    topics = _normalise(
        np.random.default_rng(SEED).gamma(1.0, size=(len(slots), n_topics)), axis=0
    )
    names = [f"topic_{topic}" for topic in range(n_topics)]
    iterations = 0
    delta = np.inf
    while len(slots) and delta > TOLERANCE and iterations < MAX_ITERATIONS:
        model_bc = spark.sparkContext.broadcast((slots, topics))
        schema = ", ".join(["slot int", *[f"{name} double" for name in names]])
        sums = (
            documents.mapInArrow(
                partial(_accumulate_topic_masses, model_bc, names), schema
            )
            .groupBy("slot")
            .sum(*names)
        )
        new_topics = _normalise(
            np.column_stack(sums.toArrow().sort_by("slot").columns[1:]), axis=0
        )
        topics, iterations, delta = (
            new_topics,
            iterations + 1,
            np.abs(new_topics - topics).sum() / (2 * n_topics),
        )
        model_bc.destroy()
    warn_if_unconverged("topic model", iterations)
    infer_shares = partial(
        _infer_topic_shares, spark.sparkContext.broadcast((slots, topics))
    )
    shares = documents.mapInArrow(
        infer_shares, "document string, topic int, share double"
    )
    slot_probabilities = _unpivot_by_topic(
        "slot", pa.array(slots), "probability", topics
    )
    return shares, spark.createDataFrame(pa.Table.from_batches([slot_probabilities]))


def _accumulate_topic_masses(
    shared: Broadcast, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the expected mass per slot and topic over a partition's documents, yielding one row per slot."""
    slots, topics = shared.value
    sums = np.zeros(topics.shape[::-1])
    ratio_sums = np.zeros(len(slots))
    is_used = np.zeros(len(slots), bool)
    for batch in _rebatch_documents(batches):
        blocks = _build_padded_blocks(batch, slots)
        _, prev_mixtures = _fit_mixtures(topics, blocks)
        for rows, slot_indices, mass in blocks:
            mixture = prev_mixtures[rows]
            flat_indices = slot_indices.ravel()
            ratio = _mass_probability_ratios(
                topics.take(slot_indices, axis=0), mixture, mass
            )
            is_used[flat_indices] = True
            np.add.at(ratio_sums, flat_indices, ratio.ravel())
            for topic_sums, share in zip(sums, mixture.T):
                np.add.at(topic_sums, flat_indices, (ratio * share[:, None]).ravel())
    yield pa.record_batch(
        [slots[is_used], *(sums * topics.T + EPSILON * ratio_sums)[:, is_used]],
        ["slot", *names],
    )


def _infer_topic_shares(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slots, topics = shared.value
    for batch in _rebatch_documents(batches):
        mixture, _ = _fit_mixtures(topics, _build_padded_blocks(batch, slots))
        yield _unpivot_by_topic("document", batch["document"], "share", mixture)


def _rebatch_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ENTRIES_PER_STEP entries each, without splitting a document."""
    for batch in batches:
        sizes = batch["slots"].value_lengths().to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // ENTRIES_PER_STEP, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def _build_padded_blocks(batch: pa.RecordBatch, slots: np.ndarray) -> list[tuple]:
    """Bucket documents by length into blocks of (row indices, slot index matrix, mass matrix).

    Shorter documents are padded with zero-mass entries.
    """
    sizes = batch["slots"].value_lengths().to_numpy()
    mass = batch["masses"].flatten().to_numpy()
    slot_indices = (
        pc.index_in(batch["slots"].flatten(), pa.array(slots))
        .to_numpy()
        .astype(np.intp)
    )
    offsets = np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    bucket = np.log(sizes[order]) // np.log(BLOCK_LENGTH_RATIO)
    chunk = np.cumsum(sizes[order]) // ENTRIES_PER_BLOCK
    blocks = []
    for rows in np.split(order, np.flatnonzero(np.diff(bucket + chunk)) + 1):
        columns = np.arange(sizes[rows[-1]])
        valid_mask = columns < sizes[rows, None]
        entry_indices = offsets[rows, None] + columns * valid_mask
        blocks.append(
            (rows, slot_indices[entry_indices], mass[entry_indices] * valid_mask)
        )
    return blocks


def _fit_mixtures(
    topics: np.ndarray, blocks: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the converged topic mixtures and their values before the slowest document's final iteration."""
    mixtures = _normalise(
        np.ones((sum(len(rows) for rows, _, _ in blocks), topics.shape[1])), axis=1
    )
    previous = mixtures.copy()
    steps = np.zeros(len(mixtures), int)
    for rows, slot_indices, mass in blocks:
        likelihood = topics.take(slot_indices, axis=0)
        active = np.ones(len(rows), bool)
        while len(rows):
            mixture = mixtures[rows]
            ratio = _mass_probability_ratios(likelihood, mixture, mass)
            topic_mass = mixture * (ratio[:, None] @ likelihood)[
                :, 0
            ] + EPSILON * ratio.sum(axis=1, keepdims=True)
            delta = (_normalise(topic_mass, axis=1) - mixture) * active[:, None]
            previous[rows[active]], mixtures[rows], steps[rows] = (
                mixture[active],
                mixture + delta,
                steps[rows] + active,
            )
            active = np.abs(delta).sum(axis=1) > 2 * TOLERANCE
            # Dropping converged documents copies the arrays, so wait until at least half have converged.
            if 2 * np.count_nonzero(active) <= len(rows):
                rows, likelihood, mass, active = (
                    rows[active],
                    likelihood[active],
                    mass[active],
                    active[active],
                )
    return mixtures, np.where((steps == steps.max())[:, None], previous, mixtures)


def _mass_probability_ratios(
    likelihood: np.ndarray, mixture: np.ndarray, mass: np.ndarray
) -> np.ndarray:
    """Divide each entry's mass by its probability under the document's topic mixture."""
    return mass / (
        (likelihood @ mixture[:, :, None])[:, :, 0] + EPSILON * mixture.shape[1]
    )


def _unpivot_by_topic(
    key_col: str, keys: pa.Array, value_col: str, matrix: np.ndarray
) -> pa.RecordBatch:
    row, topic = np.indices(matrix.shape, np.int32).reshape(2, -1)
    return pa.record_batch(
        {key_col: keys.take(row), "topic": topic, value_col: matrix.ravel()}
    )


def _normalise(masses: np.ndarray, axis: int) -> np.ndarray:
    smoothed = masses + EPSILON
    return smoothed / smoothed.sum(axis=axis, keepdims=True)
