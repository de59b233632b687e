"""Document quality scoring based on line-level predictions.

A conditional random field (CRF) labels each line as good or bad, using its own features and the features and labels
of adjacent lines. A document's score is the length-weighted mean of its lines' marginal probabilities of being
good.

Lines inherit their document's label. A CRF trained on individual documents would learn that labels never change, so
the documents are concatenated in random order and the model is trained on segments that cross document
boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import per_text
from starloom.llm.crf import LinearChainCRF, fit_crf
from starloom.llm.line_features import N_FEATURES, Lines
from starloom.operators.ranking import take_ordered
from starloom.scratch import materialize

MAX_LINES = 200_000
# Clip features at this many standard deviations so that a single outlier cannot determine a line's label.
MAX_DEVIATION = 8


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over features standardised with `mean` and `spread`."""

    chain: LinearChainCRF
    mean: np.ndarray
    spread: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return a quality score from 0 to 1. Blank lines are ignored; null texts and texts without words score 0."""
        return per_text(self._scores, "double", text)

    def line_scores(self, text: Column | str = "text") -> Column:
        """Return the zero-based `line` number and the probability of being `good` for each non-blank line."""
        return per_text(
            self._line_scores, "array<struct<line: bigint, good: double>>", text
        )

    def _marginals(self, lines: Lines) -> np.ndarray:
        return self.chain.marginals(
            _standardise_with_bias(lines.features, self.mean, self.spread),
            lines.per_text,
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        weighted_sums = np.bincount(
            lines.owner, lines.length * self._marginals(lines), len(texts)
        )
        return pa.array(
            weighted_sums
            / np.maximum(np.bincount(lines.owner, lines.length, len(texts)), 1)
        )

    def _line_scores(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        return lines.listed(
            pa.StructArray.from_arrays(
                [lines.number, self._marginals(lines)], ["line", "good"]
            )
        )


def train_quality_model(
    examples: DataFrame, max_lines: int = MAX_LINES
) -> QualityModel:
    """Train a quality model on at most `max_lines` lines of `examples`, where `label` is 1 for good texts.

    Documents are sampled by text hash. With no examples, the model predicts probability 0.5 for every line.
    """
    features = per_text(_extract_feature_lists, "array<array<float>>")
    lines = examples.select(
        F.xxhash64("text").alias("draw"), "label", F.posexplode_outer(features)
    )
    sample = (
        materialize(take_ordered(lines, ["draw", "label", "pos"], max_lines))
        .dropna()
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in ("draw", "label", "pos")])
    feature_matrix = pc.list_flatten(sample["col"]).to_numpy().reshape(-1, N_FEATURES)
    mean = feature_matrix.sum(axis=0, dtype=np.float64) / max(len(feature_matrix), 1)
    scale = (
        np.sqrt(
            ((feature_matrix - mean) ** 2).sum(axis=0) / max(len(feature_matrix), 1)
        )
        + 0.05
    )
    crf = fit_crf(
        _standardise_with_bias(feature_matrix, mean, scale), sample["label"].to_numpy()
    )
    return QualityModel(crf, mean, scale)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts)
    return lines.listed(
        pa.ListArray.from_arrays(
            np.arange(len(lines.owner) + 1) * N_FEATURES, lines.features.ravel()
        )
    )


def _standardise_with_bias(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise and clip the features, then append a column of ones for the bias."""
    return np.column_stack(
        [
            np.clip((features - mean) / scale, -MAX_DEVIATION, MAX_DEVIATION),
            np.ones(len(features)),
        ]
    )
