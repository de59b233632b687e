"""Tests that the CRF matches brute-force enumeration and detects low-quality held-out documents and lines."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.functions.columns import create_small_df
from starloom.llm.crf import LinearChainCRF
from starloom.llm.labelled import sample_labelled_texts, resolve_majority_labels
from starloom.llm.quality import train_quality_model
from starloom.llm.queries import quality_scores, table
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose


def labelling_probabilities(model, features):
    padded = np.pad(features, ((1, 1), (0, 0)))
    emissions = [
        sum(padded[i + offset] @ model.weights[:, offset] for offset in range(3))
        for i in range(len(features))
    ]
    potentials = {
        labels: np.exp(
            np.dot(emissions, labels)
            + sum(model.transitions[pair] for pair in itertools.pairwise(labels))
        )
        for labels in itertools.product((0, 1), repeat=len(features))
    }
    return {
        labels: value / sum(potentials.values()) for labels, value in potentials.items()
    }


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    return (
        LinearChainCRF(rng.normal(size=(2, 3)), rng.normal(size=(2, 2))),
        rng.normal(size=(9, 2)),
        np.array([5, 0, 1, 3]),
    )


def test_marginals_match_enumeration(chains):
    model, features, lengths = chains
    expected = [
        sum(
            probability
            for labels, probability in labelling_probabilities(model, chain).items()
            if labels[position]
        )
        for chain in np.split(features, np.cumsum(lengths))
        for position in range(len(chain))
    ]
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_gradient_matches_finite_differences(chains):
    (model, features, lengths), labels = chains, np.array([1, 1, 0, 1, 0, 0, 0, 0, 1])

    def compute_loss():
        labelled_chains = zip(
            np.split(features, np.cumsum(lengths)), np.split(labels, np.cumsum(lengths))
        )
        return -sum(
            np.log(labelling_probabilities(model, chain)[tuple(chain_labels)])
            for chain, chain_labels in labelled_chains
        )

    gradient = model.gradient(features, labels, lengths)
    base_loss = compute_loss()
    for name, parameters in vars(model).items():
        for index in np.ndindex(parameters.shape):
            parameters[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                getattr(gradient, name)[index], abs=1e-4
            )
            parameters[index] -= 1e-6


def make_corrupted_text(rng):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(word.upper() + "!!" for word in prose(rng, 25).split())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            "\n".join(
                prose(rng, 25) if label else make_corrupted_text(rng) for _ in range(4)
            ),
            label,
        )
        for label in [1, 1, 0] * 40
    ]
    return train_quality_model(
        create_small_df(
            spark, [*rows, (None, 1), ("", 0), ("a", None)], "text string, label int"
        )
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(2)
    lines = [
        prose(rng, 25),
        prose(rng, 25),
        "",
        make_corrupted_text(rng),
        make_corrupted_text(rng),
        prose(rng, 25),
        prose(rng, 25),
    ]
    docs_df = documents(spark, [(1, "\n".join(lines), "s")])
    doc_score, line_scores = docs_df.select(model.score(), model.line_scores()).first()
    assert [(index, round(score)) for index, score in line_scores] == [
        (0, 1),
        (1, 1),
        (3, 0),
        (4, 0),
        (5, 1),
        (6, 1),
    ]
    assert doc_score == pytest.approx(
        sum(len(lines[index]) * score for index, score in line_scores)
        / sum(map(len, lines))
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = (
        documents(spark, make_edge_case_rows()).select("text", model.score()).collect()
    )
    score_by_text = dict(scored_rows)
    assert (
        len(scored_rows) == len(make_edge_case_rows())
        and score_by_text[None] == score_by_text[""] == 0
    )
    assert all(
        0 <= score <= 1 and score == pytest.approx(score_by_text[text])
        for text, score in scored_rows
    )


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = train_quality_model(
        create_small_df(spark, [], "text string, label int")
    )
    assert_rows(
        documents(spark, [(1, "a\nb", "s")]).select(untrained_model.score()), [(0.5,)]
    )


def test_labels_use_majority_vote_and_sample_size_is_capped(spark):
    rows = [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 1)]
    labels_df = resolve_majority_labels(
        create_small_df(spark, rows, "doc_id bigint, quality int"), "quality"
    )
    assert_rows(labels_df, [(1, 0), (2, 1), (4, 1)])
    assert (
        sample_labelled_texts(
            documents(spark, make_edge_case_rows()), labels_df, max_labelled=2
        ).count()
        == 2
    )


def test_held_out_accuracy(spark, large_sample):
    scores_df = (
        quality_scores(spark, large_sample)
        .join(table(spark, large_sample, "labels"), "doc_id")
        .filter("held_out")
    )
    positive_rate_by_label = dict(
        scores_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.05
