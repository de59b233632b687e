"""Tests that the toxicity model learns from positive and unlabelled data and generalizes to held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import toxicity
from starloom.llm.descent import sigmoid
from starloom.llm.pu_learning import SparseExamples, non_negative_risk
from starloom.llm.queries import table, toxicity_scores, load_training_labels
from starloom.llm.toxicity import train_toxicity_model
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, write_corpus

# Made-up insults used as test data.
INSULTS = ["grolk", "snivvet", "zärgel"]


def examples(matrix):
    return SparseExamples(*np.nonzero(matrix), np.full(len(matrix), 1 / len(matrix)))


def test_pu_risk_matches_supervised_risk_with_true_prior():
    rng = np.random.default_rng(0)
    features = rng.random((200, 5)) < 0.4
    is_positive = rng.random(200) < 0.2
    parameters = rng.normal(size=6)

    def compute_supervised_risk(weights):
        return sigmoid(
            np.where(is_positive, -1, 1) * (features @ weights[:-1] + weights[-1])
        ).mean()

    risk, gradient = non_negative_risk(
        examples(features[is_positive]),
        examples(features),
        is_positive.mean(),
        parameters,
    )
    assert risk == pytest.approx(compute_supervised_risk(parameters))
    finite_differences = [
        (compute_supervised_risk(parameters + 1e-7 * direction) - risk) / 1e-7
        for direction in np.eye(6)
    ]
    assert gradient == pytest.approx(finite_differences, abs=1e-6)


def test_non_negative_risk_does_not_reward_overfitting_positives():
    positives = examples(np.ones((4, 1)))
    unlabelled = examples(np.zeros((50, 1)))
    risk, gradient = non_negative_risk(
        positives, unlabelled, 0.3, np.array([8.0, -4.0])
    )
    assert risk == pytest.approx(0.3 * sigmoid(-4.0)) and gradient[0] > 0


def test_sharded_classifiers_detect_unlabelled_toxic_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_SHARD", 400)
    rng = random.Random(3)
    toxic_rows = [
        (1000 + n, f"{prose(rng, 20)} {rng.choice(INSULTS)} {prose(rng, 20)}", "s")
        for n in range(200)
    ]
    clean_rows = make_edge_case_rows() + [
        (2000 + n, prose(rng, 40), "s") for n in range(700)
    ]
    model = train_toxicity_model(
        documents(spark, toxic_rows[:70]),
        documents(spark, toxic_rows + clean_rows),
        prior=0.2,
    )
    toxic_rows += [
        (1, prose(rng, 30_000) + " grolk", "s"),
        (2, "Ban,ZÄRGEL!", "s"),
        (3, "“Snivvet”", "s"),
    ]
    scored_df = documents(spark, toxic_rows + clean_rows).select(
        "doc_id", model.score() >= 0.5, model.score().between(0, 1)
    )
    assert_rows(
        scored_df,
        [(row[0], True, True) for row in toxic_rows]
        + [(row[0], False, True) for row in clean_rows],
    )


@pytest.mark.parametrize("toxic", [[], [(1, None, None)]], ids=["none", "empty"])
def test_flags_nothing_without_toxic_training_text(spark, toxic):
    model = train_toxicity_model(
        documents(spark, toxic), documents(spark, make_edge_case_rows()), prior=0.1
    )
    assert (
        documents(spark, make_edge_case_rows()).filter(model.score() >= 0.5).isEmpty()
    )


def test_training_labels_exclude_held_out_documents(spark, tmp_path):
    # Only ID "6" has a CRC-32 divisible by five, so it is the only one held out.
    folder = write_corpus(tmp_path, [], [(doc_id, 1, 1) for doc_id in (0, 1, 6)])
    assert_rows(load_training_labels(spark, folder, "toxic"), [(0, 1), (1, 1)])


def test_held_out_accuracy(spark, large_sample):
    scores_df = (
        toxicity_scores(spark, large_sample)
        .join(table(spark, large_sample, "labels"), "doc_id")
        .filter("held_out")
    )
    positive_rate_by_label = dict(
        scores_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
