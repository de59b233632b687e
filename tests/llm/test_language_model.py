"""Tests that the n-gram model matches a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import batches
from starloom.llm.language_model import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    load_language_model,
    train_language_model,
)
from starloom.llm.queries import language_scores
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, split_words


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + split_words(text) + ["end"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.counts = {
            order: Counter(gram for text in texts for gram in ngrams(text, order))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])
        self.discounts, self.after = {}, defaultdict(list)
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(*[count_of_counts[k] for k in (1, 2, 3, 4)]),
            )
            for gram, count in counts.items():
                self.after[gram[:-1]].append(count)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(gram[1:])
        context_counts = self.after[gram[:-1]]
        discounts = self.discounts[len(gram)]
        if not context_counts:
            return backoff_prob
        count, discount_mass = self.counts[len(gram)][gram], sum(
            discounts[min(count, 3)] for count in context_counts
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            context_counts
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 3000)
    rows = [
        (doc_id, text and text[:9000], source)
        for doc_id, text, source in make_edge_case_rows()
    ]
    train_texts = [text for _, text, _ in rows[::2]]
    reference = ReferenceLanguageModel(train_texts, order)
    word_counts = Counter(gram for text in train_texts for gram in ngrams(text, 1))
    model = train_language_model(documents(spark, rows[::2]), order)
    assert (model.train_tokens, model.vocabulary) == (
        word_counts.total(),
        len(word_counts),
    )
    scored_rows = model.score(documents(spark, rows)).collect()
    assert sort_rows(row[:3] for row in scored_rows) == sort_rows(rows)
    for row in scored_rows:
        tokens = ngrams(row.text, 1)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in word_counts for token in tokens),
        )
        base_score = sum(
            math.log10(
                (word_counts[token] + 1) / (word_counts.total() + len(word_counts) + 1)
            )
            for token in tokens
        )
        score = sum(
            math.log10(reference.probability(gram)) for gram in ngrams(row.text, order)
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-6
        )
        assert row.perplexity == pytest.approx(10 ** (-score / len(tokens)), rel=1e-5)


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceLanguageModel(
        [text for _, text, _ in make_edge_case_rows()[:60]], 3
    )
    for context in [
        ("start", "start"),
        (b"ban", b"ban"),
        (b"unheard", b"ban"),
        (b"unheard", b"of"),
    ]:
        assert sum(
            model.probability(context + word)
            for word in [*model.counts[1], ("unknown",)]
        ) == pytest.approx(1)


def test_estimate_discounts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(1, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows(), clashing=False)
    model = train_language_model(docs_df, 2, str(tmp_path))
    assert collect_sorted_rows(
        load_language_model(spark, str(tmp_path)).score(docs_df)
    ) == collect_sorted_rows(model.score(docs_df))
    with pytest.raises(FileExistsError):
        train_language_model(docs_df, 2, str(tmp_path))


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scored_df = train_language_model(documents(spark, []), 2).score(
        documents(spark, [(1, "a b", "s"), (2, None, "s")])
    )
    assert collect_sorted_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score")
    ) == [(1, 0, 0, 0), (3, 0, 0, 0)]


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample):
    held_out_df = language_scores(spark, sample).filter("held_out")
    assert (
        held_out_df.agg(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.9
    )
