"""Tests for the output of each pipeline stage, and for running the reports and pipeline on an empty corpus."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from starloom.llm import queries
from starloom.scratch import materialize
from tests.comparing import sort_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    split_words,
    write_corpus,
)

REPORTS = [
    *[
        queries.language_scores,
        queries.exact_copies,
        queries.quality_scores,
        queries.near_copies,
    ],
    *[
        queries.packed_pieces,
        queries.main_texts,
        queries.source_mix,
        queries.secret_spans,
        queries.toxicity_scores,
    ],
]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    # "grolk" is a made-up insult used as test data.
    toxic_rows = [
        (1000 + index, f"{prose(rng, 30)} grolk", "s1") for index in range(60)
    ]
    clean_rows = make_edge_case_rows() + [
        (2000 + index, prose(rng, 60), f"s{index % 5}") for index in range(200)
    ]
    labels = [
        (row[0], 1, int(row in toxic_rows)) for row in (toxic_rows + clean_rows)[::2]
    ]
    folder, docs_df, results = (
        write_corpus(tmp_path, toxic_rows + clean_rows, labels),
        documents(spark, toxic_rows + clean_rows),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        results.append([row[:3] for row in docs_df.collect()])
    non_toxic, exact_deduped, near_deduped, mixed, pieces = results

    assert sort_rows(non_toxic) == sort_rows(clean_rows)
    assert sorted(text or "" for _, text, _ in exact_deduped) == sorted(
        {text or "" for _, text, _ in clean_rows}
    )
    assert {row[0] for row in set(exact_deduped) - set(near_deduped)} == {
        202,
        204,
        2**63 - 1,
    }
    assert set(mixed) <= set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert sum(len(split_words(row[1])) for row in mixed) > 1.3 * sum(
        len(split_words(row[1])) for row in near_deduped
    )
    assert Counter(
        doc_id for doc_id, piece_index, _ in pieces if piece_index == 0
    ) == Counter(row[0] for row in mixed)


@pytest.mark.parametrize(
    "job", [*REPORTS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
