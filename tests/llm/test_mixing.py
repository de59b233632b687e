"""Tests that source mixing selects documents that minimize each source's deviation from its target size."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.mixing import mix_sources, plan_mix
from starloom.llm.subset_sum import fit_budget
from tests.comparing import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, split_words


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name or "")),
            itertools.cycle((3, 1, 2)),
        )
    )
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            name: 2 * size
            for name, size in sizes.items()
            if name not in capped and scale * weights[name] > 2 * size
        }
        if not newly_capped:
            return {name: scale * weight for name, weight in weights.items()} | capped
        capped |= newly_capped


def min_subset_sum_error(sizes, target):
    reachable = 1
    for size in sizes:
        reachable |= reachable << size
    return min(
        abs(total - target)
        for total, bit in enumerate(reversed(f"{reachable:b}"))
        if bit == "1"
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=25), st.floats(0, 1))
def test_subset_sum_is_optimal(sizes, fraction):
    (lengths, counts), budget = np.unique(sizes, return_counts=True), int(
        fraction * sum(sizes)
    )
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min_subset_sum_error(
        sizes, budget
    )


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(20, 20_000, 7)
    counts = 10**12 // lengths**2
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(
        np.full(len(lengths), 1 / 3), abs=0.01
    )


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, make_edge_case_rows())).drop("identity").collect()


def test_targets_and_selection_match_brute_force(plan):
    sizes_by_source = defaultdict(list)
    for _, text, source in make_edge_case_rows():
        sizes_by_source[source].append(len(split_words(text)))
    targets = reference_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    assert sort_rows(row[:3] for row in plan) == sort_rows(
        (n, s, len(split_words(text))) for n, text, s in make_edge_case_rows()
    )
    for source, sizes in sizes_by_source.items():
        rows, (epochs, remainder) = [
            row for row in plan if row.source == source
        ], divmod(targets[source], sum(sizes) or 1)
        assert all(
            (row.source_size, row.target)
            == pytest.approx((sum(sizes), targets[source]))
            for row in rows
        )
        assert all(
            epochs <= row.copies <= min(epochs + 1, 2)
            and row.taken == row.copies * row.size
            for row in rows
        )
        assert abs(
            sum(row.taken for row in rows) - int(targets[source] + 0.5)
        ) == min_subset_sum_error(sizes, int(remainder + 0.5))


def test_mixed_row_counts_match_plan_regardless_of_row_order(
    spark, plan, many_tasks, capsys
):
    docs_df = documents(spark, make_edge_case_rows()[::-1])
    planned_counts = Counter()
    for row in plan:
        planned_counts[row[:3]] += row.copies
    mixed_df = mix_sources(docs_df)
    mixed_df.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        Counter(
            (row.doc_id, row.source, len(split_words(row.text)))
            for row in mixed_df.collect()
        )
        == +planned_counts
    )


def test_plan_respects_explicit_weights_and_seed(spark):
    docs_df = documents(
        spark,
        [(doc_id, "one two", ["a", "b", None][doc_id % 3]) for doc_id in range(120)],
    )
    plans = [
        plan_mix(docs_df, {"a": 1, None: 3}, budget=0.5, seed=seed) for seed in (1, 2)
    ]
    assert_rows(
        plans[0].groupBy("source").sum("taken"), [("a", 30), ("b", 0), (None, 90)]
    )
    assert collect_sorted_rows(
        plans[0].select("doc_id", "copies")
    ) != collect_sorted_rows(plans[1].select("doc_id", "copies"))
