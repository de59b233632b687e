"""Mix data sources according to target weights, with word-level precision.

Each source is repeated for as many full passes as fit in its target. To fill the remainder, its documents are
counted by exact size, a subset-sum solver (`subset_sum`) picks how many of each size to sample, and a seeded hash
picks which ones. The solver task only receives a source's counts, never its documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import text_or_empty
from starloom.llm.rows import identity, replicate_documents
from starloom.llm.subset_sum import fit_budget
from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.operators.sequences import with_window_columns, running_count
from starloom.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (3, 1, 2)
DEFAULT_BUDGET_RATIO = 1.5
MAX_PASSES = 2

Weights = Sequence[float] | Mapping[str | None, float]


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = DEFAULT_BUDGET_RATIO,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Return each row's word count (`size`), `source_size`, `target`, number of `copies` and words sampled (`taken`).

    The total budget is `budget` times the corpus word count. `weights` is either a mapping from source to weight
    (zero if unlisted) or a sequence cycled over the sources in code point order; null is its own source and sorts
    last. Targets are capped at `max_passes` times the source size, and the excess is redistributed by weight.

    Null texts and texts without words have size 0 and are only included in full passes. Duplicate rows count as
    separate documents. The result is deterministic for a given `seed`, regardless of row order or partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            identity(docs).alias("identity"),
            F.struct(
                F.isnull("source").alias("unnamed"),
                F.col("source").cast("string").alias("name"),
            ).alias("origin"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    size_counts, metrics = materialize_with_metrics(
        doc_sizes.groupBy("origin", "size").count(), classes=F.count("*")
    )
    sources = _compute_source_targets(size_counts, weights, budget, max_passes)

    def compute_quotas(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("size")
        sizes = counts["size"].to_numpy()
        quota = np.zeros(counts.num_rows, np.int64)
        rng = np.random.default_rng([seed, counts["rank"][0].as_py()])
        remainder = counts["rest"][0].as_py()
        quota[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts["count"].to_numpy()[sizes > 0], remainder, rng
        )
        return pa.table({"rank": counts["rank"], "size": sizes, "quota": quota})

    by_source = (
        skew_join(size_counts, sources, "origin")
        .select("rank", "rest", "size", "count")
        .groupBy("rank")
    )
    quotas = skew_join(
        by_source.applyInArrow(
            compute_quotas, "rank bigint, size bigint, quota bigint"
        ),
        sources,
        "rank",
    )
    hashed = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "identity"))
    numbered = with_window_columns(
        hashed, ["origin", "size"], ["draw", "identity"], number=running_count()
    )
    with_quotas = skew_join(
        numbered,
        broadcast_if_small(materialize(quotas), metrics["classes"]),
        ["origin", "size"],
    )
    output_exprs = [
        "passes + int(number <= quota) AS copies",
        "copies * size AS taken",
        "identity",
    ]
    return with_quotas.selectExpr(
        "identity.doc_id",
        "origin.name AS source",
        "size",
        "source_size",
        "target",
        *output_exprs,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = DEFAULT_BUDGET_RATIO,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset by replicating each document, with all its columns, according to `plan_mix`."""
    plan = plan_mix(docs, weights, budget, max_passes, seed)
    return replicate_documents(
        docs, plan.groupBy("identity").agg(F.sum("copies").alias("copies"))
    )


def _compute_source_targets(
    size_counts: DataFrame, weights: Weights, budget: float, max_passes: int
) -> DataFrame:
    """Compute a one-based `rank` and a word `target` per `origin`, split into full `passes` and a remainder (`rest`)."""
    source_sizes = size_counts.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    ranked = with_window_columns(
        source_sizes.withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["origin"],
        rank=running_count(),
    )
    sources = materialize(
        ranked.select(
            "origin", "rank", "source_size", _source_weight(weights).alias("weight")
        )
    )

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    cap = F.col("source_size") * max_passes
    words_per_weight = 0.0
    while True:
        is_below_cap = cap > F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_below_cap, 0).otherwise(cap)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(is_below_cap, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return (
        sources.withColumn("target", F.least(cap, F.col("weight") * words_per_weight))
        .withColumn(
            "passes", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("bigint(round(target)) - passes * source_size"))
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("origin.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
