"""Conjugate gradient solver for sparse linear systems on a graph, using one Spark pass per iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.operators.network import ShardedGraph
from starloom.scratch import IterationCheckpoint

MAX_STEPS = 1_000
STATIC_COLUMNS = ("node", "shards", "diagonal")
# These metrics give both the step size and the next search direction, avoiding a second pass per iteration.
SOLVER_METRICS = {
    "worst": "max(abs(residual))",
    "misfit": "sum(residual * residual / diagonal)",
    "curvature": "sum(direction * effect)",
    "overlap": "sum(residual * effect / diagonal)",
    "spread": "sum(effect * effect / diagonal)",
}


def solve_linear_system(
    graph: ShardedGraph, system: DataFrame, coupling: float, tolerance: float
) -> DataFrame:
    """Solve `diagonal * x + coupling * sum(weight * neighbour's x) = wanted` for the `x` of every `node`.

    `system` is `graph.nodes` with `diagonal` and the right-hand side `wanted`; its matrix must be symmetric and
    positive definite. The maximum absolute residual of the solution is at most `tolerance`.
    """
    state_cols = ["shards", "diagonal", "x", "residual", "direction"]
    aggregations = [
        *[F.max(name).alias(name) for name in state_cols],
        F.sum("effect").alias("effect"),
    ]
    metric_exprs = {name: F.expr(formula) for name, formula in SOLVER_METRICS.items()}
    checkpoint = IterationCheckpoint()
    state = system.selectExpr(
        *STATIC_COLUMNS,
        "0D AS x",
        "wanted AS residual",
        "wanted / diagonal AS direction",
    )
    for _ in range(MAX_STEPS):
        diag_terms = state.selectExpr("*", "diagonal * direction AS effect")
        messages = graph.send(state, "direction").selectExpr(
            "node", f"weight * direction * {coupling}D AS effect"
        )
        state = checkpoint.advance(
            union_all([diag_terms, messages]).groupBy("node").agg(*aggregations),
            **metric_exprs,
        )
        metrics = checkpoint.metrics
        if metrics["worst"] is None or metrics["worst"] <= tolerance:
            return state.select("node", "x")
        alpha = metrics["misfit"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["spread"] - 2 * metrics["overlap"])
            / metrics["misfit"]
        )
        residual_sql = f"(residual - effect * {alpha}D)"
        state = state.selectExpr(
            *STATIC_COLUMNS,
            f"x + direction * {alpha}D AS x",
            f"{residual_sql} AS residual",
            f"{residual_sql} / diagonal + direction * {beta}D AS direction",
        )
    raise ArithmeticError(
        f"the equations were not solved to within {tolerance} in {MAX_STEPS} steps"
    )
