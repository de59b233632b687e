"""Modularity-based community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.operators.graphs import relabel_edges
from starloom.operators.joins import skew_join
from starloom.operators.network import ShardedGraph, to_bidirectional_edges
from starloom.scratch import IterationCheckpoint, materialize

# Move only a subset of nodes per sweep; otherwise neighbours would swap communities indefinitely.
NODE_MOVE_PERCENT = 65
MIN_GAIN = 0.02
MAX_SWEEPS = 200

log = logging.getLogger(__name__)


def find_communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return the community `label` of each `node` in the edges (`a`, `b`).

    Each sweep moves nodes to the neighbouring community with the highest modularity gain, until the total estimated
    gain of their best moves is at most `min_gain`. Each community is then contracted into one node, and the process
    repeats until a level yields no further gain. Labels propagate only along edges.
    """
    edges = edges.selectExpr("a", "b", "1L AS weight")
    levels = []
    improved = True
    while improved:
        if levels:
            edges = materialize(
                relabel_edges(edges, levels[-1])
                .groupBy("a", "b")
                .agg(F.sum("weight").alias("weight"))
            )
        with ShardedGraph(to_bidirectional_edges(edges)) as graph:
            labels, improved = _move_nodes(graph, min_gain)
        levels.append(labels)
    result = levels.pop()
    for labels in reversed(levels):
        result = skew_join(
            labels.toDF("node", "merged"), result.toDF("merged", "label"), "merged"
        ).drop("merged")
    return result


def _move_nodes(graph: ShardedGraph, min_gain: float) -> tuple[DataFrame, bool]:
    """Run the local moving phase for one level. Return its labels and whether to try another level."""
    checkpoint = IterationCheckpoint()
    nodes = graph.nodes.selectExpr("*", "node AS label")
    for sweep in range(MAX_SWEEPS):
        label_sql = f"IF(pmod(hash(node, {sweep}), 100) < {NODE_MOVE_PERCENT}, preferred, label) AS label"
        updated_nodes = _find_best_moves(graph, nodes).selectExpr(
            *graph.nodes.columns, label_sql, "promise"
        )
        nodes = checkpoint.advance(updated_nodes, promise=F.sum("promise")).drop(
            "promise"
        )
        if 2 * (checkpoint.metrics["promise"] or 0) <= min_gain * graph.total_weight:
            return nodes.select("node", "label"), sweep > 0
    log.warning("the communities have not settled in %d sweeps", MAX_SWEEPS)
    return nodes.select("node", "label"), False


def _find_best_moves(graph: ShardedGraph, nodes: DataFrame) -> DataFrame:
    """Find each node's best current or neighbouring community (`preferred`) and the estimated gain (`promise`)."""
    with_volume = skew_join(
        nodes, nodes.groupBy("label").agg(F.expr("sum(degree) AS volume")), "label"
    )
    messages = graph.send(
        with_volume.selectExpr("*", "node AS sender"), "sender", "label", "volume"
    )
    candidates = (
        union_all(
            [
                messages.filter("sender != node"),
                with_volume.selectExpr("node", "label", "volume", "0L AS weight"),
            ]
        )
        .groupBy("node", F.expr("label AS option"), "volume")
        .agg(F.expr("sum(weight) AS ties"))
    )
    gain_sql = f"ties - degree * ((volume - IF(option = label, degree, 0)) / {max(graph.total_weight, 1)})"
    best_community = F.expr(
        f"max_by(option, struct({gain_sql}, option = label, option)) AS preferred"
    )
    estimated_gain = F.expr(
        f"max({gain_sql}) - max(IF(option = label, {gain_sql}, NULL)) AS promise"
    )
    return (
        skew_join(candidates, nodes, "node")
        .groupBy(nodes.columns)
        .agg(best_community, estimated_gain)
    )
