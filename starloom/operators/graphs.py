"""Connected components, shortest paths and triangle counts for undirected edges (`a`, `b`) with bigint node ids."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.operators import graph_tasks
from starloom.operators.joins import skew_join
from starloom.operators.network import to_bidirectional_edges
from starloom.scratch import IterationCheckpoint, materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(graph_tasks)


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the `degree` of each `node` that has at least one edge."""
    return (
        to_bidirectional_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(F.count("*").alias("degree"))
    )


def with_endpoint_values(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join `column` from a table keyed by `node` onto both endpoints, as `a_<column>` and `b_<column>`."""
    for end in "ab":
        edges = skew_join(
            edges,
            nodes.select(
                F.col("node").alias(end), F.col(column).alias(f"{end}_{column}")
            ),
            end,
        )
    return edges


def orient_edges(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Orient edges as (`low`, `high`) by `column` of a table keyed by `node`, breaking ties by node id."""
    a_is_low = f"(a_{column} < b_{column} OR a_{column} = b_{column} AND a < b)"
    return with_endpoint_values(edges, nodes, column).selectExpr(
        f"IF({a_is_low}, a, b) AS low", f"IF({a_is_low}, b, a) AS high"
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its `label`, putting the smaller label in `a`."""
    endpoints = [
        F.least("a_label", "b_label").alias("a"),
        F.greatest("a_label", "b_label").alias("b"),
    ]
    return with_endpoint_values(edges, labels, "label").select(
        *endpoints, *edges.drop("a", "b").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge, with a `label` that uniquely identifies its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every pass merges each node into the neighbour
    with the smallest random id, which removes a constant fraction of the nodes regardless of path length. Each
    task also contracts the paths within its own edges. `edges` is read more than once.
    """
    levels, checkpoint = [], IterationCheckpoint()
    while not levels or checkpoint.metrics["edges"]:
        local_labels = edges.select("a", "b").mapInArrow(
            graph_tasks.label_components, "node bigint, label bigint"
        )
        levels.append(
            materialize(local_labels.groupBy("node").agg(F.min("label").alias("label")))
        )
        contracted_edges = (
            relabel_edges(edges, levels[-1])
            .filter(F.col("a") != F.col("b"))
            .select("a", "b")
        )
        edges = checkpoint.advance(contracted_edges.distinct(), edges=F.count("*"))
    checkpoint.close()

    result = None
    for depth, labels in reversed(list(enumerate(levels))):
        component_label = F.struct(F.lit(depth).alias("depth"), "label")
        if result is not None:
            labels = skew_join(labels, result.toDF("label", "later"), "label", "left")
            component_label = F.coalesce("later", component_label)
        result = labels.select("node", component_label.alias("label"))
    return result


def with_group_id_and_size(members: DataFrame, id_col: str) -> DataFrame:
    """Replace `label` with `group_id` (the minimum member id) and `group_size`. Null labels form singleton groups."""
    groups = (
        members.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.min(id_col).alias("group_id"), F.count("*").alias("group_size"))
    )
    joined = skew_join(members, groups, "label", "left").drop("label")
    return joined.withColumns(
        {
            "group_id": F.coalesce("group_id", id_col),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` (smallest id on ties) and the distance in `hops`.

    Uses multi-source breadth-first search. Nodes closer than every newly improved label are final and are
    pruned from the search along with their incoming edges, which keeps long chains cheap.
    """
    active_edges = to_bidirectional_edges(edges)
    checkpoint = IterationCheckpoint()
    finalised = []
    labels = origins.selectExpr(
        "node", "0L AS hops", "node AS origin", "true AS improved"
    )
    frontier_hops = 0
    while frontier_hops is not None:
        finalised.append(labels.filter(F.col("hops") <= frontier_hops))
        remaining = skew_join(
            active_edges,
            finalised[-1].select(F.col("node").alias("target")),
            "target",
            "left_anti",
        )
        active_edges = checkpoint.advance(remaining.hint("rebalance", "source"))
        seeds = labels.filter("improved").select(
            F.col("node").alias("source"), "hops", "origin"
        )
        candidate_paths = skew_join(active_edges, seeds, "source", "left").mapInArrow(
            graph_tasks.extend_paths, "node bigint, hops bigint, origin bigint"
        )
        tentative = labels.filter(F.col("hops") > frontier_hops).withColumn(
            "improved", F.lit(False)
        )
        best_paths = (
            tentative.unionByName(candidate_paths.withColumn("improved", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("hops", "origin", "improved")).alias("best"))
        )
        min_improved_hops = F.min(F.when(F.col("improved"), F.col("hops")))
        labels, metrics = materialize_with_metrics(
            best_paths.select("node", "best.*"), frontier=min_improved_hops
        )
        frontier_hops = metrics["frontier"]
    checkpoint.close()
    return union_all([*finalised, labels]).drop("improved")


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return `n_triangles` for each `node` that belongs to at least one triangle.

    Edges are oriented towards their higher-degree endpoint. No node then has more than sqrt(2 * edges) successors,
    hubs have almost none, and each triangle is found once, as a common successor of an edge's endpoints.
    """
    oriented_edges = orient_edges(edges, compute_degrees(edges), "degree").toDF(
        "low", "middle"
    )
    successors = oriented_edges.groupBy("low").agg(
        F.collect_list("middle").alias("above_low")
    )
    wedges = skew_join(
        successors.withColumn("middle", F.explode("above_low")),
        successors.toDF("middle", "above_middle"),
        "middle",
    )
    triangles = wedges.select(
        "low",
        "middle",
        F.explode(F.array_intersect("above_low", "above_middle")).alias("high"),
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("low", "middle", "high")).alias("node")
    )
    return triangle_nodes.groupBy("node").agg(F.count("*").alias("n_triangles"))
