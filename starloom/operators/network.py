"""Weighted edges, partitioned once and cached for reuse by iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join
from starloom.scratch import materialize_with_metrics

LINKS_PER_SHARD = 50_000


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge (`a`, `b`) into two directed edges (`source`, `target`), keeping other columns."""
    directions = [
        F.struct(F.col(src).alias("source"), F.col(dst).alias("target"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), *edges.drop("a", "b").columns)


class ShardedGraph:
    """Directed edges (`source`, `target`, `weight`), cached by source so that joins shuffle only the node values.

    A high-degree node's edges are salted into shards of bounded size, and its value is replicated to each shard.
    `nodes` has the columns `node`, `degree` (total edge weight) and `shards`. Use as a context manager.
    """

    def __init__(
        self, links: DataFrame, links_per_shard: int = LINKS_PER_SHARD
    ) -> None:
        nodes = links.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree"),
            F.ceil(F.count("*") / links_per_shard).cast("int").alias("shards"),
        )
        self.nodes, metrics = materialize_with_metrics(nodes, weight=F.sum("degree"))
        self.total_weight = metrics["weight"] or 0
        hubs = self.nodes.filter(F.col("shards") > 1).select(
            F.col("node").alias("source"), "shards"
        )
        shard = F.pmod(F.hash("target"), F.coalesce("shards", F.lit(1))).alias("shard")
        salted = skew_join(links, hubs, "source", "left").select(
            "source", shard, "target", "weight"
        )
        self._links = salted.repartition("source", "shard").sortWithinPartitions(
            "source", "shard"
        )

    def __enter__(self) -> ShardedGraph:
        self._links.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()

    def send(self, node_values: DataFrame, *columns: str) -> DataFrame:
        """Return one message per edge, with the receiving `node`, the edge `weight` and the sender's `columns`."""
        replicated = node_values.selectExpr(
            "node AS source", "explode(sequence(0, shards - 1)) AS shard", *columns
        )
        return self._links.join(replicated, ["source", "shard"]).selectExpr(
            "target AS node", "weight", *columns
        )
