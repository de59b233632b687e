"""Reports on the friendship graph. Two known users are friends if either lists the other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.functions.dates import parse_iso_date
from starloom.operators.communities import find_communities
from starloom.operators.equations import solve_linear_system
from starloom.operators.graphs import (
    connected_components,
    compute_degrees,
    with_group_id_and_size,
    find_nearest_origins,
    orient_edges,
    count_triangles,
)
from starloom.operators.joins import skew_join
from starloom.operators.network import ShardedGraph, to_bidirectional_edges
from starloom.operators.overlaps import find_top_overlaps
from starloom.scratch import materialize
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import EMPTY_LIST_SENTINEL, REVIEW, USER

PAGERANK_RESET_PROBABILITY = 0.15
BADGE_YEAR_PATTERN = r"\A[0-9]{4}\z"


@dataclass(frozen=True)
class FriendGraph:
    """Undirected graph of `users`, keyed by a numeric `node` id, with one edge `a` < `b` per friendship.

    Graph passes shuffle 8-byte node ids instead of user ids. Both sort in the same order, so ties break identically.
    """

    users: DataFrame
    edges: DataFrame

    def per_user(self, node_values: DataFrame) -> DataFrame:
        """Left-join all users to `node_values` on `node`."""
        return self.users.select("node", "user_id").join(node_values, "node", "left")

    def with_id(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Look up the user id for `node_col` and add it as `output_col`."""
        return skew_join(
            df,
            self.users.select("node", "user_id").toDF(node_col, output_col),
            node_col,
            "left",
        )


def build_friend_graph(spark: SparkSession, source: Source) -> FriendGraph:
    accounts = open_dump(spark, source).current(USER)
    is_elite = F.exists("elite", lambda year: year.rlike(BADGE_YEAR_PATTERN)).alias(
        "is_elite"
    )
    sorted_users = accounts.select("user_id", "friends", is_elite).orderBy("user_id")
    users = materialize(
        sorted_users.withColumn("node", F.monotonically_increasing_id())
    )
    listed_friends = users.select(
        F.col("node").alias("lister"),
        F.explode(F.array_remove("friends", EMPTY_LIST_SENTINEL)).alias("user_id"),
    )
    edges = (
        skew_join(listed_friends, users.select("user_id", "node"), "user_id")
        .filter("lister != node")
        .selectExpr("least(lister, node) AS a", "greatest(lister, node) AS b")
    )
    return FriendGraph(users.drop("friends"), materialize(edges.distinct()))


def friend_suggestions(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return each user's top `n` non-friends by mutual friend count, requiring at least two mutual friends."""
    graph = build_friend_graph(spark, source)
    edges = to_bidirectional_edges(graph.edges)
    suggestions = find_top_overlaps(
        edges.toDF("owner", "item"),
        n,
        min_shared=2,
        by_similarity=False,
        excluded=edges.toDF("owner", "other"),
    )
    with_user_ids = graph.with_id(
        graph.with_id(suggestions, "owner", "user_id"), "other", "suggested_id"
    )
    return with_user_ids.select(
        "user_id", "rank", "suggested_id", F.col("n_shared").alias("n_common")
    )


def friend_triangles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    graph = build_friend_graph(spark, source)
    counts = graph.per_user(
        compute_degrees(graph.edges).join(count_triangles(graph.edges), "node", "left")
    ).fillna(0)
    clustering_expr = (
        "try_divide(2 * n_triangles, degree * (degree - 1D)) AS clustering"
    )
    return counts.selectExpr(
        "user_id", "degree AS n_friends", "n_triangles", clustering_expr
    )


def friend_components(spark: SparkSession, source: Source) -> DataFrame:
    """Label each user with the id (minimum user id) and size of their connected component."""
    graph = build_friend_graph(spark, source)
    components = with_group_id_and_size(
        graph.per_user(connected_components(graph.edges)), "user_id"
    )
    return components.selectExpr(
        "user_id", "group_id AS component_id", "group_size AS component_size"
    )


def friend_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Label each user with the id (minimum user id) and size of their community, a densely connected cluster."""
    graph = build_friend_graph(spark, source)
    communities = with_group_id_and_size(
        graph.per_user(find_communities(graph.edges)), "user_id"
    )
    return communities.selectExpr(
        "user_id", "group_id AS community_id", "group_size AS community_size"
    )


def friend_pagerank(
    spark: SparkSession, source: Source, relative_error: float = 9e-4
) -> DataFrame:
    """Compute each user's PageRank as `influence`: 0.15 for isolated users, and 1 on average for the rest.

    Solving for PageRank divided by degree makes the linear system symmetric. If every residual is at most
    `relative_error` times the constant term 0.15, every PageRank is within that relative error.
    """
    graph = build_friend_graph(spark, source)
    with ShardedGraph(
        to_bidirectional_edges(graph.edges).withColumn("weight", F.lit(1))
    ) as network:
        system = network.nodes.withColumns(
            {"diagonal": F.col("degree"), "wanted": F.lit(PAGERANK_RESET_PROBABILITY)}
        )
        solution = solve_linear_system(
            network,
            system,
            coupling=PAGERANK_RESET_PROBABILITY - 1,
            tolerance=PAGERANK_RESET_PROBABILITY * relative_error,
        )
    ranks = network.nodes.join(solution, "node").selectExpr(
        "node", "degree AS n_friends", "x * degree AS influence"
    )
    return (
        graph.per_user(ranks)
        .drop("node")
        .fillna({"n_friends": 0, "influence": PAGERANK_RESET_PROBABILITY})
    )


def hops_from_elite(spark: SparkSession, source: Source) -> DataFrame:
    """Find each user's nearest elite user and the shortest-path distance in hops; null if none is reachable."""
    graph = build_friend_graph(spark, source)
    paths = find_nearest_origins(
        graph.edges, graph.users.filter("is_elite").select("node")
    )
    with_user_ids = graph.per_user(graph.with_id(paths, "origin", "nearest_elite_id"))
    return with_user_ids.select(
        "user_id", F.col("hops").cast("int"), "nearest_elite_id"
    )


def friend_led_reviews(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Count each business's known reviewers whose first review came 1 to `within_days` days after a friend's first.

    Each edge is expanded from the user with fewer reviewed businesses, which avoids join fan-out on hub nodes.
    """
    graph = build_friend_graph(spark, source)
    reviews = (
        open_dump(spark, source)
        .current(REVIEW, "user_id", "business_id", day=parse_iso_date("date"))
        .dropna()
    )
    first_dates = reviews.groupBy("user_id", "business_id").agg(
        F.min("day").alias("day")
    )
    first_reviews = materialize(
        skew_join(first_dates, graph.users, "user_id").select(
            "node", "business_id", "day"
        )
    )
    oriented_edges = orient_edges(
        graph.edges, first_reviews.groupBy("node").count(), "count"
    ).toDF("node", "friend")
    candidates = skew_join(oriented_edges, first_reviews, "node")
    followers = (
        skew_join(
            candidates,
            first_reviews.toDF("friend", "business_id", "friend_day"),
            ["friend", "business_id"],
        )
        .filter(F.abs(F.datediff("day", "friend_day")).between(1, within_days))
        .selectExpr("business_id", "IF(day > friend_day, node, friend) AS follower")
        .distinct()
    )
    return (
        union_all([first_reviews, followers])
        .groupBy("business_id")
        .agg(F.count("node").alias("n_reviewers"), F.count("follower").alias("n_led"))
        .withColumn("led_share", F.col("n_led") / F.col("n_reviewers"))
    )
