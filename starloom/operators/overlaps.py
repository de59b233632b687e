"""Exact set similarity joins over distinct (`owner`, `item`) rows, without shuffling all owner pairs of a hot item.

`members` is read more than once, so pass a materialized DataFrame.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import zero_if_null
from starloom.operators import overlap_tasks
from starloom.operators.joins import skew_join
from starloom.operators.network import to_bidirectional_edges
from starloom.operators.ranking import top_n_per_group, explode_positions
from starloom.operators.sequences import with_window_columns, running_count
from starloom.scratch import materialize, materialize_with_metrics
from starloom.session import task_count

cloudpickle.register_pickle_by_value(overlap_tasks)

HUB_SIZE = 1_000
HUBS_PER_PROFILE = 256
ROWS_PER_BLOCK = 2_000
SKETCH_WORDS = 4
TILE_KEY = ("item", "row", "column")


def find_top_overlaps(
    members: DataFrame,
    n: int,
    min_shared: int,
    by_similarity: bool,
    excluded: DataFrame | None = None,
    hub_size: int = HUB_SIZE,
    hubs_per_profile: int = HUBS_PER_PROFILE,
) -> DataFrame:
    """For each `owner`, return the top `n` `other` owners sharing at least `min_shared` items, with their `rank`.

    Ranks by highest Jaccard `similarity` if `by_similarity` is set, then by highest `n_shared`, then by smallest id.
    Pairs (`owner`, `other`) in `excluded` are removed before ranking.

    All hubs (items with more than `hub_size` owners) are excluded from the self-join. An owner's hubs form its
    profile, which adds the exact hub overlap to every pair found through a non-hub item. For pairs that share
    only hubs, profiles are compared within tasks, which emit only the candidates that can still reach the top `n`.
    Profiles with more than `hubs_per_profile` hubs are too large to attach to rows, so their owners are joined per hub.
    """
    item_counts = (
        members.groupBy("item")
        .agg(F.count("*").alias("n_owners"))
        .filter("n_owners > 1")
    )
    flagged = skew_join(members, item_counts, "item", "left").withColumn(
        "is_hub", F.col("n_owners") > hub_size
    )
    exceeds_hub_limit = (F.count_if("is_hub") > hubs_per_profile).alias("is_busy")
    sizes = (
        flagged.groupBy("owner")
        .agg(F.count("*").alias("size"), exceeds_hub_limit)
        .filter(F.col("size") >= min_shared)
    )
    shared_items, metrics = materialize_with_metrics(
        skew_join(flagged.dropna(), sizes, "owner"), in_hubs=F.count_if("is_hub")
    )
    profiles = shared_items.filter("is_hub AND NOT is_busy").groupBy("owner", "size")
    profiles = profiles.agg(F.sort_array(F.collect_list("item")).alias("hubs"))

    pairs = _count_pair_overlaps(
        skew_join(shared_items, profiles.drop("size"), "owner", "left"), min_shared
    )
    if metrics["in_hubs"]:
        candidates = pairs.unionByName(
            find_hub_only_candidates(profiles, n, min_shared, by_similarity, excluded)
        )
        pairs = candidates.groupBy("owner", "other", "sizes").agg(
            F.max("n_shared").alias("n_shared")
        )
    if excluded is not None:
        pairs = pairs.join(excluded, ["owner", "other"], "left_anti")
    scored = pairs.selectExpr(
        "owner", "other", "n_shared", "n_shared / (sizes - n_shared) AS similarity"
    )
    similarity_order = ["-similarity"] if by_similarity else []
    return top_n_per_group(
        scored, ["owner"], [*similarity_order, "-n_shared", "other"], n
    )


def find_similar_pairs(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all owner pairs `a` < `b` with at least `min_size` items each and Jaccard `similarity` >= `threshold`."""
    candidate_items = skew_join(
        find_similarity_candidates(members, threshold, min_size).distinct(),
        members,
        "owner",
    )
    return (
        skew_join(
            candidate_items,
            members.withColumnRenamed("owner", "other"),
            ["other", "item"],
            "left_semi",
        )
        .groupBy(
            F.least("owner", "other").alias("a"),
            F.greatest("owner", "other").alias("b"),
            "sizes",
        )
        .agg(F.count("*").alias("n_shared"))
        .filter(_meets_jaccard_threshold("n_shared", "sizes", threshold))
        .selectExpr("a", "b", "n_shared", "n_shared / (sizes - n_shared) AS similarity")
    )


def find_similarity_candidates(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return a superset of the similar pairs, as `owner` (the smaller set), `other` and their summed `sizes`.

    Uses prefix filtering (Xiao et al., 2008): with items sorted by ascending frequency, the prefixes of two similar
    sets must overlap. Frequent prefix items are joined in tiles, where a bitmap sketch of each set prunes nearly
    all pairs locally. The sketch holds the parity of the set's hashed items, so only unshared items make bits differ.
    """
    bit = f"pmod(xxhash64(item), {64 * SKETCH_WORDS})"
    sketch = [
        f"bit_xor(IF({bit} DIV 64 = {i}, 1L << int({bit} % 64), 0L)) AS w{i}"
        for i in range(SKETCH_WORDS)
    ]
    sizes = (
        members.groupBy("owner")
        .agg(F.count("*").alias("size"), *map(F.expr, sketch))
        .filter(f"size >= {min_size}")
    )
    item_counts = members.groupBy("item").agg(F.count("*").alias("popularity"))
    enriched = skew_join(skew_join(members, sizes, "owner"), item_counts, "item")
    ranked = with_window_columns(
        enriched, ["owner"], ["popularity", "item"], place=running_count()
    )

    # Overlap is bounded by `rest`, each set's item count from the first common item onwards. This bound must meet
    # the threshold against an equal-sized set for the smaller set, and against a subset for the larger one.
    larger = ranked.withColumn("rest", F.expr("size - place + 1")).filter(
        _meets_jaccard_threshold("rest", "size + rest", threshold)
    )
    larger = materialize(
        skew_join(
            larger, larger.groupBy("item").agg(F.count("*").alias("n_owners")), "item"
        )
    )
    smaller = larger.filter(_meets_jaccard_threshold("rest", "2 * size", threshold))
    hamming_distance = " + ".join(
        f"bit_count(a.w{word} ^ b.w{word})" for word in range(SKETCH_WORDS)
    )
    max_overlap = (
        f"least(a.rest, b.rest, (a.size + b.size - ({hamming_distance})) DIV 2)"
    )
    return (
        _meet(smaller, larger, "n_owners", "n_owners")
        .filter("struct(a.size, a.owner) < struct(b.size, b.owner)")
        .filter(_meets_jaccard_threshold(max_overlap, "a.size + b.size", threshold))
        .selectExpr("a.owner", "b.owner AS other", "a.size + b.size AS sizes")
    )


def _meets_jaccard_threshold(
    overlap: str, total_size: str, threshold: Fraction
) -> Column:
    numerator = threshold.numerator
    denominator = threshold.denominator
    return F.expr(
        f"{overlap} * {numerator + denominator} >= {numerator} * ({total_size})"
    )


def _assign_tiles(
    left: DataFrame, right: DataFrame, n_left: str, n_right: str
) -> tuple[DataFrame, DataFrame]:
    """Partition both inputs by TILE_KEY so that each left-right pair of an `item` is in exactly one bounded-size tile.

    `n_left` and `n_right` are SQL expressions, valid on both inputs, for the item's approximate row count per side.
    """
    n_row_blocks, n_col_blocks = (
        f"int(ceil({count} / {ROWS_PER_BLOCK}))" for count in (n_left, n_right)
    )
    salt_sql = "pmod(hash(*), {})"
    replicate_sql = "explode(sequence(0, {} - 1))"

    def partition_by_tile(df: DataFrame, row_sql: str, col_sql: str) -> DataFrame:
        tiled = df.selectExpr(
            "*",
            f"{row_sql.format(n_row_blocks)} AS row",
            f"{col_sql.format(n_col_blocks)} AS column",
        )
        return tiled.repartition(task_count(df.sparkSession), *TILE_KEY)

    return partition_by_tile(left, salt_sql, replicate_sql), partition_by_tile(
        right, replicate_sql, salt_sql
    )


def _meet(left: DataFrame, right: DataFrame, n_left: str, n_right: str) -> DataFrame:
    """Join on `item`, returning row pairs as structs `a` and `b`. Tiling bounds the number of pairs per join key."""
    tiled_inputs = _assign_tiles(left, right, n_left, n_right)
    a, b = (
        df.select(*TILE_KEY, F.struct("*").alias(name))
        for df, name in zip(tiled_inputs, "ab")
    )
    return a.join(b, list(TILE_KEY))


def _count_pair_overlaps(shared_items: DataFrame, min_shared: int) -> DataFrame:
    """Return the total overlap and summed `sizes` of pairs that share a non-hub item or have an `is_busy` owner."""
    non_hub_members = shared_items.filter("NOT is_hub")
    hub_members = shared_items.filter("is_hub")
    busy_owner_counts = (
        hub_members.filter("is_busy").groupBy("item").agg(F.count("*").alias("n_busy"))
    )
    hub_members = skew_join(hub_members, busy_owner_counts, "item")
    pair_cols = [
        "least(a.owner, b.owner) AS a",
        "greatest(a.owner, b.owner) AS b",
        "a.size + b.size AS sizes",
    ]
    matches = [
        _meet(non_hub_members, non_hub_members, "n_owners", "n_owners")
        .filter("a.owner < b.owner")
        .selectExpr(
            *pair_cols,
            "coalesce(array_size(array_intersect(a.hubs, b.hubs)), 0) AS shared_hubs",
        ),
        _meet(hub_members.filter("is_busy"), hub_members, "n_busy", "n_owners")
        .filter("a.owner < b.owner OR NOT b.is_busy")
        .selectExpr(*pair_cols, "0 AS shared_hubs"),
    ]
    counts = (
        matches[0].union(matches[1]).groupBy("a", "b", "sizes", "shared_hubs").count()
    )
    pairs = counts.selectExpr(
        "a", "b", "sizes", "count + shared_hubs AS n_shared"
    ).filter(f"n_shared >= {min_shared}")
    return to_bidirectional_edges(pairs).withColumnsRenamed(
        {"source": "owner", "target": "other"}
    )


def find_hub_only_candidates(
    profiles: DataFrame,
    n: int,
    min_shared: int,
    by_similarity: bool,
    excluded: DataFrame | None,
) -> DataFrame:
    """For each (`owner`, `size`, `hubs`) row, return every `other` that could be in its top `n` on hub overlap alone.

    Owners with the same profile differ only in size and id, so they are ranked and only the top few are candidates.
    The limit is large enough to leave `n` after removing the owner itself and all of its excluded matches.
    """
    n_excluded = F.lit(0)
    if excluded is not None:
        profiles = profiles.join(excluded.groupBy("owner").count(), "owner", "left")
        n_excluded = zero_if_null("count")
    sort_key = F.struct(*["size"] * by_similarity, "owner").alias("standing")
    owners = materialize(
        profiles.select(
            "owner", "size", "hubs", sort_key, (n_excluded + n + 1).alias("wanted")
        )
    )
    ranked_owners = materialize(
        with_window_columns(owners, ["hubs"], ["standing"], place=running_count())
    )
    groups = ranked_owners.groupBy("hubs").agg(
        F.min("standing"), F.max("wanted"), F.count("*")
    )
    groups = groups.toDF("hubs", "standing", "wanted", "length").withColumn(
        "item", F.explode("hubs")
    )
    groups = materialize(
        skew_join(
            groups, groups.groupBy("item").agg(F.count("*").alias("n_lists")), "item"
        )
    )

    def find_tile_candidates(tile_rows: pa.Table, tile_columns: pa.Table) -> pa.Table:
        return overlap_tasks.find_top_candidates(
            tile_rows, tile_columns, min_shared, by_similarity
        )

    # Re-alias the columns with toDF to avoid ambiguous references between the two sides of the cogroup.
    rows, columns = (
        df.toDF(*df.columns).groupBy(*TILE_KEY)
        for df in _assign_tiles(groups, groups, "n_lists", "n_lists")
    )
    schema = groups.selectExpr(
        "hubs", "hubs AS other_hubs", "length", "0L AS n_shared", "0L AS ahead"
    ).schema
    profile_pairs = rows.cogroup(columns).applyInArrow(
        find_tile_candidates, schema.toNullable()
    )
    candidates = skew_join(owners, profile_pairs, "hubs").withColumn(
        "needed", F.expr("least(wanted - ahead, length)")
    )
    candidates = candidates.filter("needed > 0").select(
        "owner", "size", "other_hubs", "n_shared", "needed"
    )
    other_owners = ranked_owners.selectExpr(
        "owner AS other", "size AS other_size", "hubs AS other_hubs", "place"
    )
    return (
        skew_join(
            explode_positions(candidates, "needed"),
            other_owners,
            ["other_hubs", "place"],
        )
        .filter("owner != other")
        .selectExpr("owner", "other", "size + other_size AS sizes", "n_shared")
    )
