"""Exact Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-order index (based on Tang et al., 2015).

When sorted by Gray rank, adjacent codes share most of their leading bits. Consecutive codes are grouped into pages
and consecutive pages into parent nodes, and each node stores the bits common to all its codes. If two nodes' common
bits already differ by more than the maximum distance, that pair of subtrees is pruned. Spark traverses the upper
levels with joins; tasks traverse the levels within a page (`gray_tree`).

Fingerprints within distance d match in at least one of d + 1 bands. The index is built once per band, with codes
rotated to put that band first, so any mismatch in the band is also pruned. Pages have a fixed size, so a skewed band
only produces more pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.gray_tree import find_spanning_edges
from starloom.operators.joins import skew_join
from starloom.operators.sequences import with_window_columns, running_count
from starloom.scratch import materialize
from starloom.session import task_count

SMALLEST_PAGE, LARGEST_PAGE = 1 << 10, 1 << 17
PAGES_PER_NODE = 16


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    page_size: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    Expects `num_fingerprints` distinct `fingerprint` values. The full set of matching pairs, which is quadratic in
    the size of a dense cluster, is never emitted by the tasks.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_bands = max_distance + 1
    num_tasks = task_count(fingerprints.sparkSession)
    page_size = page_size or min(
        max(num_bands * num_fingerprints // num_tasks, SMALLEST_PAGE), LARGEST_PAGE
    )
    pages = materialize(_build_pages(fingerprints, num_bands, page_size))
    pairs = _find_candidate_pairs(
        pages.drop("ranks"), math.ceil(num_fingerprints / page_size), max_distance
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            pages.selectExpr("turn", f"node AS {side}", f"ranks AS {side}_ranks"),
            ["turn", side],
        )
    search = partial(_search_pages, max_distance)
    return (
        pairs.repartition(num_tasks, "turn", "a", "b")
        .mapInArrow(search, "a bigint, b bigint")
        .distinct()
    )


def _build_pages(fingerprints: DataFrame, num_bands: int, page_size: int) -> DataFrame:
    """Build numbered pages of sorted Gray `ranks` for each rotation (`turn`, in bits) of the fingerprints."""
    band_width = 64 // num_bands
    rotations = fingerprints.select(
        "fingerprint",
        F.explode(F.lit([band * band_width for band in range(num_bands)])).alias(
            "turn"
        ),
    )
    rotate_expr = (
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    ranked = rotations.selectExpr("turn", f"{rotate_expr} AS rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.selectExpr(
            "turn", f"rank ^ shiftrightunsigned(rank, {shift}) AS rank"
        )
    entries = with_window_columns(
        ranked, ["turn"], ["rank"], place=running_count()
    ).selectExpr(
        "*",
        f"(place - 1) DIV {page_size} AS node",
        "rank ^ shiftrightunsigned(rank, 1) AS code",
        f"shiftright(rank, {64 - band_width}) AS band",
    )
    return entries.groupBy("turn", "node").agg(
        F.bit_and("code").alias("ones"),
        F.bit_and(F.bitwise_not("code")).alias("zeros"),
        F.min("band").alias("first_band"),
        F.max("band").alias("last_band"),
        F.sort_array(F.collect_list("rank")).alias("ranks"),
    )


def _find_candidate_pairs(
    nodes: DataFrame, nodes_per_rotation: int, max_distance: int
) -> DataFrame:
    """Return node pairs (`turn`, `a` <= `b`) that may contain matches, by refining the parent level's candidates."""
    nodes = nodes.withColumn("parent", F.expr(f"node DIV {PAGES_PER_NODE}"))
    parents = nodes.groupBy("turn", F.col("parent").alias("node")).agg(
        F.bit_and("ones").alias("ones"),
        F.bit_and("zeros").alias("zeros"),
        F.min("first_band").alias("first_band"),
        F.max("last_band").alias("last_band"),
    )
    if nodes_per_rotation > PAGES_PER_NODE:
        pairs = _find_candidate_pairs(
            parents, math.ceil(nodes_per_rotation / PAGES_PER_NODE), max_distance
        )
    else:
        pairs = parents.selectExpr("turn", "node AS a", "node AS b")
    for side, child in (("a", "x"), ("b", "y")):
        pairs = skew_join(
            pairs,
            nodes.selectExpr("turn", f"parent AS {side}", f"struct(*) AS {child}"),
            ["turn", side],
        )
    min_distance_expr = "bit_count(x.ones & y.zeros | x.zeros & y.ones)"
    candidates = pairs.filter(
        f"x.node <= y.node AND x.last_band >= y.first_band AND {min_distance_expr} <= {max_distance}"
    )
    return candidates.selectExpr("turn", "x.node AS a", "y.node AS b")


def _search_pages(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    band_mask = ~np.uint64((1 << (64 - 64 // (max_distance + 1))) - 1)
    for batch in batches:
        for rotation, *pages in zip(
            batch["turn"].to_pylist(), batch["a_ranks"], batch["b_ranks"]
        ):
            ranks = [page.values.to_numpy().view(np.uint64) for page in pages]
            endpoints = find_spanning_edges(
                *[rank ^ (rank >> 1) for rank in ranks], max_distance, band_mask
            )
            fingerprints = [
                ((codes >> rotation) | (codes << (64 - rotation) % 64)).view(np.int64)
                for codes in endpoints
            ]
            yield pa.record_batch(fingerprints, ["a", "b"])
