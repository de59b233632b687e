"""Exact radius searches over points (`x`, `y`, `z`) that avoid all-pairs comparisons in dense regions.

Points are joined on a grid whose cells are twice the radius wide. A dense cell is represented by its bounding box:
a probe (query point) counts the box in bulk if it lies entirely within the radius, skips it if it lies entirely
outside, and otherwise descends into its finer cells. Points are compared only if their `match_columns` are equal.
Points of different `kind` never share a box, so a condition on the kind applies to a whole box.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.operators.graphs import connected_components, with_group_id_and_size
from starloom.operators.joins import skew_join
from starloom.operators.ranking import top_n_per_group
from starloom.scratch import materialize, materialize_with_metrics

DENSE_CELL_THRESHOLD = 32
# Cell width shrinks by a factor of four per level; the last level reaches the precision of the coordinates.
FINEST_LEVEL = 20
AXES = ("x", "y", "z")


def patch(radius: float) -> Column:
    """Return a point's patch: a grid cell small enough that all its points are within `radius` of each other."""
    return _grid_cell(radius, 1)


def summarize_neighbourhoods(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    match_columns: Sequence[str] = (),
    condition: Column | None = None,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """For each probe `id`, count points within `radius` (`n_nearby`, including itself) and find its nearest neighbour.

    Points must have an `id` and a `kind`; `condition` may compare the kind with the probe's columns. The nearest
    other point is returned as `nearest_id` and `distance`, with ties broken by lowest id. Probes may share an id,
    and may have a `weight` that multiplies their counts.
    """
    probes = (
        probes if "weight" in probes.columns else probes.withColumn("weight", F.lit(1))
    )
    frontier = _explode_candidate_cells(
        probes.withColumn("counted", F.lit(False)), radius
    )
    results = []
    for level in _iter_grid_levels(points, radius, match_columns, crowd):
        results.append(
            level.points_near(frontier, condition).selectExpr(
                "id",
                "IF(counted, 0L, weight) AS n",
                "IF(point.id != id, struct(distance, point.id), NULL) AS other",
            )
        )
        if level.boxes is None:
            break
        boxes = materialize(level.boxes_near(frontier, condition))
        is_inside = F.col("farthest") <= radius
        results.append(
            boxes.filter(is_inside & ~F.col("counted")).selectExpr(
                "id", "n * weight AS n"
            )
        )
        may_contain_nearest = F.col("closest") <= F.min("farthest").over(
            Window.partitionBy("id")
        )
        boxes_to_refine = boxes.withColumn(
            "undecided", ~is_inside | may_contain_nearest
        ).filter("undecided")
        frontier = boxes_to_refine.select(
            *probes.columns, is_inside.alias("counted"), "kind", "cell"
        )
    summary = (
        union_all(results)
        .groupBy("id")
        .agg(F.sum("n").alias("n_nearby"), F.min("other").alias("nearest"))
    )
    return summary.select(
        "id", "n_nearby", F.col("nearest.id").alias("nearest_id"), "nearest.distance"
    )


def find_kinds_within_radius(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    match_columns: Sequence[str] = (),
    condition: Column | None = None,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the distinct (probe `label`, point `kind`) pairs where the point is within `radius` of the probe.

    One match confirms a pair, after which probes with that label stop descending into boxes of that kind.
    """
    pair_columns = ["label", "kind"]
    frontier = _explode_candidate_cells(probes, radius)
    results = []
    for level in _iter_grid_levels(points, radius, match_columns, crowd):
        pairs = level.points_near(frontier, condition).select(pair_columns)
        if level.boxes is None:
            results.append(pairs)
            break
        boxes = materialize(level.boxes_near(frontier, condition))
        results.append(
            materialize(
                pairs.union(
                    boxes.filter(F.col("distance") <= radius).select(pair_columns)
                ).distinct()
            )
        )
        frontier = skew_join(boxes, results[-1], pair_columns, "left_anti").select(
            *probes.columns, "kind", "cell"
        )
    return union_all(results).distinct()


def cluster_by_distance(
    points: DataFrame,
    radius: float,
    match_columns: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Cluster points by single linkage within `radius`, adding each cluster's minimum `id` and size.

    Points in the same patch are connected by construction, so only edges between patches are needed.
    """
    patch_key = [*match_columns, "patch"]
    binned = points.withColumn("patch", patch(radius))
    patches = materialize(
        binned.select(patch_key)
        .distinct()
        .withColumn("kind", F.monotonically_increasing_id())
    )
    indexed = materialize(skew_join(binned, patches, patch_key).drop("patch"))
    probes = indexed.select(*match_columns, *AXES, F.col("kind").alias("label"))
    edges = find_kinds_within_radius(
        probes, indexed, radius, match_columns, F.col("label") < F.col("kind"), crowd
    )
    components = connected_components(
        materialize(edges.toDF("a", "b"))
    ).withColumnRenamed("node", "kind")
    isolated_patch_id = F.when(F.col("label").isNull(), F.col("kind"))
    clustered = skew_join(indexed, components, "kind", "left").withColumn(
        "label", F.struct("label", isolated_patch_id)
    )
    return with_group_id_and_size(clustered.drop("kind"), "id")


@dataclass(frozen=True)
class _GridLevel:
    """One grid resolution, holding the points of its sparse cells and a bounding box for each dense cell."""

    radius: float
    join_on: list[str]
    points: DataFrame
    boxes: DataFrame | None

    def points_near(self, frontier: DataFrame, condition: Column | None) -> DataFrame:
        return self._meet(frontier, self.points, condition).filter(
            F.col("distance") <= self.radius
        )

    def boxes_near(self, frontier: DataFrame, condition: Column | None) -> DataFrame:
        """Join probes to the boxes that overlap their radius, with the `distance` to one actual point in each box."""
        bounds = {
            "closest": _vector_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0D)"),
            "farthest": _vector_norm("greatest({0} - low_{0}, high_{0} - {0})"),
            "cell": F.col("own_cell"),
        }
        nearby = (
            self._meet(frontier, self.boxes, condition)
            .withColumns(bounds)
            .filter(F.col("closest") <= self.radius)
        )
        return nearby.select(
            *frontier.drop("kind").columns,
            "kind",
            "n",
            "distance",
            "closest",
            "farthest",
        )

    def _meet(
        self, frontier: DataFrame, candidates: DataFrame, condition: Column | None
    ) -> DataFrame:
        joined = skew_join(frontier, candidates, self.join_on).withColumn(
            "distance", _vector_norm("{0} - point.{0}")
        )
        return joined if condition is None else joined.filter(condition)


def _iter_grid_levels(
    points: DataFrame, radius: float, match_columns: Sequence[str], crowd: int
) -> Iterator[_GridLevel]:
    """Yield grid levels from coarse to fine, until no cell has more than `crowd` points or `FINEST_LEVEL` is reached."""
    box_key = [*match_columns, "kind", "own_cell"]
    point = F.struct("id", *AXES)
    extent = [
        agg_func(axis).alias(f"{name}_{axis}")
        for axis in AXES
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    for level in range(FINEST_LEVEL + 1):
        join_on = (
            [*match_columns, "kind", "cell"] if level else [*match_columns, "cell"]
        )
        binned = points.withColumns(
            {
                "own_cell": _grid_cell(radius, level),
                "cell": _grid_cell(radius, max(level - 1, 0)),
            }
        )
        cells = binned.groupBy(*box_key, "cell").agg(
            F.count("*").alias("n"), F.min(point).alias("point"), *extent
        )
        boxes, metrics = materialize_with_metrics(
            cells.filter(F.col("n") > crowd), boxes=F.count("*")
        )
        point_columns = [*match_columns, "kind", "cell", point.alias("point")]
        if level == FINEST_LEVEL or not metrics["boxes"]:
            yield _GridLevel(radius, join_on, binned.select(point_columns), None)
            return
        is_single_location = F.expr(
            "low_x = high_x AND low_y = high_y AND low_z = high_z"
        ).alias("is_one_spot")
        binned = skew_join(
            binned, boxes.select(*box_key, is_single_location), box_key, "left"
        )
        yield _GridLevel(
            radius,
            join_on,
            binned.filter("is_one_spot IS NULL").select(point_columns),
            boxes,
        )
        # Coincident points are always counted in bulk. Only the two lowest ids can be a nearest neighbour.
        coincident = top_n_per_group(binned.filter("is_one_spot"), box_key, ["id"], 2)
        points = materialize(
            union_all([binned.filter("NOT is_one_spot"), coincident]).select(
                *match_columns, "kind", "id", *AXES
            )
        )


def _grid_cell(radius: float, level: int) -> Column:
    return F.struct(
        *[F.floor(F.col(axis) / (2 * radius) * 4**level).alias(axis) for axis in AXES]
    )


def _explode_candidate_cells(probes: DataFrame, radius: float) -> DataFrame:
    """Explode each probe into the eight top-level cells that its search radius can overlap."""
    cells = probes
    for axis in AXES:
        lower = F.floor(F.col(axis) / (2 * radius) - 0.5)
        cells = cells.withColumn(f"cell_{axis}", F.explode(F.array(lower, lower + 1)))
    return cells.select(
        *probes.columns,
        F.struct(*[F.col(f"cell_{axis}").alias(axis) for axis in AXES]).alias("cell"),
    )


def _vector_norm(component_sql: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for its components with {0} as the axis."""
    return F.expr(
        "sqrt("
        + " + ".join(
            f"({component_sql}) * ({component_sql})".format(axis) for axis in AXES
        )
        + ")"
    )
