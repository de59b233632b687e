"""Ordered window functions for groups that are too large for one task.

A plain window sorts a whole group in one task. Here the rows are range-partitioned by group and order, so
a skewed group can span multiple partitions (slices). The window is evaluated on each slice independently, and
one summary row per slice and group propagates state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.columns import zero_if_null
from starloom.scratch import materialize

_SLICE_COLUMN = "__slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into a within-slice and a cross-slice computation."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    between: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(*columns: str) -> SlicedWindowFunction:
    """Return the given columns of the previous row as a struct, or null for a group's first row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lag(row).over(window),
        summary=lambda order: F.max_by(row, order),
        between=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Return the given columns of the next row as a struct, or null for a group's last row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lead(row).over(window),
        summary=lambda order: F.min_by(row, order),
        between=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def running_count(condition: Column | None = None) -> SlicedWindowFunction:
    """Return the inclusive running count of rows matching `condition`, or the 1-based row number if it is omitted."""
    count_expr = F.count_if(F.lit(True) if condition is None else condition)
    return SlicedWindowFunction(
        within=lambda window: count_expr.over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: count_expr,
        between=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local_count, offset: local_count + zero_if_null(offset),
    )


def with_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **functions: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, evaluated over each group in ascending `order`.

    Group columns must not be null, and `order` must be unique within a group.
    """
    sliced = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_key = [_SLICE_COLUMN, *group]
    group_window = Window.partitionBy(*group)
    boundary_state = (
        sliced.groupBy(*slice_key)
        .agg(
            *[
                func.summary(F.struct(*order)).alias(name)
                for name, func in functions.items()
            ]
        )
        .select(
            *slice_key,
            F.count("*").over(group_window).alias("__pieces"),
            F.struct(
                *[
                    func.between(name, group_window.orderBy(_SLICE_COLUMN)).alias(name)
                    for name, func in functions.items()
                ]
            ).alias("__carried"),
        )
        .filter(F.col("__pieces") > 1)
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    columns = {
        name: func.combine(func.within(slice_window), F.col("__carried")[name])
        for name, func in functions.items()
    }
    # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
    return (
        sliced.join(F.broadcast(boundary_state), slice_key, "left")
        .withColumns(columns)
        .select(*df.columns, *functions)
    )
