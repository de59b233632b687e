"""Helpers for building column expressions and DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once no matter how often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating its expression."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per table or column. Uses Arrow to avoid needing a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it can be optimized away."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
