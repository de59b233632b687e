"""Key validation, deduplication and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import quoted
from starloom.operators.ranking import row_number_sql

SURROGATE_KEY = "key_uuid"
WRITE_ORDER = ("line_no",)
# A row's position in its source files, used to order rows that have no line number. Never persisted.
POSITION_COLUMN = "__position"
# Row number assigned at load time, unique within a table.
ROW_NUMBER_COLUMN = "_row_no"


class NullKeyError(ValueError):
    """Raised under the strict policy when a key column contains nulls."""


class MissingKeyColumnError(ValueError):
    """Raised when a key column is missing from the input."""


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


def has_non_null_key(key_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(_non_null_key_sql(key_cols))


def require_non_null_keys(
    df: DataFrame, key_cols: Sequence[str], table_name: str
) -> None:
    """Raise NullKeyError if any row has a null in a key column."""
    null_count = df.filter(~has_non_null_key(key_cols)).count()
    if null_count:
        raise NullKeyError(
            f"{null_count} rows of {table_name} lack their key ({', '.join(key_cols)})"
        )


def require_unique_keys(
    df: DataFrame, key_cols: Sequence[str], table_name: str
) -> None:
    """Raise NullKeyError or DuplicateKeyError unless every row has a unique key with no nulls."""
    key_counts = df.groupBy(*map(quoted, key_cols)).agg(F.count("*").alias("__rows"))
    if not key_counts.filter(
        f"__rows > 1 OR NOT ({_non_null_key_sql(key_cols)})"
    ).isEmpty():
        require_non_null_keys(df, key_cols, table_name)
        raise DuplicateKeyError(
            f"rows of {table_name} repeat their key ({', '.join(key_cols)})"
        )


def get_latest_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = WRITE_ORDER,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per non-null key by `order_by` (nulls are oldest), selecting `columns` if given.

    Each task deduplicates its own rows before the shuffle, so heavily duplicated keys do not cause skew.
    """
    ranked = df.selectExpr(
        "*",
        row_number_sql(key_cols, [f"-{column}" for column in order_by]) + " AS __rank",
    )
    latest = ranked.filter(f"__rank = 1 AND {_non_null_key_sql(key_cols)}")
    return latest.selectExpr(*columns) if columns else latest.drop("__rank")


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add a random UUID to each row. Values are nondeterministic until written, so read them back from the table."""
    return df.withColumn(SURROGATE_KEY, F.uuid())


def _non_null_key_sql(key_cols: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in key_cols)
