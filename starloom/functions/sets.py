"""Set semantics for array columns, matching how keyed tables store them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starloom.functions.columns import quoted_col


def to_sorted_set(array_col: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order. A null array stays null."""
    return F.sort_array(F.array_except(array_col, F.array(F.lit(None))))


def arrays_to_sets(df: DataFrame) -> DataFrame:
    """Convert every array column to a sorted set, including arrays of arrays."""
    fields = [field for field in df.schema if isinstance(field.dataType, ArrayType)]
    return df.withColumns(
        {
            field.name: _to_nested_sets(quoted_col(field.name), field.dataType)
            for field in fields
        }
    )


def format_set(array_col: Column | str) -> Column:
    """Format a stored set as a pipe-delimited string."""
    return F.array_join(array_col, "|")


def _to_nested_sets(array_col: Column, data_type: ArrayType) -> Column:
    if isinstance(data_type.elementType, ArrayType):
        array_col = F.transform(
            array_col, lambda element: _to_nested_sets(element, data_type.elementType)
        )
    return to_sorted_set(array_col)
