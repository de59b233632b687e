"""Column types supported in keyed tables, restricted to those portable to any wide-column store."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType

# Maps supported Spark scalar types to store types. Arrays of these types are stored as sets.
STORE_TYPES = {
    "string": "varchar",
    "int": "int",
    "bigint": "bigint",
    "double": "double",
}


class UnstorableColumnError(TypeError):
    """Raised when a table has column types that the store does not support."""


def store_type(data_type: DataType) -> str | None:
    """Return the store type name for a Spark type, such as 'set<varchar>', or None if it is unsupported."""
    depth = 0
    while isinstance(data_type, ArrayType):
        data_type = data_type.elementType
        depth = depth + 1
    scalar_type = STORE_TYPES.get(data_type.simpleString())
    return scalar_type and "set<" * depth + scalar_type + ">" * depth


def check_storable(schema: StructType, table_name: str) -> None:
    """Validate column types, raising an `UnstorableColumnError` that lists every unsupported column."""
    unsupported_columns = [
        f"{f.name} ({f.dataType.simpleString()})"
        for f in schema
        if store_type(f.dataType) is None
    ]
    if unsupported_columns:
        raise UnstorableColumnError(
            f"table {table_name} cannot store the columns {', '.join(unsupported_columns)}"
        )
