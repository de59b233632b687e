"""Strict JSON Lines parsing with Spark's built-in parser."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starloom.functions.columns import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = secrets.token_hex(8)


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.regexp_like(line, F.lit(r"\A[ \t]*\z"))


def parse_json_object(line: Column | str, schema: DataType) -> Column:
    """Parse a line as a struct or map, returning null unless it is exactly one JSON object matching `schema`.

    Spark's parser stops after the first value on a line and treats an array as multiple records. Wrapping the line
    in an envelope object turns any leading or trailing content into a syntax error or an extra key. The sentinel
    key is random, so the input cannot close the envelope or inject another one.
    """
    envelope = StructType(
        [
            StructField(_SENTINEL, MapType(StringType(), schema)),
            StructField("error", StringType()),
        ]
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"line":'), line, F.lit(f',"{_SENTINEL}":null}}}}')
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            F.map_keys(parsed[_SENTINEL]) == F.lit(["line", _SENTINEL])
        )
        return F.when(is_valid, parsed[_SENTINEL]["line"])

    return let(
        F.from_json(
            wrapped,
            envelope,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
        ),
        unwrap,
    )


def is_json_object(line: Column | str) -> Column:
    """Check whether a line is exactly one JSON object."""
    return parse_json_object(line, StructType()).isNotNull()


def parse_json_record(line: Column | str, schema: StructType) -> Column:
    """Parse a line as a struct, nulling fields that do not match the schema. Return null if it is not a JSON object."""
    return F.coalesce(
        parse_json_object(line, schema),
        F.when(is_json_object(line), F.from_json(line, schema, STRICT_JSON_OPTIONS)),
    )


def has_value(variant: Column) -> Column:
    """Check that a variant is neither SQL NULL nor JSON null."""
    return variant.isNotNull() & ~F.is_variant_null(variant)


def cast_variant_strict(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`, returning null on a type mismatch: "4" is not coerced to 4, or vice versa."""
    variant_type = F.schema_of_variant(variant)
    if isinstance(data_type, StringType):
        type_matches = variant_type == "STRING"
    elif isinstance(data_type, IntegralType):
        type_matches = variant_type == "BIGINT"
    elif isinstance(data_type, DoubleType):
        type_matches = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    elif isinstance(data_type, BooleanType):
        type_matches = variant_type == "BOOLEAN"
    elif isinstance(data_type, ArrayType):
        elements = variant.try_cast("array<variant>")
        return F.transform(
            elements,
            lambda element: cast_variant_strict(element, data_type.elementType),
        )
    else:
        raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
    return F.when(type_matches, variant.try_cast(data_type))
