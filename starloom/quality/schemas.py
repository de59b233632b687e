"""Schema inference for JSON lines and column profiling for tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, VariantType

from starloom.functions.columns import (
    create_small_df,
    quoted_col,
    union_all,
    with_expensive_column,
    zero_if_null,
)
from starloom.functions.json_values import has_value, parse_json_object
from starloom.sources.dump import Source, open_dump
from starloom.sources.json_lines import JsonFolders
from starloom.sources.tables import DATASET, STAGED_LINE

VARIANT_MAP_TYPE = MapType(StringType(), VariantType())
DIGEST_LENGTH = 64


def explode_json_fields(lines: DataFrame) -> DataFrame:
    """Explode each JSON object line into one row per top-level `field`, with its `value` as a variant."""
    parsed = with_expensive_column(
        lines, "fields", parse_json_object("line", VARIANT_MAP_TYPE)
    )
    keys = F.map_keys("fields")
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    is_superseded = F.array_contains(
        F.slice(keys, F.col("index") + 2, F.size(keys)), F.col("field")
    )
    return (
        with_expensive_column(parsed, "repeats_a_name", has_duplicate_keys)
        .select("*", F.posexplode("fields").alias("index", "field", "value"))
        .filter(~F.col("repeats_a_name") | ~is_superseded)
        .select(*lines.columns, "field", "value")
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the common `data_type` and count the non-null values for each `file_name` and top-level field.

    Each value is reduced to its array nesting depth and leaf type. A conflict in either falls back to string
    at that depth, except that numeric types widen from bigint to decimal to double.
    """
    shape = F.col("shape")
    # A variant cannot distinguish 4.0 or 1e30 from an integer wider than 64 bits, so check the raw JSON text.
    raw_value = F.from_json("line", "map<string, string>")[F.col("field")]
    may_overflow = shape.contains("DOUBLE") | (
        shape.contains(",0)") & shape.rlike(r"\((19|[23][0-9]),0\)")
    )
    shape_counts = (
        explode_json_fields(lines)
        .withColumn(
            "shape", F.substring_index(F.schema_of_variant("value"), "OBJECT", 1)
        )
        .groupBy(
            "file_name",
            "field",
            "shape",
            F.when(may_overflow, ~raw_value.rlike("[.eE]")).alias("huge"),
        )
        .count()
    )
    variant_type = F.regexp_extract(shape, "^(?:ARRAY<)*([A-Z]*)", 1)
    leaf_type = (
        F.when(variant_type == "VOID", F.lit(None))
        .when(
            variant_type.isin("DECIMAL", "DOUBLE"),
            F.when(F.col("huge"), "decimal").otherwise("double"),
        )
        .when(variant_type == "BIGINT", "bigint")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "", "struct")
        .otherwise("string")
    )
    depth = F.regexp_count(shape, F.lit("ARRAY<"))
    field_stats = shape_counts.groupBy("file_name", "field").agg(
        F.collect_set(leaf_type).alias("kinds"),
        F.coalesce(F.min(F.when(leaf_type.isNotNull(), depth)), F.max(depth)).alias(
            "depth"
        ),
        F.max(depth).alias("deepest"),
        F.sum(F.when(shape == "VOID", 0).otherwise(F.col("count"))).alias("n_values"),
    )
    all_numeric = F.forall(
        "kinds", lambda type_name: type_name.isin("bigint", "decimal", "double")
    )
    types_compatible = (F.col("depth") == F.col("deepest")) & (
        (F.size("kinds") == 1) | all_numeric
    )
    common_type = F.coalesce(
        F.when(types_compatible, F.array_max("kinds")), F.lit("string")
    )
    data_type = F.concat(
        F.repeat(F.lit("array<"), F.col("depth")),
        common_type,
        F.repeat(F.lit(">"), F.col("depth")),
    )
    return field_stats.select(
        "file_name", "field", data_type.alias("data_type"), "n_values"
    )


def infer_staged_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the table schema of each staged file from all of its lines."""
    return infer_field_types(
        open_dump(spark, source).rows(STAGED_LINE).select("file_name", "line")
    )


def count_field_coverage(folders: JsonFolders) -> DataFrame:
    """Count total records and populated values for each table and field of a JSON dataset."""
    lines = union_all(
        folders.lines(spec).select(F.lit(spec.name).alias("table_name"), "line")
        for spec in DATASET
    )
    record_counts = lines.groupBy("table_name").agg(F.count("*").alias("n_records"))
    populated_count = F.count_if(has_value(F.col("value"))).alias("n_values")
    value_counts = (
        explode_json_fields(lines).groupBy("table_name", "field").agg(populated_count)
    )
    return value_counts.join(record_counts, "table_name").select(
        "table_name", "field", "n_records", "n_values"
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and empty counts and the maximum length for each table and column.

    All columns are unpivoted into one long DataFrame of cells, so each table is scanned and shuffled only once.
    """
    column_keys = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    cells = union_all(
        df.select(
            F.inline(
                F.array(
                    *[
                        _encode_cell(column_keys.index((table, f.name)), f)
                        for f in df.schema
                    ]
                )
            )
        )
        for table, df in tables.items()
    )
    count = F.col("count")
    column_stats = (
        cells.groupBy("column", "value", "length")
        .count()
        .groupBy("column")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), count)).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.sum(F.when(F.col("length") == 0, count)).alias("n_empty"),
            F.max("length").alias("max_length"),
        )
    )
    indexed_keys = [(index, *key) for index, key in enumerate(column_keys)]
    columns = create_small_df(
        cells.sparkSession,
        indexed_keys,
        "column int, table_name string, column_name string",
    )
    counts = [
        zero_if_null(name).alias(name)
        for name in ("n_rows", "n_null", "n_distinct", "n_empty")
    ]
    return columns.join(column_stats, "column", "left").select(
        "table_name", "column_name", *counts, "max_length"
    )


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Run `profile_tables` on the five raw tables of a dump."""
    dump = open_dump(spark, source)
    return profile_tables(
        {spec.dump_name: dump.delivered(spec).drop("line_no") for spec in DATASET}
    )


def _encode_cell(column_index: int, field: StructField) -> Column:
    """Encode a cell as (column index, canonical string, length). Long values are SHA-256 hashed for the shuffle."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, StringType):
        text, length = value, F.length(value)
    elif isinstance(field.dataType, ArrayType):
        text = F.to_json(value)
        length = F.array_size(value)
    else:
        text = F.regexp_replace(value.cast("string"), r"^-(?=0\.0$)", "")
        length = F.lit(None)
    encoded = F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
    return F.struct(
        F.lit(column_index).alias("column"),
        encoded.alias("value"),
        length.cast("bigint").alias("length"),
    )
