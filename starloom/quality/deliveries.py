"""Data quality checks on a raw dump's archives and staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from starloom.filesystem import Location
from starloom.functions.columns import union_all, with_expensive_column
from starloom.functions.json_values import (
    cast_variant_strict,
    has_value,
    is_blank,
    parse_json_record,
)
from starloom.operators.joins import skew_join
from starloom.operators.keys import NullKeyError
from starloom.scratch import materialize, scratch_folder, temporary_folder
from starloom.sources.archives import inventory, scan_archives
from starloom.sources.dump import Source, open_dump
from starloom.sources.folders import write_once
from starloom.sources.json_lines import line_key
from starloom.sources.tables import ARCHIVE, DATASET, REVIEW, STAGED_LINE

REVIEW_FIELDS = "review_id string, user_id string, business_id string, date string, text string, stars double, useful bigint"
QUARANTINE_COLUMNS = (
    "line_no bigint, file_name string, reason string, kept_line_no bigint, line string"
)


def archive_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every entry in the dump's archives, flagging corrupt archives, unsafe paths and duplicate paths."""
    archives = (
        open_dump(spark, source).rows(ARCHIVE).withColumnRenamed("path", "archive")
    )
    entries = inventory(materialize(scan_archives(archives)))
    return entries.select("archive_id", "position", "entry_name", "n_bytes", "status")


def parse_with_schema(lines: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse non-blank lines with the given schema, reporting errors in `status` instead of failing.

    Lines that are not JSON objects are marked 'corrupt' and preserved in `corrupt_record`. Values of the wrong
    type become null and mark their line 'mistyped'. String fields accept any value verbatim.
    """
    schema = StructType.fromDDL(schema_ddl)
    record = F.col("record")
    casts = {
        f.name: cast_variant_strict(record[f.name], f.dataType)
        for f in schema
        if f.dataType != StringType()
    }
    raw_schema = StructType(
        [StructField(f.name, VariantType()) if f.name in casts else f for f in schema]
    )
    status = F.when(record.isNull(), "corrupt")
    for name, value in casts.items():
        status = status.when(has_value(record[name]) & value.isNull(), "mistyped")
    return with_expensive_column(
        lines.filter(~is_blank("line")), "record", parse_json_record("line", raw_schema)
    ).select(
        *lines.drop("line").columns,
        status.otherwise("ok").alias("status"),
        *[casts.get(name, record[name]).alias(name) for name in schema.names],
        F.when(record.isNull(), F.col("line")).alias("corrupt_record"),
    )


def parse_staged_reviews(
    spark: SparkSession, source: Source, fields: str = REVIEW_FIELDS
) -> DataFrame:
    """Parse the staged review file with the DDL schema `fields`, retaining corrupt and mistyped lines."""
    lines = (
        open_dump(spark, source)
        .rows(STAGED_LINE)
        .filter(F.col("file_name") == REVIEW.file_name())
    )
    return parse_with_schema(lines.select("line_no", "line"), fields)


def quarantine_staged_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    strict_keys: bool = False,
) -> DataFrame:
    """Write the lines a load would reject to Parquet, partitioned by file and reason, and read them back.

    The reasons are 'unknown_file', 'blank', 'corrupt', 'null_key' and 'superseded'. Superseded lines reference the
    retained line in `kept_line_no`. With `strict_keys`, a null key raises `NullKeyError` and nothing is written.
    """
    lines = open_dump(spark, source).rows(STAGED_LINE)
    quarantine_dir = Location(spark, target or scratch_folder(spark, "quarantine").path)

    def write_rejected_lines(output_dir: Location) -> None:
        with temporary_folder(spark, "classified") as temp_dir:
            classified = materialize(_classify_lines(lines), temp_dir)
            null_key_count = (
                classified.filter(F.col("reason") == "null_key").count()
                if strict_keys
                else 0
            )
            if null_key_count:
                raise NullKeyError(f"{null_key_count} staged lines lack their key")
            # Unknown files share one partition, so the partition count stays bounded regardless of the data.
            file_partition = F.when(
                F.col("reason") == "unknown_file", "other"
            ).otherwise(F.col("file_name"))
            rejected = lines.join(
                _get_rejected_lines(classified), "line_no"
            ).withColumn("file", file_partition)
            rejected.write.parquet(output_dir.path, partitionBy=["file", "reason"])

    write_once(quarantine_dir, write_rejected_lines)
    schema = StructType.fromDDL(QUARANTINE_COLUMNS)
    return spark.read.schema(schema).parquet(quarantine_dir.path).select(schema.names)


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Return each line's `key` and its rejection `reason`, if any, from row-level checks only."""
    file_name = F.col("file_name")
    key = F.coalesce(
        *[
            F.when(file_name == spec.file_name(), line_key("line", spec))
            for spec in DATASET
        ]
    )
    reason = (
        F.when(~file_name.isin([spec.file_name() for spec in DATASET]), "unknown_file")
        .when(is_blank("line"), "blank")
        .when(F.col("key").isNull(), "corrupt")
        .when(F.size("key") == 0, "null_key")
    )
    return with_expensive_column(lines, "key", key).select(
        "line_no", "file_name", "key", reason.alias("reason")
    )


def _get_rejected_lines(classified: DataFrame) -> DataFrame:
    unique_key_files = [spec.file_name() for spec in DATASET if spec.key_is_unique]
    dedup_candidates = classified.filter(
        F.col("reason").isNull() & F.col("file_name").isin(unique_key_files)
    )
    duplicate_keys = (
        dedup_candidates.groupBy("file_name", "key")
        .agg(F.max("line_no").alias("kept_line_no"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    superseded = (
        skew_join(dedup_candidates, duplicate_keys, ["file_name", "key"])
        .filter(F.col("line_no") < F.col("kept_line_no"))
        .select("line_no", F.lit("superseded").alias("reason"), "kept_line_no")
    )
    return union_all(
        [
            classified.filter(F.col("reason").isNotNull()).select("line_no", "reason"),
            superseded,
        ]
    )
