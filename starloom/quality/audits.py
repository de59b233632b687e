"""Audit a parsed dump's keys, referential integrity and totals, and diff it against the next dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from starloom.functions.columns import create_small_df, union_all, zero_if_null
from starloom.functions.sets import to_sorted_set
from starloom.operators.keys import has_non_null_key
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import (
    BUSINESS,
    CHECKIN,
    DATASET,
    EMPTY_LIST_SENTINEL,
    NEXT_BUSINESS,
    REVIEW,
    TIP,
    USER,
    TableSpec,
)


def null_key_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's null-key rows, which a keyed store would reject. Unlike `key_audit`, this shuffles no rows."""
    dump = open_dump(spark, source)
    return union_all(
        dump.rows(spec).select(
            F.lit(spec.dump_name).alias("table_name"),
            F.count_if(~has_non_null_key(spec.key)).alias("null_key_rows"),
        )
        for spec in DATASET
    )


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's null-key rows, duplicate keys, and duplicate keys with conflicting rows.

    Rows are compared by a 64-bit content hash to avoid shuffling text columns.
    """
    dump = open_dump(spark, source)

    def audit_table(spec: TableSpec) -> DataFrame:
        content_columns = [
            F.col(f.name) + 0.0 if f.dataType == DoubleType() else F.col(f.name)
            for f in spec.schema
        ]
        key_stats = (
            dump.rows(spec)
            .select(
                *spec.key,
                F.xxhash64(F.to_json(F.struct(*content_columns))).alias("content"),
            )
            .groupBy(*spec.key)
            .agg(
                F.count("*").alias("rows"),
                (F.min("content") != F.max("content")).alias("conflict"),
            )
        )
        has_key = has_non_null_key(spec.key)
        row_count = F.col("rows")
        return key_stats.select(
            F.lit(spec.dump_name).alias("table_name"),
            zero_if_null(F.sum(row_count)).alias("n_rows"),
            zero_if_null(F.sum(F.when(~has_key, row_count))).alias("null_key_rows"),
            F.count_if(has_key).alias("n_keys"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("conflict")).alias("conflicting_keys"),
            zero_if_null(F.max(F.when(has_key, row_count))).alias("max_rows_per_key"),
        )

    return union_all(map(audit_table, DATASET))


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the null and orphaned references that an inner join would silently drop."""
    dump = open_dump(spark, source)
    friends = F.explode(F.array_remove("friends", EMPTY_LIST_SENTINEL))
    foreign_keys = [
        *[
            (spec, "business_id", F.col("business_id"), BUSINESS)
            for spec in (REVIEW, TIP, CHECKIN)
        ],
        *[(spec, "user_id", F.col("user_id"), USER) for spec in (REVIEW, TIP)],
        (USER, "friends", friends, USER),
    ]
    reference_names = [
        f"{spec.dump_name}.{column}" for spec, column, _, _ in foreign_keys
    ]
    references = union_all(
        dump.rows(spec).select(
            F.lit(name).alias("reference"),
            F.lit(target.name).alias("target"),
            value.alias("id"),
        )
        for name, (spec, _, value, target) in zip(reference_names, foreign_keys)
    )
    target_ids = union_all(
        dump.rows(spec).select(
            F.lit(spec.name).alias("target"), F.col(spec.key[0]).alias("id")
        )
        for spec in (BUSINESS, USER)
    )
    resolved = (
        references.groupBy("reference", "target", "id")
        .count()
        .join(
            target_ids.distinct().withColumn("found", F.lit(True)),
            ["target", "id"],
            "left",
        )
    )
    count = F.col("count")
    is_orphan = F.col("id").isNotNull() & F.col("found").isNull()
    return (
        union_all(
            [
                resolved,
                create_small_df(
                    spark, [(name,) for name in reference_names], "reference string"
                ),
            ]
        )
        .groupBy("reference")
        .agg(
            zero_if_null(F.sum(count)).alias("n_refs"),
            zero_if_null(F.sum(F.when(F.col("id").isNull(), count))).alias("null_refs"),
            zero_if_null(F.sum(F.when(is_orphan, count))).alias("orphan_refs"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def listed_totals_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each business's listed review count and stars against the reviews in the dump."""
    dump = open_dump(spark, source)
    rounded_avg_stars = F.floor(F.avg("stars") * 2 + 0.5) / 2
    actual = (
        dump.current(REVIEW)
        .groupBy("business_id")
        .agg(F.count("*").alias("found_count"), rounded_avg_stars.alias("found_stars"))
    )
    listed = dump.current(
        BUSINESS,
        "business_id",
        listed_count=F.col("review_count"),
        listed_stars=F.col("stars"),
    )
    actual_count = zero_if_null("found_count")
    return listed.join(actual, "business_id", "left").select(
        "business_id",
        "listed_count",
        actual_count.alias("found_count"),
        (F.col("listed_count") - actual_count).alias("count_gap"),
        "listed_stars",
        "found_stars",
        (F.col("listed_stars") == F.col("found_stars")).alias("stars_agree"),
    )


def business_dump_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the businesses 'added', 'removed' or 'changed' in the next dump, with the columns that changed.

    Arrays are compared as sets, and a null array equals an empty one.
    """
    dump = open_dump(spark, source)
    non_key_fields = sorted(
        (f for f in BUSINESS.schema if f.name not in BUSINESS.key),
        key=lambda field: field.name,
    )
    content = F.struct(*map(_normalize_for_comparison, non_key_fields))
    joined = dump.current(BUSINESS, "business_id", old=content).join(
        dump.current(NEXT_BUSINESS, "business_id", new=content), "business_id", "full"
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",",
        *[F.when(~old[f.name].eqNullSafe(new[f.name]), f.name) for f in non_key_fields],
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "business_id",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    )


def _normalize_for_comparison(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(to_sorted_set(field.name), F.array()).alias(field.name)
    return F.col(field.name)
