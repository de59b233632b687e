"""Write the parsed tables of a dump to storage. Jobs use scratch space if no store or folder is given."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import side_by_side
from starloom.functions.columns import create_small_df, union_all
from starloom.functions.dates import parse_iso_date
from starloom.functions.sets import format_set
from starloom.operators.keys import SURROGATE_KEY, has_non_null_key, get_latest_by_key
from starloom.scratch import scratch_folder
from starloom.settings import Settings
from starloom.sources.dataset import dataset_sizes, open_dataset, open_storage
from starloom.sources.dump import Source, open_dump
from starloom.sources.store import TableStore, scratch_store
from starloom.sources.store_types import UnstorableColumnError, store_type
from starloom.sources.tables import (
    BUSINESS,
    CHECKIN,
    DATASET,
    NEXT_BUSINESS,
    REVIEW_CHANGE,
    TIP,
    TableSpec,
)

log = logging.getLogger(__name__)


def store_dump(spark: SparkSession, source: Source, settings: Settings) -> None:
    """Write a dump's five tables to the configured storage. Table storage deduplicates by key; JSON keeps all rows."""
    dump = open_dump(spark, source)
    storage = open_storage(spark, settings)
    side_by_side(
        spark, lambda spec: storage.create(spec, dump.delivered(spec)), DATASET
    )


def compare_storages(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Store a dump as both JSON files and keyed tables, and return per-table row and key counts for each backend."""
    if settings is None:
        store = scratch_store(spark)
        settings = Settings(
            staging=scratch_folder(spark, "files").path,
            target=store.location,
            database=store.database,
        )

    def store_and_count(backend: str) -> DataFrame:
        backend_settings = replace(settings, storage=backend)
        store_dump(spark, source, backend_settings)
        return dataset_sizes(open_dataset(spark, backend_settings)).select(
            F.lit(backend).alias("storage"), "*"
        )

    return union_all(side_by_side(spark, store_and_count, ["file", "table"]))


def store_tips_by_key(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Store tips keyed by user and business, keeping the last line per key, and read the table back."""
    store = store or scratch_store(spark)
    tips = open_dump(spark, source).delivered(TIP)
    null_key_count = tips.filter(~has_non_null_key(TIP.key)).count()
    log.log(
        logging.WARNING if null_key_count else logging.INFO,
        "%d tips have a null key and are not stored",
        null_key_count,
    )
    store.create(TIP, tips)
    return store.read(TIP).select(
        "user_id", "business_id", "line_no", "date", "text", "likes"
    )


def latest_tips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest tip by date for each user and business, for sources with arbitrary line order.

    Ties on date are broken by content, so the result does not depend on row order.
    """
    tips = open_dump(spark, source).rows(TIP).withColumn("day", parse_iso_date("date"))
    return get_latest_by_key(
        tips, TIP.key, ["day", "likes", "text", "date"], columns=TIP.schema.names
    )


def store_checkins_surrogate_key(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Store each check-in row under a unique surrogate key, and read the table back."""
    store = store or scratch_store(spark)
    store.create(CHECKIN, open_dump(spark, source).delivered(CHECKIN))
    checkins = store.read(CHECKIN)
    if not checkins.groupBy(SURROGATE_KEY).count().filter(F.col("count") > 1).isEmpty():
        raise RuntimeError(
            f"table {store.name_of(CHECKIN)} holds a {SURROGATE_KEY} more than once"
        )
    return checkins.select(
        "business_id", SURROGATE_KEY, format_set("time").alias("time_set")
    )


def store_businesses_as_sets(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Try to load the current and next business files into one table, and read it back with set columns as strings.

    A load never modifies a completed table, so only the first file is stored; use `upsert_next_dump` to merge both.
    """
    store = store or scratch_store(spark)
    dump = open_dump(spark, source)
    for spec in (BUSINESS, NEXT_BUSINESS):
        store.create(BUSINESS, dump.delivered(spec))
    set_columns = [
        format_set(name).alias(name) for name in ("attributes", "categories", "hours")
    ]
    return store.read(BUSINESS).select("business_id", "name", "city", *set_columns)


def check_store_types(
    spark: SparkSession, source: Source, store: TableStore | None = None
) -> DataFrame:
    """Report each source column's store type and whether the store accepts its table. No rows are read or written."""
    store, dump = store or scratch_store(spark), open_dump(spark, source)

    def check_schema(spec: TableSpec) -> list[tuple]:
        df = dump.delivered(spec)
        is_accepted = store.any_type or all(
            store_type(field.dataType) for field in df.schema
        )
        if not is_accepted:
            try:
                store.create(spec, df)
            except UnstorableColumnError as error:
                log.warning("%s", error)
        return [
            (spec.dump_name, f.name, position, store_type(f.dataType), is_accepted)
            for position, f in enumerate(df.schema, 1)
        ]

    results = side_by_side(
        spark, check_schema, (*DATASET, NEXT_BUSINESS, REVIEW_CHANGE)
    )
    schema = "table_name string, column_name string, position int, store_type string, table_accepted boolean"
    return create_small_df(spark, [row for rows in results for row in rows], schema)
