"""Storage for keyed tables in a Spark catalog database."""

from __future__ import annotations

import dataclasses
import json
import logging
import threading
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.filesystem import RunOwnedDirectory, Location
from starloom.functions.columns import create_empty_df, quoted
from starloom.functions.sets import arrays_to_sets
from starloom.operators.keys import (
    POSITION_COLUMN,
    SURROGATE_KEY,
    WRITE_ORDER,
    MissingKeyColumnError,
    has_non_null_key,
    get_latest_by_key,
    require_non_null_keys,
    require_unique_keys,
    with_surrogate_key,
)
from starloom.scratch import register_cleanup, scratch_folder
from starloom.sources.folders import VersionedTable
from starloom.sources.store_types import check_storable
from starloom.sources.tables import TableSpec

BUCKETS_FILE = "_buckets"
KEY_FILE = "_key.json"
VERSION_PROPERTY = "starloom.version"
_CONTENT_HASH_COLUMN = "__content"

log = logging.getLogger(__name__)


def enforce_unique_key(
    df: DataFrame, spec: TableSpec, order_by: Sequence[str] = WRITE_ORDER
) -> DataFrame:
    """Deduplicate to the latest row per key, or add a surrogate key if the spec allows duplicate keys.

    If any `order_by` column is missing, rows are ordered by a content hash so that reruns are deterministic.
    """
    if not spec.key_is_unique and SURROGATE_KEY not in df.columns:
        return with_surrogate_key(df.filter(has_non_null_key(spec.key)))
    if not spec.key_is_unique:
        df = df.withColumn(SURROGATE_KEY, F.coalesce(SURROGATE_KEY, F.uuid()))
    if set(order_by) <= set(df.columns):
        return get_latest_by_key(df, _primary_key_columns(spec), order_by)
    hashed = df.withColumn(_CONTENT_HASH_COLUMN, F.xxhash64(F.to_json(F.struct("*"))))
    return get_latest_by_key(
        hashed, _primary_key_columns(spec), [_CONTENT_HASH_COLUMN]
    ).drop(_CONTENT_HASH_COLUMN)


class TableStore:
    """A database of Parquet tables with enforced keys, registered in the catalog only once fully written.

    Commit state is stored on the filesystem, so a new session with an empty catalog can rediscover the tables.
    `location` defaults to the database's warehouse directory, `table_names` maps logical names to physical
    names, and `any_type` disables column type validation. If `buckets` is set, new tables are bucketed and
    sorted by key so that later merges do not shuffle them.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table_names: Mapping[str, str] | None = None,
        any_type: bool = False,
        buckets: int = 0,
    ) -> None:
        self.spark = spark
        self.database = database
        self.location = location
        self.table_names = table_names or {}
        self.any_type = any_type
        self.buckets = buckets
        self._creating = threading.Lock()
        self._written: dict[str, list[RunOwnedDirectory]] = defaultdict(list)

    def name_of(self, spec: TableSpec) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{quoted(self.database)}.{quoted(self._physical_name(spec))}"

    def exists(self, spec: TableSpec) -> bool:
        return self.version_of(spec) is not None or self.spark.catalog.tableExists(
            self.name_of(spec)
        )

    def skips(self, spec: TableSpec) -> bool:
        """Return whether a load should skip the table because it already exists, logging a warning if so."""
        already_exists = self.exists(spec)
        if already_exists:
            log.warning("table %s is already finished; skipping it", self.name_of(spec))
        return already_exists

    def read(self, spec: TableSpec) -> DataFrame:
        version = self.version_of(spec)
        if version and self._registered_version(spec) != version.name:
            self._register(
                self._as_created(spec),
                version,
                self.spark.read.parquet(version.path).schema,
            )
        if not version and not self.exists(spec) and self._awaited(spec).exists():
            return create_empty_df(self.spark, spec.schema)
        return self.spark.table(self.name_of(spec))

    def version_of(self, spec: TableSpec) -> Location | None:
        """Return the immutable directory of the table's current version, if any."""
        return self._versions(spec).current()

    def await_delivery(self, spec: TableSpec) -> None:
        """Mark a table as pending, so it reads as empty until created but is not treated as committed."""
        self._awaited(spec).make_folder()

    def create(
        self,
        spec: TableSpec,
        df: DataFrame,
        order_by: Sequence[str] = WRITE_ORDER,
        strict: bool = False,
    ) -> bool:
        """Create a table from `df` with the key of `spec`, as in `replace`. Return False if it already exists."""
        if self.skips(spec):
            return False
        self.replace(spec, df, order_by, strict)
        return True

    def replace(
        self,
        spec: TableSpec,
        df: DataFrame,
        order_by: Sequence[str] = WRITE_ORDER,
        strict: bool = False,
    ) -> None:
        """Overwrite the table with raw data, which may add columns. Readers see the old version until the commit.

        Rows are deduplicated on the key the table was created with, keeping the latest by `order_by`. Rows with
        a null in their key are dropped, or fail the write if `strict` is set. A missing key column always fails.
        """
        spec = self._as_created(spec)
        self.check(spec, df.schema)
        if strict:
            require_non_null_keys(df, spec.key, self.name_of(spec))
        self._publish(
            spec, enforce_unique_key(df, spec, order_by).drop(POSITION_COLUMN)
        )

    def replace_in(self, edition: Location, spec: TableSpec, df: DataFrame) -> Location:
        """Stage a `replace` that takes effect when `edition` commits. Return the new version's directory."""
        spec = self._as_created(spec)
        self.check(spec, df.schema)
        return self._publish(spec, enforce_unique_key(df, spec), edition)

    def rewrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table with already deduplicated data, such as a merge result.

        Uniqueness is validated using only the key columns.
        """
        spec = self._as_created(spec)
        self.check(spec, df.schema)
        require_unique_keys(df, _primary_key_columns(spec), self.name_of(spec))
        self._publish(spec, df)

    def check(self, spec: TableSpec, schema: StructType) -> None:
        """Raise if the schema is missing a key column or has types that this store does not allow."""
        if missing_columns := [
            column for column in spec.key if column not in schema.names
        ]:
            raise MissingKeyColumnError(
                f"table {self.name_of(spec)} needs its key column {', '.join(missing_columns)}"
            )
        if not self.any_type:
            check_storable(
                StructType(
                    [field for field in schema if field.name != POSITION_COLUMN]
                ),
                self.name_of(spec),
            )

    def erase_history(self, spec: TableSpec) -> list[str]:
        """Delete old versions written by this instance and return the paths of those left by other writers."""
        current_version = self.version_of(spec)
        for version in self._written[self._physical_name(spec)]:
            if version.name != current_version.name:
                version.remove()
        return [
            folder.path
            for folder in self._versions(spec).attempts()
            if not current_version or folder.name != current_version.name
        ]

    @cached_property
    def folder(self) -> Location:
        requested_location = (
            self.location and Location(self.spark, self.location).qualified()
        )
        if not self.spark.catalog.databaseExists(quoted(self.database)):
            if requested_location:
                return Location(self.spark, requested_location)
            self._create_database()
        actual_location = Location.from_uri(
            self.spark,
            self.spark.catalog.getDatabase(quoted(self.database)).locationUri,
        )
        if requested_location and actual_location.qualified() != requested_location:
            raise ValueError(
                f"database {self.database} exists already at {actual_location}, not at {requested_location}"
            )
        if (
            not requested_location
            and actual_location.scheme() == "file"
            and not self.spark.sparkContext.master.startswith("local")
        ):
            raise ValueError(
                f"the warehouse folder {actual_location} may be on one machine only; name a shared target"
            )
        return actual_location

    def _physical_name(self, spec: TableSpec) -> str:
        return self.table_names.get(spec.name, spec.name)

    def _versions(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.folder / self._physical_name(spec))

    def _awaited(self, spec: TableSpec) -> Location:
        return self.folder / "_awaited" / self._physical_name(spec)

    def _as_created(self, spec: TableSpec) -> TableSpec:
        """Return `spec` with the table's persisted key definition, if there is one."""
        version = self.version_of(spec)
        if not version or not (version / KEY_FILE).exists():
            return spec
        key, is_unique = json.loads((version / KEY_FILE).read_text())
        return dataclasses.replace(spec, key=tuple(key), key_is_unique=is_unique)

    def _publish(
        self, spec: TableSpec, df: DataFrame, edition: Location | None = None
    ) -> Location:
        normalized = arrays_to_sets(df)
        current_version = self.version_of(spec)
        if current_version is None and self.spark.catalog.tableExists(
            self.name_of(spec)
        ):
            raise ValueError(
                f"table {self.name_of(spec)} was not written by this library and is left as it is"
            )
        buckets = (
            _read_bucket_count(current_version) if current_version else self.buckets
        )
        version = self._versions(spec).publish(
            lambda folder: self._write(spec, normalized, folder, buckets), edition
        )
        self._written[self._physical_name(spec)].append(version)
        if not edition:
            self._register(spec, version, normalized.schema)
        return version

    def _registered_version(self, spec: TableSpec) -> str | None:
        """Return the version registered in the catalog, or None if the table is missing or not from this library."""
        name = self.name_of(spec)
        if not self.spark.catalog.tableExists(name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            VERSION_PROPERTY
        )

    def _create_database(self) -> None:
        location_clause = (
            f"LOCATION {_quote_sql_string(self.folder.path)}" if self.location else ""
        )
        with self._creating:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} {location_clause}"
            )

    def _write(
        self, spec: TableSpec, df: DataFrame, version: Location, buckets: int
    ) -> None:
        (version / KEY_FILE).write_text(json.dumps([spec.key, spec.key_is_unique]))
        if not buckets:
            df.write.parquet(version.path, mode="append")
            return
        (version / BUCKETS_FILE).write_text(str(buckets))
        # Spark only supports bucketed writes to tables. The staging table is external, so dropping it keeps the files.
        staging_table = f"{quoted(self.database)}.{version.name.replace('-', '_')}"
        self._create_table(staging_table, spec, version, df.schema.toNullable())
        df.repartition(buckets, *spec.key).write.insertInto(staging_table)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _register(self, spec: TableSpec, version: Location, schema: StructType) -> None:
        """Point the catalog's external table at `version`, recreating it only if columns were changed or dropped."""
        name, location, schema, key = (
            self.name_of(spec),
            _quote_sql_string(version.path),
            schema.toNullable(),
            ", ".join(spec.key),
        )
        properties = f"TBLPROPERTIES ('{VERSION_PROPERTY}' = {_quote_sql_string(version.name)}, 'key' = {_quote_sql_string(key)})"
        if self._registered_version(spec):
            existing_schema = self.spark.table(name).schema
            if all(field in schema.fields for field in existing_schema):
                if added_columns := StructType(
                    [field for field in schema if field not in existing_schema.fields]
                ):
                    self.spark.sql(
                        f"ALTER TABLE {name} ADD COLUMNS ({added_columns.toDDL()})"
                    )
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                self.spark.sql(f"ALTER TABLE {name} SET {properties}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self._create_table(name, spec, version, schema, properties)

    def _create_table(
        self,
        name: str,
        spec: TableSpec,
        version: Location,
        schema: StructType,
        extra_clauses: str = "",
    ) -> None:
        buckets = _read_bucket_count(version)
        key = ", ".join(map(quoted, spec.key))
        location = _quote_sql_string(version.path)
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
            if buckets
            else ""
        )
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {location} {extra_clauses}"
        )


def scratch_store(spark: SparkSession, any_type: bool = False) -> TableStore:
    """Return a store backed by a new, empty scratch database, for jobs with no explicit target."""
    folder = scratch_folder(spark, "scratch")
    database = folder.name.replace("-", "_")
    register_cleanup(
        spark, lambda: spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    )
    return TableStore(spark, database, folder.path, any_type=any_type)


def _primary_key_columns(spec: TableSpec) -> tuple[str, ...]:
    return spec.key if spec.key_is_unique else (*spec.key, SURROGATE_KEY)


def _read_bucket_count(version: Location) -> int:
    buckets_file = version / BUCKETS_FILE
    return int(buckets_file.read_text()) if buckets_file.exists() else 0


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
