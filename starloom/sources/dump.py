"""Readers for dumps, the input to every report, backed by a directory of Parquet tables or by loaded tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField

from starloom.functions.columns import quoted
from starloom.operators.keys import ROW_NUMBER_COLUMN, get_latest_by_key
from starloom.sources.tables import REVIEW, TableSpec


class Dump:
    """A directory of raw data with one `NAME.parquet` per table. Keys may be null or duplicated."""

    is_collapsed = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def delivered(self, spec: TableSpec) -> DataFrame:
        """Read all rows with every column present in the source files."""
        return self.spark.read.parquet(self._path(spec))

    def rows(self, spec: TableSpec) -> DataFrame:
        """Read all rows with the declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(spec.dump_columns).parquet(self._path(spec))

    def current(self, spec: TableSpec, *columns: str, **derived: Column) -> DataFrame:
        """Select the given columns, deduplicating to the latest row per non-null key if the spec's key is unique.

        `derived` columns are computed first so that, for example, a text's length is shuffled instead of the text.
        """
        df = self.rows(spec)
        df = df.withColumns(derived) if derived else df
        output_columns = [*columns, *derived]
        if spec.key_is_unique and not self.is_collapsed:
            return get_latest_by_key(df, spec.key, columns=output_columns)
        return df.selectExpr(output_columns or "*")

    def with_review_text(self, reviews: DataFrame) -> DataFrame:
        """Add the `text` column to `reviews` by joining on `review_id` and `line_no`.

        Review text makes up most of a dump's size. Joining it last means it is shuffled only once.
        """
        texts = self.rows(REVIEW).select("line_no", "review_id", "text")
        return reviews.join(texts, ["line_no", "review_id"])

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.dump_name}.parquet"


class LoadedDump(Dump):
    """A dump backed by already deduplicated keyed tables, looked up by logical name."""

    is_collapsed = True

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self.tables = tables

    def delivered(self, spec: TableSpec) -> DataFrame:
        df = self._table(spec)
        return df.selectExpr(
            *_line_no_exprs(spec, df),
            *map(quoted, df.drop("line_no", ROW_NUMBER_COLUMN).columns),
        )

    def rows(self, spec: TableSpec) -> DataFrame:
        df = self._table(spec)
        actual_types = {field.name: field.dataType for field in df.schema}
        column_exprs = [
            _conform_column_expr(field, actual_types.get(field.name))
            for field in spec.schema
        ]
        return df.selectExpr(*_line_no_exprs(spec, df), *column_exprs)

    def _table(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self.tables:
            raise LookupError(
                f"a loaded dataset has no {spec.dump_name}; this query needs a dump folder"
            )
        return self.tables[spec.name]


Source = str | Dump


def open_dump(spark: SparkSession, source: Source) -> Dump:
    """Open the dump at the given path, or return `source` unchanged if it is already a `Dump`."""
    return source if isinstance(source, Dump) else Dump(spark, str(source))


def _line_no_exprs(spec: TableSpec, df: DataFrame) -> list[str]:
    """Build the SQL for `line_no`, if the spec has one: the row number stored at load time, or else a key hash."""
    stored_columns = [
        name for name in (ROW_NUMBER_COLUMN, "line_no") if name in df.columns
    ]
    row_id_expr = (
        stored_columns[0] if stored_columns else f"xxhash64({', '.join(spec.key)})"
    )
    return [f"{row_id_expr} AS line_no"] if spec.has_line_no else []


def _conform_column_expr(field: StructField, actual_type: DataType | None) -> str:
    """Build the SQL that casts a column to its declared type, or yields null if the column is missing.

    Numeric columns are not cast to other numeric types, which preserves half-star ratings.
    """
    name, expected_type = field.name, field.dataType
    if actual_type == expected_type or (
        isinstance(actual_type, NumericType) and isinstance(expected_type, NumericType)
    ):
        return name
    can_cast = actual_type is not None and isinstance(
        actual_type, ArrayType
    ) == isinstance(expected_type, ArrayType)
    return f"try_cast({name if can_cast else 'NULL'} AS {expected_type.simpleString()}) AS {name}"
