"""Tests for keyed tables: validation, atomic writes and incremental updates."""

import re
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom import cli
from starloom.operators.keys import (
    MissingKeyColumnError,
    NullKeyError,
    DuplicateKeyError,
)
from starloom.plans import exports, maintenance, storing
from starloom.plans.purge import Purge, purge_fake_accounts
from starloom.plans.refresh import refresh_dataset
from starloom.sources.dump import Dump
from starloom.sources.store import TableStore
from starloom.sources.store_types import UnstorableColumnError, store_type
from starloom.sources.tables import (
    BUSINESS,
    CHECKIN,
    NEXT_BUSINESS,
    REVIEW,
    REVIEW_CHANGE,
    TIP,
    USER,
    TableSpec,
)
from starloom.statements import get_query_sql
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.dumps import read_table

UNSUPPORTED_TYPES = [
    "boolean",
    "float",
    "date",
    "binary",
    "decimal(9,0)",
    "map<int,int>",
    "array<struct<a:int>>",
]
NUMBERS = TableSpec("numbers", "numbers", ("id",), "id bigint")
PAIRS = TableSpec("pairs", "pairs", ("id", "part"), "id bigint, part bigint")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, f"db_{uuid.uuid4().hex}", str(tmp_path / "it's a db"))


def inject_failure(df):
    return df.withColumn("id", F.raise_error("made-up failure").cast("bigint"))


@pytest.mark.parametrize(
    ("spark_type", "expected"),
    [
        ("string", "varchar"),
        ("int", "int"),
        ("bigint", "bigint"),
        ("array<array<double>>", "set<set<double>>"),
    ]
    + [(unsupported_type, None) for unsupported_type in UNSUPPORTED_TYPES],
)
def test_maps_spark_types_to_store_types(spark, spark_type, expected):
    assert store_type(DataType.fromDDL(spark_type)) == expected


def test_create_rejects_and_reports_unsupported_columns(spark, awkward, store):
    with pytest.raises(UnstorableColumnError, match="is_claimed .* services"):
        store.create(BUSINESS, Dump(spark, awkward).delivered(NEXT_BUSINESS))
    assert not store.exists(BUSINESS) and not Path(store.location).exists()


def test_create_skips_committed_table(spark, store, caplog):
    assert store.create(NUMBERS, spark.range(2))
    assert not store.create(NUMBERS, spark.range(5).toDF("other"))
    assert "already finished" in caplog.text
    assert_rows(spark.sql(f"SELECT id FROM {store.database}.numbers"), [(0,), (1,)])


def test_table_created_outside_store_is_not_overwritten(spark):
    store = TableStore(spark, f"db_{uuid.uuid4().hex}")
    assert store.create(PAIRS, spark.range(1).selectExpr("id", "id AS part"))
    spark.range(3).write.saveAsTable(store.name_of(NUMBERS))
    assert not store.create(NUMBERS, spark.range(1))
    with pytest.raises(ValueError, match="left as it is"):
        store.replace(NUMBERS, spark.range(1))
    assert (store.read(PAIRS).count(), store.read(NUMBERS).count()) == (1, 3)


def test_rejects_database_location_mismatch(spark, store, tmp_path):
    store.create(NUMBERS, spark.range(1))
    with pytest.raises(ValueError, match="exists already at"):
        TableStore(spark, store.database, str(tmp_path / "elsewhere")).read(NUMBERS)


def test_replace_allows_column_type_change(spark, store):
    store.create(NUMBERS, spark.range(2))
    previous_df = store.read(NUMBERS)
    store.replace(NUMBERS, previous_df.selectExpr("id / 2 AS id"))
    assert_rows(store.read(NUMBERS), [(0.0,), (0.5,)])
    assert_rows(previous_df, [(0,), (1,)])


def test_recovers_table_from_files_without_catalog_entry(spark, store):
    store.create(NUMBERS, spark.range(2))
    store.replace(NUMBERS, spark.range(3))
    unregistered_store = TableStore(spark, f"{store.database}_again", store.location)
    assert not unregistered_store.create(NUMBERS, spark.range(9))
    assert unregistered_store.read(NUMBERS).count() == 3


def test_failed_write_preserves_previous_state(spark, store):
    with pytest.raises(PySparkException):
        store.create(NUMBERS, inject_failure(spark.range(0, 1, 1, 1)))
    assert not store.exists(NUMBERS) and not list(
        Path(store.location, "numbers").iterdir()
    )
    store.create(NUMBERS, spark.range(2))
    with pytest.raises(PySparkException):
        store.replace(NUMBERS, inject_failure(store.read(NUMBERS)))
    assert_rows(store.read(NUMBERS), [(0,), (1,)])


def test_ignores_uncommitted_files(spark, store):
    uncommitted_dir = Path(store.location, "numbers", "v00000001-abc")
    spark.range(7).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert store.create(NUMBERS, spark.range(1))
    assert_rows(store.read(NUMBERS), [(0,)])


def test_enforces_primary_key_defined_at_creation(spark, store):
    rows = [
        (4, 1, 1, "last"),
        (1, 1, 1, "first"),
        (2, 1, 2, "other"),
        (3, 1, None, "keyless"),
    ]
    df = spark.createDataFrame(rows, "line_no long, id long, part long, note string")
    with pytest.raises(MissingKeyColumnError, match="key column part"):
        store.create(PAIRS, df.drop("part").limit(0))
    assert store.create(PAIRS, df)
    rekeyed_spec = replace(PAIRS, key=("note",))
    reopened_store = TableStore(spark, store.database, store.location)
    with pytest.raises(NullKeyError, match="id, part"):
        reopened_store.replace(rekeyed_spec, df, strict=True)
    with pytest.raises(NullKeyError, match="id, part"):
        reopened_store.rewrite(rekeyed_spec, df)
    with pytest.raises(DuplicateKeyError, match="id, part"):
        reopened_store.rewrite(rekeyed_spec, df.dropna())
    reopened_store.replace(rekeyed_spec, df)
    assert_rows(reopened_store.read(PAIRS).select("note"), [("last",), ("other",)])


def test_checkin_surrogate_keys_are_unique_and_stable(spark, any_dump, store):
    stored_df = storing.store_checkins_surrogate_key(spark, any_dump, store)
    expected = [
        (
            row["business_id"],
            (
                None
                if row["time"] is None
                else "|".join(sorted(set(row["time"]) - {None}))
            ),
        )
        for row in read_table(any_dump, CHECKIN)
        if row["business_id"] is not None
    ]
    assert_rows(stored_df.drop("key_uuid"), expected)
    keys = {row.key_uuid for row in stored_df.collect()}
    assert len(keys) == len(expected)
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", key) for key in keys
    )
    assert_rows(
        storing.store_checkins_surrogate_key(spark, any_dump, store),
        collect_sorted_rows(stored_df),
    )


def test_logs_tips_with_null_keys(spark, dump_of, caplog):
    storing.store_tips_by_key(
        spark, dump_of(tips=[{"user_id": "u"}, {"business_id": "b"}])
    )
    assert "2 tips have a null key" in caplog.text


def test_review_feed_merge_is_idempotent(spark, awkward, store):
    first_run_rows = collect_sorted_rows(
        maintenance.merge_review_feed(spark, awkward, store)
    )
    assert_rows(maintenance.merge_review_feed(spark, awkward, store), first_run_rows)


def test_cli_merges_into_target(spark, awkward, store):
    target_args = ["--database", store.database, "--target", store.location]
    cli.main(["query", "merge_review_feed", "--dump", awkward, *target_args])
    assert not store.read(REVIEW).filter("origin = 'updated'").isEmpty()


def test_merge_does_not_shuffle_bucketed_table(
    spark, awkward, store, many_tasks, capsys
):
    bucketed_store = TableStore(spark, store.database, store.location, buckets=8)
    merged_df = maintenance.merge_review_feed(spark, awkward, bucketed_store)
    assert_matches_sql(merged_df, get_query_sql(maintenance.merge_review_feed), awkward)
    assert [table.name for table in spark.catalog.listTables(store.database)] == [
        "review"
    ]
    recovered_df = TableStore(spark, f"{store.database}_again", store.location).read(
        REVIEW
    )
    remerged_df = maintenance.apply_changes(
        recovered_df, Dump(spark, awkward).rows(REVIEW_CHANGE)
    )
    remerged_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and all("change_id" in columns for columns in shuffle_inputs)
    assert_rows(remerged_df.select(merged_df.columns), collect_sorted_rows(merged_df))


def test_upsert_evolves_schema_only_for_allowed_types(spark, awkward, store):
    with pytest.raises(UnstorableColumnError):
        maintenance.upsert_next_dump(spark, awkward, store)
    assert "services" not in store.read(BUSINESS).columns
    permissive_store = TableStore(spark, store.database, store.location, any_type=True)
    first_run_rows = collect_sorted_rows(
        maintenance.upsert_next_dump(spark, awkward, permissive_store).drop("action")
    )
    assert_rows(
        maintenance.upsert_next_dump(spark, awkward, permissive_store).drop("action"),
        first_run_rows,
    )
    assert spark.table(store.name_of(BUSINESS)).columns[-2:] == [
        "is_claimed",
        "services",
    ]


def test_wide_export_is_partitioned_by_year_and_not_overwritten(
    spark, awkward, empty, tmp_path
):
    exported_count = exports.export_wide_reviews(
        spark, awkward, str(tmp_path / "wide")
    ).count()
    years = sorted(
        path.name.partition("=")[2] for path in tmp_path.glob("wide/review_year=*")
    )
    assert years == ["2015", "2016", "__HIVE_DEFAULT_PARTITION__"]
    assert (
        exports.export_wide_reviews(spark, empty, str(tmp_path / "wide")).count()
        == exported_count
    )


def test_type_validation_writes_nothing(spark, awkward, store, caplog):
    storing.check_store_types(spark, awkward, store)
    assert not Path(store.location).exists() and "is_claimed" in caplog.text


def list_store_files(store) -> list[Path]:
    return sorted(Path(store.location).rglob("*"))


def test_refresh_is_atomic_and_idempotent(spark, awkward, store, monkeypatch):
    def fail_on_reviews(store, snapshot, spec, df, write=TableStore.replace_in):
        if spec is REVIEW:
            raise RuntimeError("made-up failure")
        return write(store, snapshot, spec, df)

    store.any_type = True
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(TableStore, "replace_in", fail_on_reviews)
        refresh_dataset(spark, awkward, store)
    assert "services" not in store.read(BUSINESS).columns
    changes = collect_sorted_rows(refresh_dataset(spark, awkward, store))
    files = list_store_files(store)
    assert (
        "services" in store.read(BUSINESS).columns
        and "origin" in store.read(REVIEW).columns
    )
    assert (
        changes
        and collect_sorted_rows(refresh_dataset(spark, awkward, store)) == changes
        and list_store_files(store) == files
    )


def test_purge_resumes_after_partial_failure_and_removes_all_account_data(
    spark, dump_of, store, monkeypatch
):
    # The accounts and moderation verdicts are synthetic test data.
    def fail_on_tips(store, spec, df, write=TableStore.rewrite):
        if spec is TIP:
            raise RuntimeError("made-up failure")
        write(store, spec, df)

    verdicts = [
        ("r0", "fake"),
        ("r1", "fake"),
        ("r2", "fake"),
        ("r3", "fake"),
        ("r3", "genuine"),
    ]
    dump = dump_of(
        reviews=[
            {"review_id": f"r{i}", "user_id": user}
            for i, user in enumerate(["cheat", "cheat", "ann", "ann"])
        ],
        review_verdicts=[
            {"review_id": review, "verdict": verdict} for review, verdict in verdicts
        ],
        tips=[{"user_id": user, "business_id": "b"} for user in ("cheat", "ann")],
        reviewers=[
            {"user_id": user, "friends": ["cheat", "None", None]}
            for user in ("cheat", "ann")
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(TableStore, "rewrite", fail_on_tips)
        purge_fake_accounts(spark, dump, store)
    result_df = purge_fake_accounts(spark, dump, store)
    assert_matches_sql(result_df, get_query_sql(purge_fake_accounts), dump)
    assert_rows(
        result_df.filter("action = 'changed'"),
        [("reviewers", 2, "ann", "changed", "None")],
    )
    for spec in (REVIEW, TIP, USER):
        assert "cheat" not in str(
            spark.read.parquet(f"{store.location}/{spec.name}/*").collect()
        )
    files = list_store_files(store)
    purge_fake_accounts(spark, dump, store)
    assert list_store_files(store) == files

    next_purge = Purge(TableStore(spark, store.database, store.location))
    remaining_dirs = next_purge.run(spark.createDataFrame([("ann",)], "user_id string"))
    assert len(remaining_dirs) == 3 and all(
        Path(path.removeprefix("file:")).exists() for path in remaining_dirs
    )
