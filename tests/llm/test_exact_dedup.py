"""Tests that the extendible hash index groups only identical texts, even with hash collisions and skewed keys."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import (
    HashDirectory,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from starloom.llm.queries import exact_copies
from tests.comparing import assert_matches_statement, assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    write_corpus,
)


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[row[1] or ""].append(row)
    return groups.values()


def colliding(text):
    return F.xxhash64(F.length(text) % 3)


@pytest.mark.parametrize(
    "bucket_bytes, hashed", [(None, F.xxhash64), (4000, F.xxhash64), (4000, colliding)]
)
def test_duplicate_groups_match_brute_force(spark, many_tasks, bucket_bytes, hashed):
    expected = [
        (row[0], group[0][0], len(group), index == 0)
        for group in group_duplicates(make_edge_case_rows())
        for index, row in enumerate(group)
    ]
    assert_rows(
        mark_exact_duplicates(
            documents(spark, make_edge_case_rows()),
            bucket_bytes=bucket_bytes,
            hash_function=hashed,
        ),
        expected,
    )


def test_deduplication_leaves_retained_rows_unchanged(spark):
    rows = [*make_edge_case_rows(), (300, None, "s0")]
    deduplicated_df = drop_exact_duplicates(documents(spark, rows), bucket_bytes=4000)
    assert deduplicated_df.dtypes == documents(spark, rows).dtypes
    assert_rows(
        deduplicated_df,
        documents(spark, [group[0] for group in group_duplicates(rows)]).collect(),
    )


def test_buckets_split_to_size_limit_and_hot_key_overflows(spark):
    entries_df = spark.range(30_000).selectExpr(
        "id", "xxhash64(IF(id % 3 = 0, -1, id)) AS key", "10 AS bytes"
    )
    directory = HashDirectory.grow(entries_df, bucket_bytes=3100)
    slots = directory.slots.collect()
    assert {slot.local_depth for slot in slots} == {
        6,
        7,
    } and directory.global_depth == 7
    slots_per_bucket = Counter((slot.bucket, slot.local_depth) for slot in slots)
    assert all(
        count == 2 ** (directory.global_depth - depth)
        for (_, depth), count in slots_per_bucket.items()
    )
    page_sizes = [
        row[2]
        for row in directory.route(entries_df, "id")
        .groupBy("bucket", "page")
        .sum("bytes")
        .collect()
    ]
    assert sum(page_sizes) == 300_000 and max(page_sizes) <= 3100


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample, tmp_path):
    for folder in (sample, write_corpus(tmp_path, make_edge_case_rows())):
        assert_matches_statement(spark, exact_copies, folder)
    plan = get_executed_plan(exact_copies(spark, sample))
    assert "Python" not in plan and "Arrow" not in plan
