"""Test query plan properties that matter on a cluster but are not visible in results on small datasets."""

import random
import re
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.functions.columns import create_small_df
from starloom.operators import spatial
from starloom.operators.joins import skew_join
from starloom.operators.keys import get_latest_by_key
from starloom.operators.overlaps import (
    find_similarity_candidates,
    find_hub_only_candidates,
)
from starloom.reports.places import nearby_competitors
from starloom.reports.texts import most_useful_reviews
from starloom.scratch import (
    IterationCheckpoint,
    materialize,
    release_scratch,
    scratch_folder,
)
from starloom.sources.dump import Dump
from starloom.sources.store import scratch_store
from starloom.sources.tables import REVIEW, TIP
from tests.comparing import assert_rows


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_between_dedup_and_group_by_on_join_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = get_latest_by_key(
        spark.range(90_000).selectExpr("id + 0 AS key", "id AS line_no"), ["key"]
    )
    totals_df = (
        skew_join(facts_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.max("payload"), F.count("*").alias("n"))
    )
    totals_df = totals_df.filter("n > 1")
    assert [row.n for row in totals_df.collect()] == [30_000]
    assert "skew=true" in get_explain_output(totals_df, capsys)


def test_review_text_is_shuffled_only_once(spark, sample, many_tasks, capsys):
    exchanges = re.findall(
        r"\) Exchange\nInput .*",
        get_explain_output(most_useful_reviews(spark, sample), capsys),
    )
    assert len(exchanges) > 2 and sum("text#" in columns for columns in exchanges) == 1


def test_null_join_keys_are_filtered_before_shuffle(spark, sample, many_tasks, capsys):
    tips_df, reviews_df = (
        Dump(spark, sample).rows(spec).select("user_id") for spec in (TIP, REVIEW)
    )
    assert (
        get_explain_output(skew_join(tips_df, reviews_df, "user_id"), capsys).count(
            "PushedFilters: [IsNotNull(user_id)]"
        )
        == 2
    )


def make_hub_members_df(spark, n_owners):
    """Return (owner, item) rows in which each owner has eight items sampled from a shared pool of forty."""
    rows = [
        (owner, item)
        for owner in range(n_owners)
        for item in random.Random(owner).sample(range(40), 8)
    ]
    return materialize(create_small_df(spark, rows, "owner long, item long"))


def test_candidate_count_grows_subquadratically_with_hub_size(spark):
    def count_candidates(n_owners):
        members_df = make_hub_members_df(spark, n_owners)
        profiles_df = members_df.groupBy("owner").agg(
            F.count("*"), F.sort_array(F.collect_list("item"))
        )
        hub_candidates_df = find_hub_only_candidates(
            profiles_df.toDF("owner", "size", "hubs"), 5, 2, True, None
        )
        return (
            hub_candidates_df.count(),
            find_similarity_candidates(members_df, Fraction(3, 5), 1).count(),
        )

    (n_hub_candidates, _), (n_hub_candidates_2x, n_similarity_candidates_2x) = (
        count_candidates(1000),
        count_candidates(2000),
    )
    assert (
        n_hub_candidates_2x < 2.3 * n_hub_candidates < 100_000
        and n_similarity_candidates_2x < 5_000
    )


def test_spatial_join_grows_subquadratically_for_colocated_businesses_with_varied_categories(
    spark, dump_of, monkeypatch
):
    def join_spy(
        level, frontier, others, accept, original_join=spatial._GridLevel._meet
    ):
        join_row_counts.append(original_join(level, frontier, others, None).count())
        return original_join(level, frontier, others, accept)

    def count_joined_rows(n_businesses):
        category_sets = [
            set(random.Random(i).sample("abcdefghijkl", 3)) for i in range(n_businesses)
        ]
        location = {"latitude": 50.0, "longitude": 8.0}
        dump = dump_of(
            businesses=[
                location | {"business_id": str(i), "categories": categories}
                for i, categories in enumerate(category_sets)
            ]
        )
        expected = [
            (str(i), sum(bool(categories & other) for other in category_sets) - 1)
            for i, categories in enumerate(category_sets)
        ]
        join_row_counts.clear()
        assert_rows(
            nearby_competitors(spark, dump, crowd=8).select(
                "business_id", "n_competitors"
            ),
            expected,
        )
        return sum(join_row_counts)

    join_row_counts = []
    monkeypatch.setattr(spatial._GridLevel, "_meet", join_spy)
    assert count_joined_rows(1000) < 2.5 * count_joined_rows(500) < 50_000


def test_scratch_files_use_checkpoint_dir_and_only_latest_iteration_is_retained(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    second_df = checkpoint.advance(
        first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
    )
    assert checkpoint.metrics == {"total": 6} and second_df.count() == 3
    assert not Path(first_df.inputFiles()[0].removeprefix("file:")).exists()


def test_release_scratch_removes_only_library_created_data(spark):
    unrelated_file = Path(spark.conf.get("spark.checkpoint.dir"), "theirs")
    unrelated_file.write_text("keep")
    store = scratch_store(spark)
    store.create(REVIEW, spark.range(1).toDF("review_id"))
    release_scratch(spark)
    assert unrelated_file.exists()
    assert not Path(store.location).exists() and not spark.catalog.databaseExists(
        store.database
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
