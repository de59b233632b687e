"""Test that models beat simple baselines on held-out data, avoid data leakage, and handle empty input."""

import math
import itertools
import random
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from starloom.models import (
    TRAINING_END,
    closures,
    language,
    offsets,
    recommendations,
    segments,
    suspicion,
    topics,
)
from starloom.sources.dump import Dump
from starloom.sources.tables import BUSINESS, REVIEW, TIP, USER
from tests.comparing import assert_rows, collect_sorted_rows
from tests.dumps import parse_row_date, read_latest_rows, read_table


def read_rated_reviews(dump_dir, *required_columns):
    reviews = read_latest_rows(dump_dir, REVIEW)
    return [
        row
        for row in reviews
        if row["stars"] in range(1, 6)
        and all(row[name] is not None for name in required_columns)
    ]


def split_by_time(reviews):
    dated = [row for row in reviews if parse_row_date(row)]
    return [row for row in dated if parse_row_date(row) < TRAINING_END], [
        row for row in dated if parse_row_date(row) >= TRAINING_END
    ]


def error_ratio(predictions, train_rows):
    mean = np.mean([row["stars"] for row in train_rows])
    model_error = sum((row.predicted_stars - row.stars) ** 2 for row in predictions)
    return math.sqrt(model_error / sum((mean - row.stars) ** 2 for row in predictions))


def test_debiased_ratings_match_regularized_least_squares(spark, any_dump):
    reviews = read_rated_reviews(any_dump, "user_id", "business_id")
    ratings = offsets.debiased_business_ratings(spark, any_dump).collect()
    assert {row.business_id: row.count_ratings for row in ratings} == Counter(
        row["business_id"] for row in reviews
    )
    ids = sorted(
        {
            (id_column, row[id_column])
            for row in reviews
            for id_column in ("user_id", "business_id")
        }
    )
    column_index = {key: i for i, key in enumerate(ids)}
    design = np.zeros((len(reviews), len(ids)))
    stars = np.array([row["stars"] for row in reviews])
    for i, row in enumerate(reviews):
        design[
            i,
            [
                column_index["user_id", row["user_id"]],
                column_index["business_id", row["business_id"]],
            ],
        ] = 1
    mean = stars.sum() / max(len(stars), 1)
    expected_biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(ids)), design.T @ (stars - mean)
    )
    for row in ratings:
        column = column_index["business_id", row.business_id]
        assert row.avg_rating == pytest.approx(stars[design[:, column] == 1].mean())
        assert row.fair_rating == pytest.approx(
            mean + expected_biases[column], rel=1e-3
        )


def test_predicted_ratings(spark, any_dump):
    train_rows, test_rows = split_by_time(
        read_rated_reviews(any_dump, "user_id", "business_id")
    )
    predictions = offsets.predict_ratings(spark, any_dump).collect()
    assert sorted(row.review_id for row in predictions) == sorted(
        row["review_id"] for row in test_rows
    )
    assert all(1 <= row.predicted_stars <= 5 for row in predictions)
    assert len(predictions) < 1000 or error_ratio(predictions, train_rows) <= 0.9


def test_stars_from_text(spark, any_dump):
    train_rows, test_rows = split_by_time(read_rated_reviews(any_dump))
    texts = {("review", row["line_no"]): row["text"] or "" for row in test_rows}
    texts |= {
        ("tip", row["line_no"]): row["text"] or ""
        for row in read_latest_rows(any_dump, TIP)
    }
    predictions = language.stars_from_text(spark, any_dump).collect()
    assert sorted(row[:2] for row in predictions) == sorted(texts)
    assert all(1 <= row.predicted_stars <= 5 for row in predictions)
    assert len({(texts[row[:2]], row.predicted_stars) for row in predictions}) == len(
        set(texts.values())
    )
    assert (
        len(test_rows) < 1000
        or error_ratio(
            [row for row in predictions if row.source == "review"], train_rows
        )
        <= 0.85
    )


@pytest.mark.parametrize("model", [offsets.predict_ratings, language.stars_from_text])
@pytest.mark.parametrize(
    ("past_stars", "expected"), [([], 3.0), ([5], 5.0), ([2, 2], 2.0)]
)
def test_predictions_with_little_or_no_training_data(
    spark, dump_of, model, past_stars, expected
):
    dated_ratings = [
        *[("2015-12-31", stars) for stars in past_stars],
        ("2016-01-01", 1),
    ]
    reviews = [
        {
            "review_id": f"r{i}",
            "user_id": "u",
            "business_id": "b",
            "date": date,
            "stars": stars,
        }
        for i, (date, stars) in enumerate(dated_ratings)
    ]
    assert_rows(
        model(spark, dump_of(reviews=reviews)).select("predicted_stars"), [(expected,)]
    )


def test_recommendations_are_unvisited_complete_and_beat_popularity_baseline(
    spark, any_dump
):
    business_ids = {row["business_id"] for row in read_latest_rows(any_dump, BUSINESS)}
    reviews_with_user = [
        row for row in read_latest_rows(any_dump, REVIEW) if row["user_id"] is not None
    ]
    reviews = [row for row in reviews_with_user if row["business_id"] in business_ids]
    train_visits = defaultdict(set)
    test_visits = defaultdict(set)
    recommended = defaultdict(list)
    for visits, rows in zip((train_visits, test_visits), split_by_time(reviews)):
        for row in rows:
            visits[row["user_id"]].add(row["business_id"])
    visitor_counts = Counter(
        business for visited in train_visits.values() for business in visited
    )
    for user, rank, business in sorted(
        recommendations.recommend_businesses(spark, any_dump).collect()
    ):
        recommended[user].append(business)
        assert (
            rank == len(recommended[user])
            and business in visitor_counts
            and business not in train_visits[user]
        )
    assert recommended.keys() <= train_visits.keys()
    assert all(
        len(set(recommended[user])) == min(10, len(visitor_counts) - len(visited))
        for user, visited in train_visits.items()
    )

    popular = sorted(
        visitor_counts, key=lambda business: (-visitor_counts[business], business)
    )
    eval_users = [
        user for user in train_visits if test_visits[user] - train_visits[user]
    ]
    hits = sum(bool(test_visits[user] & set(recommended[user])) for user in eval_users)
    baseline_hits = sum(
        bool(
            test_visits[user]
            & set([b for b in popular if b not in train_visits[user]][:10])
        )
        for user in eval_users
    )
    assert len(eval_users) < 200 or hits >= 1.3 * baseline_hits


def test_held_out_reviews_do_not_leak_into_training(spark, awkward, dump_of):
    reviews = read_latest_rows(awkward, REVIEW)
    train_rows, test_rows = split_by_time(reviews)
    tables = {
        "businesses": read_table(awkward, BUSINESS),
        "tips": read_table(awkward, TIP),
    }
    inverted_rows = [
        row | {"stars": 6 - row["stars"]}
        for row in test_rows
        if row["stars"] is not None
    ]
    for model, modified_test_rows in (
        (offsets.predict_ratings, inverted_rows),
        (language.stars_from_text, inverted_rows),
        (recommendations.recommend_businesses, []),
    ):
        modified_dump = dump_of(reviews=train_rows + modified_test_rows, **tables)
        assert_rows(
            model(spark, modified_dump).drop("stars"),
            collect_sorted_rows(model(spark, awkward).drop("stars")),
        )


def test_segments_have_low_within_cluster_variance(spark, any_dump):
    reviews_by_user = defaultdict(list)
    for row in read_latest_rows(any_dump, REVIEW):
        if row["user_id"] is not None and row["stars"] is not None:
            reviews_by_user[row["user_id"]].append(
                (row["stars"], len(row["text"] or ""), max(row["useful"] or 0, 0))
            )
    segments_df = segments.reviewer_segments(spark, any_dump)
    expected_features = [
        (user, len(rows), *np.mean(rows, axis=0).tolist())
        for user, rows in reviews_by_user.items()
        if len(rows) > 5
    ]
    assert_rows(segments_df.drop("segment"), expected_features)
    rows = segments_df.collect()
    assert {row.segment for row in rows} <= set(range(5))
    if len(rows) >= 200:
        points = np.array(
            [
                (math.log(row[1]), row[2], math.log1p(row[3]), math.log1p(row[4]))
                for row in rows
            ]
        )
        points, labels = points / points.std(axis=0), np.array(
            [row.segment for row in rows]
        )
        within_variance = sum(
            points[labels == label].var(axis=0).sum() * (labels == label).mean()
            for label in set(labels)
        )
        assert within_variance <= 0.55 * points.var(axis=0).sum()


@pytest.mark.parametrize("stars", [[3, 3], [1, 5]])
def test_fewer_distinct_feature_vectors_than_segments(spark, dump_of, stars):
    reviews = [
        {"review_id": f"r{user}-{i}", "user_id": f"u{user}", "stars": rating}
        for user, rating in enumerate(stars)
        for i in range(6)
    ]
    rows = segments.reviewer_segments(spark, dump_of(reviews=reviews)).collect()
    assert len(rows) == 2 and len({row.segment for row in rows}) == len(set(stars))


def test_every_business_gets_a_closure_score(spark, any_dump):
    scores_df = closures.closed_business_scores(spark, any_dump)
    businesses = [
        (row["business_id"], row["is_open"])
        for row in read_latest_rows(any_dump, BUSINESS)
    ]
    assert_rows(
        scores_df.drop("closed_score"),
        [
            (business_id, is_open, "A" <= business_id[:1] <= "P")
            for business_id, is_open in businesses
        ],
    )
    assert all(0 <= row.closed_score <= 1 for row in scores_df.collect())


def test_closure_scores_rank_held_out_businesses_without_label_leakage(
    spark, large_sample, dump_of
):
    true_labels = {
        row["business_id"]: row["is_open"]
        for row in read_latest_rows(large_sample, BUSINESS)
    }
    relabelled_businesses = [
        (
            row | {"is_open": 1 - (row["is_open"] or 0)}
            if "A" <= row["business_id"][:1] <= "P"
            else row
        )
        for row in read_latest_rows(large_sample, BUSINESS)
    ]
    dump = dump_of(
        businesses=relabelled_businesses, reviews=read_table(large_sample, REVIEW)
    )
    held_out = closures.closed_business_scores(spark, dump).filter("held_out").collect()
    closed_scores, open_scores = (
        [row.closed_score for row in held_out if true_labels[row.business_id] == label]
        for label in (0, 1)
    )
    assert np.greater.outer(closed_scores, open_scores).mean() >= 0.75


def test_topic_shares_sum_to_one_for_every_business_with_words(spark, any_dump):
    shares = Counter()
    for row in language.review_topics(spark, any_dump, n_topics=3).collect():
        shares[row.business_id] += row.share
    ids_with_words = {
        row["business_id"]
        for row in read_latest_rows(any_dump, REVIEW)
        if any(map(str.isalpha, row["text"] or ""))
    }
    assert shares == pytest.approx(dict.fromkeys(ids_with_words - {None}, 1.0))


def test_topic_model_recovers_synthetic_topics_without_stop_words(spark, dump_of):
    rng = random.Random(2)
    topic_words = [["soup", "bread", "salad"], ["tyres", "engine", "oil"]]
    reviews = [
        {
            "review_id": f"r{business}-{i}",
            "business_id": str(business),
            "text": "The {} was like the {}.".format(
                *rng.choices(topic_words[business % 2], k=2)
            ),
        }
        for business in range(40)
        for i in range(15)
    ]
    dominant_topics = (
        language.review_topics(spark, dump_of(reviews=reviews), n_topics=2)
        .filter("share > 0.9")
        .collect()
    )
    assert len(dominant_topics) == 40
    assert all(
        set(row.top_words.split()[:3]) == set(topic_words[int(row.business_id) % 2])
        for row in dominant_topics
    )


def random_documents(sizes, n_slots, n_topics):
    rng = np.random.default_rng(3)
    slots = np.arange(n_slots, dtype=np.int32) * 7
    document_slots = [rng.choice(slots, size) for size in sizes]
    ids = [str(i) for i in range(len(sizes))]
    masses = [rng.random(size) for size in sizes]
    batch = pa.record_batch(
        {"document": ids, "slots": document_slots, "masses": masses}
    )
    model = SimpleNamespace(value=(slots, rng.dirichlet(np.ones(n_slots), n_topics).T))
    return batch, model, [f"topic_{topic}" for topic in range(n_topics)]


def test_topic_masses_have_one_row_per_slot_and_match_reference_em():
    def expectation_step(document, mixture):
        joint = model.value[1][np.array(document["slots"]) // 7] * mixture
        return joint * (document["masses"] / joint.sum(axis=1))[:, None]

    batch, model, topic_columns = random_documents(
        [*range(1, 60), 400], n_slots=50, n_topics=4
    )
    documents = batch.to_pylist()
    mixtures = np.full((len(documents), 4), 0.25)
    unconverged = np.ones(len(documents), bool)
    while unconverged.any():
        masses = list(map(expectation_step, documents, mixtures))
        delta = (
            [mass.sum(axis=0) / mass.sum() for mass in masses] - mixtures
        ) * unconverged[:, None]
        mixtures = mixtures + delta
        unconverged = np.abs(delta).sum(axis=1) > 2 * topics.TOLERANCE
    expected = np.zeros((50, 4))
    np.add.at(
        expected, batch["slots"].flatten().to_numpy() // 7, 3 * np.concatenate(masses)
    )
    actual = pa.Table.from_batches(
        topics._accumulate_topic_masses(model, topic_columns, [batch] * 3)
    )
    assert actual["slot"].to_pylist() == model.value[0].tolist()
    assert np.column_stack(actual.columns[1:]) == pytest.approx(expected, rel=1e-10)


def test_em_iteration_does_not_allocate_full_entry_by_topic_matrix():
    batch, model, topic_columns = random_documents(
        [100] * 2_000, n_slots=1_000, n_topics=20
    )
    tracemalloc.start()
    try:
        list(topics._accumulate_topic_masses(model, topic_columns, [batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * 2_000 * 20 * 8


def test_salting_splits_hot_business_and_preserves_word_counts(
    spark, dump_of, monkeypatch
):
    monkeypatch.setattr(language, "REVIEWS_PER_PIECE", 10)
    rows = [("busy", "Soup, soup and bread")] * 40 + [
        ("quiet", "oil and oil"),
        ("quiet", None),
        (None, "soup"),
    ]
    reviews = [
        {"review_id": f"r{i}", "business_id": business, "text": text}
        for i, (business, text) in enumerate(rows)
    ]
    dump = Dump(spark, dump_of(reviews=reviews))
    salted_keys_df = (
        language._salt_reviews(dump).select("business_id", "piece").distinct()
    )
    assert_rows(
        salted_keys_df, [("busy", salt) for salt in range(4)] + [("quiet", None)]
    )
    counts_df, n_words = language._count_words(dump)
    hot_key_counts = [
        ("busy", "soup", 80, 160),
        ("busy", "and", 40, 160),
        ("busy", "bread", 40, 160),
    ]
    assert_rows(
        counts_df, [*hot_key_counts, ("quiet", "oil", 2, 3), ("quiet", "and", 1, 3)]
    )
    assert n_words == 163


def test_document_entries_preserve_mass_and_do_not_exceed_slot_count(
    spark, monkeypatch
):
    monkeypatch.setattr(language, "WORD_SLOTS", 3)
    rows = [("long", word % 3, 1.0, 9) for word in range(9)] + [
        ("short", 1, 0.5, 2)
    ] * 2
    weighted_df = spark.createDataFrame(
        rows, "business_id string, slot int, mass double, length bigint"
    )
    assert_rows(
        language._build_document_entries(weighted_df),
        [("long", slot, 3.0) for slot in range(3)] + [("short", 1, 0.5)] * 2,
    )


def test_rare_word_affects_predicted_stars_and_can_be_top_topic_word(spark, dump_of):
    common_words = [
        "".join(letters) for letters in itertools.product("abcdefghijklmn", repeat=3)
    ]
    rows = [(f"b{i}", 3, " ".join(common_words)) for i in range(20)] + [
        ("c", 5, "truffle " * 5)
    ] * 3
    reviews = [
        {
            "review_id": f"r{i}",
            "business_id": business,
            "stars": stars,
            "text": text,
            "date": "2015-01-01",
        }
        for i, (business, stars, text) in enumerate(rows)
    ]
    tips = [
        {"user_id": "u", "business_id": text, "text": text}
        for text in ("truffle", "unheard")
    ]
    dump = dump_of(reviews=reviews, tips=tips)
    predictions = dict(
        language.stars_from_text(spark, dump)
        .select("line_no", "predicted_stars")
        .collect()
    )
    assert predictions[1] > predictions[2] + 0.4
    dominant_topic = (
        language.review_topics(spark, dump, n_topics=2)
        .filter("business_id = 'c' AND share > 0.9")
        .first()
    )
    assert dominant_topic.top_words.split()[0] == "truffle"


def test_recommendations_cover_every_city_a_user_visited(spark, dump_of):
    cities = {f"{city}{i}": city for city in "abc" for i in range(2)} | {"z0": "z"}
    visits = [("me", f"{city}0") for city in "abc"] + [
        ("you", f"{city}1") for city in "abc"
    ]
    visits += [(f"local{i}", "z0") for i in range(2)]
    dump = dump_of(
        businesses=[
            {"business_id": business, "city": city} for business, city in cities.items()
        ],
        reviews=[
            {"review_id": u + b, "user_id": u, "business_id": b, "date": "2015-12-31"}
            for u, b in visits
        ],
    )
    recommendations_df = recommendations.recommend_businesses(spark, dump, n=3).filter(
        "user_id = 'me'"
    )
    assert_rows(recommendations_df.select("business_id"), [("a1",), ("b1",), ("c1",)])


def test_every_review_gets_a_suspicion_score(spark, any_dump):
    scores = suspicion.suspicious_review_scores(spark, any_dump).collect()
    assert sorted(row.review_id for row in scores) == sorted(
        row["review_id"] for row in read_latest_rows(any_dump, REVIEW)
    )
    assert all(0 <= value <= 1 for row in scores for value in row[3:])


def test_fake_review_campaign_scores_in_top_percentile(spark, sample, dump_of):
    # The campaign and its accounts are synthetic.
    target_business = next(
        row
        for row in read_latest_rows(sample, BUSINESS)
        if row["stars"] == 4.5 and row["review_count"] > 9
    )
    accounts = [
        {"line_no": -i, "user_id": f"fake{i}", "member_since": "2016-05-01"}
        for i in range(1, 9)
    ]
    fake_review = {
        "business_id": target_business["business_id"],
        "stars": 1,
        "date": "2016-05-02",
    }
    dump = dump_of(
        businesses=read_table(sample, BUSINESS),
        reviewers=read_table(sample, USER) + accounts,
        reviews=read_table(sample, REVIEW)
        + [row | fake_review | {"review_id": row["user_id"]} for row in accounts],
    )
    ranked = sorted(
        suspicion.suspicious_review_scores(spark, dump).collect(),
        key=lambda row: -row.suspicion,
    )
    assert {row["user_id"] for row in accounts} <= {
        row.review_id for row in ranked[: len(ranked) // 100]
    }
