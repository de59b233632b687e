"""Rating prediction and topic modelling on full review texts."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import union_all
from starloom.functions.dates import parse_iso_date
from starloom.functions.ratings import clip_rating, is_valid_rating
from starloom.functions.text import words
from starloom.models import (
    MAX_ITERATIONS,
    NEUTRAL_STARS,
    TRAINING_END,
    warn_if_unconverged,
)
from starloom.models.topics import fit_topics
from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.operators.ranking import top_n_per_group
from starloom.scratch import materialize, materialize_with_metrics
from starloom.sources.dump import Dump, Source, open_dump
from starloom.sources.tables import REVIEW, TIP

# Number of feature hashing buckets. With hashing, no model needs a vocabulary or drops any word.
WORD_SLOTS = 1 << 18
WORDS_PER_TOPIC = 8
# Weight of a word distributed randomly across businesses, relative to 1 for the most informative word.
STOPWORD_WEIGHT = 0.01
# A word that occurs for only this many businesses is as likely a name as a topic word, so its weight is halved.
NAME_REACH = 4
# Businesses with more reviews than this are salted, to spread their word counting over several tasks.
REVIEWS_PER_PIECE = 10_000


def stars_from_text(
    spark: SparkSession, source: Source, cutoff: datetime.date = TRAINING_END
) -> DataFrame:
    """Predict star ratings from text alone, for every tip and for every review on or after `cutoff`.

    Uses ridge regression on word presence features, trained on the reviews before `cutoff`.
    """
    dump = open_dump(spark, source)
    reviews = dump.current(
        REVIEW, "line_no", "stars", "text", is_past=parse_iso_date("date") < cutoff
    ).filter(is_valid_rating())
    texts = union_all(
        df.withColumn("source", F.lit(name))
        for name, df in (
            ("review", reviews.dropna(subset="is_past")),
            ("tip", dump.current(TIP, "line_no", "text")),
        )
    )
    texts, metrics = materialize_with_metrics(
        texts.withColumn("words", F.array_distinct(words("text"))).drop("text"),
        examples=F.count_if("is_past"),
        worded=F.count_if(F.col("is_past") & (F.size("words") > 0)),
        mean=F.avg(F.when(F.col("is_past"), F.col("stars"))),
    )
    train = texts.filter("is_past")
    test = texts.filter("is_past IS NOT TRUE")
    if metrics["worded"]:
        hashing_tf = HashingTF(
            numFeatures=WORD_SLOTS, inputCol="words", outputCol="present"
        )
        encoder = PipelineModel(
            [hashing_tf, Normalizer(inputCol="present", outputCol="features")]
        )
        params = {
            "regParam": 2 / metrics["examples"],
            "standardization": False,
            "maxIter": MAX_ITERATIONS,
            "tol": 1e-4,
        }
        model = LinearRegression(labelCol="stars", **params).fit(
            encoder.transform(train)
        )
        warn_if_unconverged("model of stars", model.summary.totalIterations)
        scored = model.transform(encoder.transform(test))
    else:
        scored = test.withColumn("prediction", F.lit(metrics["mean"] or NEUTRAL_STARS))
    return scored.select(
        "source",
        "line_no",
        "stars",
        clip_rating(F.col("prediction")).alias("predicted_stars"),
    )


def review_topics(spark: SparkSession, source: Source, n_topics: int = 10) -> DataFrame:
    """Return, per business and `topic`, the topic's `top_words` and its `share` of the business's words.

    All reviews of a business form one document. Counts are log-scaled so that no single business dominates a topic.
    """
    counts, n_words = _count_words(open_dump(spark, source))
    vocabulary = materialize(_compute_word_weights(counts, n_words))
    weighted = skew_join(counts, vocabulary, "word").withColumn(
        "mass", F.col("weight") * F.log1p("count")
    )
    topic_shares, slot_probs = fit_topics(_build_document_entries(weighted), n_topics)

    # On a hash collision, split the slot's probability among its words in proportion to their mass.
    slot_masses = vocabulary.groupBy("slot").agg(F.sum("word_mass").alias("slot_mass"))
    word_probs = skew_join(vocabulary.join(slot_masses, "slot"), slot_probs, "slot")
    word_probs = word_probs.selectExpr(
        "topic", "word", "probability * word_mass / slot_mass AS probability"
    )
    top_words = top_n_per_group(
        word_probs, ["topic"], ["-probability", "word"], WORDS_PER_TOPIC
    ).groupBy("topic")
    topic_labels = top_words.agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(rank, word))).word, ' ') AS top_words"
        )
    )
    return topic_shares.join(F.broadcast(topic_labels), "topic").selectExpr(
        "document AS business_id", "topic", "top_words", "share"
    )


def _count_words(dump: Dump) -> tuple[DataFrame, int]:
    """Return the `count` per business and `word` with the business's `length` in words, and the corpus word count.

    Texts are repartitioned by business first, so only the word counts of salted businesses need another shuffle.
    """
    keys = ["business_id", "piece"]
    occurrences = (
        _salt_reviews(dump)
        .repartition(*keys)
        .select(*keys, F.explode(words("text")).alias("word"))
    )
    occurrences = (
        occurrences.groupBy(*keys, "word")
        .count()
        .withColumn("length", F.sum("count").over(Window.partitionBy(*keys)))
    )
    counts, metrics = materialize_with_metrics(occurrences, words=F.sum("count"))
    skewed = (
        counts.filter("piece IS NOT NULL")
        .groupBy("business_id", "word")
        .agg(F.sum("count").alias("count"))
    )
    skewed = materialize(
        skewed.withColumn(
            "length", F.sum("count").over(Window.partitionBy("business_id"))
        )
    )
    return (
        union_all([counts.filter("piece IS NULL").drop("piece"), skewed]),
        metrics["words"] or 0,
    )


def _salt_reviews(dump: Dump) -> DataFrame:
    """Return each review's business id, text and salt (`piece`), which is null unless the business is a hot key."""
    salt_counts = (
        dump.rows(REVIEW)
        .groupBy("business_id")
        .agg(F.ceil(F.count("*") / REVIEWS_PER_PIECE).alias("pieces"))
    )
    hot_keys = materialize(salt_counts.filter("pieces > 1"))
    reviews = dump.current(REVIEW, "line_no", "business_id", "text").dropna(
        subset=["business_id", "text"]
    )
    reviews = skew_join(
        reviews, broadcast_if_small(hot_keys, hot_keys.count()), "business_id", "left"
    )
    return reviews.select(
        "business_id", "text", F.pmod(F.xxhash64("line_no"), "pieces").alias("piece")
    )


def _build_document_entries(weighted: DataFrame) -> DataFrame:
    """Return the `mass` by `document` and `slot`, with at most WORD_SLOTS rows per document.

    Fitting already sums the words in each slot, so only documents that could exceed the limit are shuffled to aggregate.
    """
    entries = weighted.selectExpr(
        "business_id AS document", "slot", "mass", f"length > {WORD_SLOTS} AS is_long"
    )
    summed = (
        entries.filter("is_long")
        .groupBy("document", "slot")
        .agg(F.sum("mass").alias("mass"))
    )
    return union_all([entries.filter("NOT is_long").drop("is_long"), summed])


def _compute_word_weights(counts: DataFrame, n_words: int) -> DataFrame:
    """Return each word's `slot` and a language-independent `weight` that grows with its chi-square across businesses."""
    n_businesses = counts.agg(F.count_distinct("business_id")).scalar()
    chi_square = F.sum(F.pow("count", 2) / F.col("length")) * n_words / F.sum(
        "count"
    ) - F.sum("count")
    word_stats = counts.groupBy("word")
    word_stats = word_stats.agg(
        F.sum(F.log1p("count")).alias("uses"),
        F.count("*").alias("reach"),
        chi_square.alias("chi"),
    )
    # A randomly distributed word has a dispersion of about 1.
    dispersion = F.greatest(F.col("chi") / n_businesses, F.lit(1.0))
    weight = STOPWORD_WEIGHT + F.pow(1 - 1 / dispersion, 2) * F.col("reach") / (
        F.col("reach") + NAME_REACH
    )
    slot = F.pmod(F.hash("word"), WORD_SLOTS).alias("slot")
    return word_stats.select(
        "word",
        slot,
        weight.alias("weight"),
        (weight * F.col("uses")).alias("word_mass"),
    )
