"""Reports on review text. The full text is lower-cased, then tokenized into runs of consecutive letters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import let, sum_of
from starloom.functions.sets import to_sorted_set
from starloom.functions.text import words
from starloom.operators.joins import skew_join
from starloom.operators.ranking import top_n_per_group
from starloom.scratch import materialize_with_metrics
from starloom.sources.dump import Source, open_dump
from starloom.sources.tables import BUSINESS, REVIEW

DEFAULT_SEARCHES = ("rude staff", "lovely coffee", "overpriced brakes")
# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75
RARE_WORD_THRESHOLD = 5


def most_useful_reviews(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """Return the top `n` reviews per business by 'useful' votes, including their full text."""
    dump = open_dump(spark, source)
    reviews = dump.current(
        REVIEW, "line_no", "review_id", "business_id", "user_id", "stars", "useful"
    )
    reviews = reviews.filter(F.col("business_id").isNotNull() & (F.col("useful") > 0))
    top_reviews = top_n_per_group(reviews, ["business_id"], ["-useful", "review_id"], n)
    return dump.with_review_text(top_reviews).select(
        "business_id", "rank", "review_id", "user_id", "stars", "useful", "text"
    )


def praise_and_complaint_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Count low (1-2 star) and high (4-5 star) reviews per category and word, keeping pairs with over five reviews.

    `complaint_ratio` is the word's smoothed share of low-rated reviews divided by its share of high-rated reviews.
    """
    dump = open_dump(spark, source)
    is_low = F.col("stars") < 3
    reviews = dump.current(
        REVIEW, "line_no", "review_id", "business_id", "stars"
    ).filter("stars IN (1, 2, 4, 5)")
    categories = dump.current(
        BUSINESS, "business_id", categories=to_sorted_set("categories")
    )
    reviews = skew_join(reviews, categories, "business_id")
    category_totals = (
        reviews.withColumn("category", F.explode("categories"))
        .groupBy("category")
        .agg(F.count_if(is_low).alias("all_low"), F.count_if(~is_low).alias("all_high"))
    )
    term_counts = (
        dump.with_review_text(reviews)
        .select(
            "stars",
            "categories",
            F.explode(F.array_distinct(words("text"))).alias("word"),
        )
        .withColumn("category", F.explode("categories"))
        .groupBy("category", "word")
        .agg(F.count_if(is_low).alias("n_low"), F.count_if(~is_low).alias("n_high"))
        .filter(F.col("n_low") + F.col("n_high") > RARE_WORD_THRESHOLD)
    )
    ratio = F.expr(
        "((n_low + 1) / (all_low + 2)) / ((n_high + 1) / (all_high + 2)) AS complaint_ratio"
    )
    return skew_join(term_counts, category_totals, "category").select(
        "category", "word", "n_low", "n_high", ratio
    )


def review_search(
    spark: SparkSession,
    source: Source,
    searches: Sequence[str] = DEFAULT_SEARCHES,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` reviews per search by BM25 score. A review matches if it contains any search term.

    Each text is read once and reduced to its token count and search term frequencies before any shuffle.
    """
    terms_by_search = {search: _parse_search_terms(search) for search in searches}
    terms = sorted(set().union(*terms_by_search.values()))
    tf_columns = {term: f"count_{index}" for index, term in enumerate(terms)}

    def compute_term_stats(tokens: Column) -> Column:
        term_freqs = [
            (F.size(tokens) - F.size(F.array_remove(tokens, term))).alias(
                tf_columns[term]
            )
            for term in terms
        ]
        return F.struct(F.size(tokens).alias("length"), *term_freqs)

    reviews = open_dump(spark, source).current(
        REVIEW, "review_id", "business_id", seen=let(words("text"), compute_term_stats)
    )
    reviews, corpus_stats = materialize_with_metrics(
        reviews.select("review_id", "business_id", "seen.*").filter(
            F.col("length") > 0
        ),
        reviews=F.count("*"),
        mean_length=F.avg("length"),
        **{name: F.count_if(F.col(name) > 0) for name in tf_columns.values()},
    )

    def score_term(term: str) -> Column:
        term_freq = F.col(tf_columns[term])
        doc_freq = corpus_stats[tf_columns[term]]
        idf = F.log1p(
            F.lit((corpus_stats["reviews"] - doc_freq + 0.5) / (doc_freq + 0.5))
        )
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * F.col("length") / F.lit(corpus_stats["mean_length"])
        )
        return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)

    scores = [
        F.struct(
            F.lit(search).alias("search"),
            sum_of(map(score_term, search_terms)).alias("score"),
        )
        for search, search_terms in terms_by_search.items()
    ]
    matches = reviews.select(
        "review_id", "business_id", F.inline(F.array(*scores))
    ).filter(F.col("score") > 0)
    ranked = top_n_per_group(
        matches.withColumn("grade", F.round("score", 9)),
        ["search"],
        ["-grade", "review_id"],
        n,
    )
    return ranked.select("search", "rank", "review_id", "business_id", "score")


def _parse_search_terms(search: str) -> list[str]:
    terms = sorted(
        {
            "".join(chars)
            for is_word, chars in groupby(search.lower(), str.isalpha)
            if is_word
        }
    )
    if not terms:
        raise ValueError(f"the search {search!r} has no words")
    return terms
