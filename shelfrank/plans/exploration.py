"""Profiling, sampling and word statistics for exploratory analysis of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core import ordering
from shelfrank.core.frames import repartition_if_small
from shelfrank.core.joins import fetch_columns, broadcast_or_materialize
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.functions.text import full_review
from shelfrank.operators import annotations, cleaning, profiling, sentiment, words
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.tables import REVIEW_HEADERS


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in every column of the raw reviews."""
    return profiling.null_profile(Inputs(spark, data_dir).raw, list(REVIEW_HEADERS))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for product ID, product name, rating and sentiment."""
    reviews = Inputs(spark, data_dir).with_sentiment
    return profiling.value_counts(
        reviews, ["product_id", "product_name", "rating", "sentiment"]
    )


def product_count_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's reviews by product name and by category to help detect inconsistent listings."""
    return profiling.build_count_maps(Inputs(spark, data_dir).with_category)


def sample_reviews(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of clean reviews with their sentiment labels, for spot checks."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.clean.select("src_pos", "rating")
    sampled = broadcast_or_materialize(
        ordering.sample_rows(ratings, ["src_pos"], size, "sample_no", seed)
    )
    labels = sentiment.resolve_sentiment(
        inputs.table("sentiment_replies").join(sampled, "src_pos", "left_semi")
    )
    return (
        _with_review_text(sampled, inputs.raw)
        .join(labels, "src_pos", "left")
        .select(
            "sample_no",
            "src_pos",
            "rating",
            "review_title",
            "review_text",
            "sentiment",
            "confidence",
        )
    )


def preview_review_slice(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    label: str = "negative",
    size: int = 100,
) -> DataFrame:
    """Return the first ``size`` reviews for a product and sentiment label.

    Defaults to negative reviews of the most reviewed product.
    """
    inputs = Inputs(spark, data_dir)
    if product_id is None:
        counts = (
            inputs.clean.where("product_id IS NOT NULL")
            .groupBy("product_id")
            .agg(F.expr("count(*) AS n"))
        )
        product_id = counts.selectExpr(
            "min_by(product_id, struct(-n, product_id))"
        ).first()[0]
    reviews = annotations.with_sentiment(
        inputs.clean.where(F.col("product_id") == product_id), inputs.sentiments
    )
    matching = reviews.where(F.col("sentiment") == label).select(
        "src_pos", "product_id", "rating", "num_helpful"
    )
    preview = _with_review_text(
        broadcast_or_materialize(
            ordering.top_n_rows(matching, ["src_pos"], size, "row_no")
        ),
        inputs.raw,
    )
    return preview.select("row_no", *matching.columns, "review_title", "review_text")


def monthly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and sentiment by product and month."""
    return profiling.compute_monthly_trend(Inputs(spark, data_dir).with_sentiment)


def praise_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that best distinguish each product's positive and negative reviews."""
    return words.find_contrasting_words(Inputs(spark, data_dir).with_sentiment)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words across all review text, as candidate topics and stop words."""
    reviews = repartition_if_small(
        Inputs(spark, data_dir).raw.select("src_pos", "review_text")
    )
    return words.find_frequent_words(reviews, "review_text").withColumnRenamed(
        "n_occurrences", "approx_count"
    )


def approx_product_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per product."""
    return profiling.estimate_distinct_authors(Inputs(spark, data_dir).raw)


def approx_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles of the sentiment model's input per rating, and count truncated reviews."""
    # Compute lengths before deduplicating to keep the text out of the shuffle.
    with_length = Inputs(spark, data_dir).raw.withColumn(
        "n_chars", F.length(full_review("review_title", "review_text"))
    )
    return profiling.compute_length_percentiles(
        cleaning.filter_clean_reviews(cleaning.first_copies(with_length))
    )


def _with_review_text(selected_reviews: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Join title and text onto a small set of reviews, so the upstream selection can omit those columns."""
    return fetch_columns(
        selected_reviews, raw_reviews, "src_pos", ["review_title", "review_text"]
    )
