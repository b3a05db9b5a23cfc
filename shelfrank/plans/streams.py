"""Queries that replay stored tables through the streaming jobs, restarting each job between micro-batches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.scratch import materialize, scratch_path
from shelfrank.operators.cleaning import NUMERIC_COLUMNS
from shelfrank.plans.inputs import Inputs
from shelfrank.plans.rankings import PICK_COLUMNS
from shelfrank.sources.deliveries import unpack_delivery
from shelfrank.sources.text_files import small_file_settings
from shelfrank.streaming import annotations, files, reviews
from shelfrank.streaming.waves import (
    ARRIVAL_ORDER,
    replay_tables,
    split_into_micro_batches,
)


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file once as it arrives in a landing directory, and return the status of every file."""
    landing_dir = scratch_path(spark, "inbox")
    output_path = scratch_path(spark, "stream")
    manifests = []
    for batch in split_into_micro_batches(
        Inputs(spark, data_dir).table("review_files"), ARRIVAL_ORDER["review_files"]
    ):
        manifests.append(unpack_delivery(batch, landing_dir).manifest)
        with small_file_settings(spark):
            files.start_file_loader(spark, landing_dir, output_path).awaitTermination()
    return files.get_delivery_status(reduce(DataFrame.union, manifests), output_path)


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a clean, deduplicated review table from a stream of raw reviews."""
    output_path = scratch_path(spark, "stream")
    replay_tables(
        spark,
        data_dir,
        ["raw_reviews"],
        lambda raw: reviews.start_cleaning(raw, output_path),
    )
    clean = reviews.read_clean_reviews(spark, output_path)
    return clean.select(
        "src_pos", "product_id", *NUMERIC_COLUMNS, "name_title_text", "n_copies"
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the best and worst products per category from a stream of reviews."""
    inputs = Inputs(spark, data_dir)
    output_path = scratch_path(spark, "stream")
    sentiments = materialize(
        inputs.sentiments.select("src_pos", "sentiment").orderBy("src_pos")
    )
    categories = materialize(
        inputs.categories.select("src_pos", "category").orderBy("src_pos")
    )
    replay_tables(
        spark,
        data_dir,
        ["raw_reviews"],
        lambda raw: reviews.start_leaderboard(raw, sentiments, categories, output_path),
    )
    return reviews.read_best_and_worst(spark, output_path).select(*PICK_COLUMNS)


def stream_review_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a category to each incoming embedding, and maintain counts and similarity statistics per category."""
    categories = Inputs(spark, data_dir).category_list
    output_path = scratch_path(spark, "stream")
    replay_tables(
        spark,
        data_dir,
        ["review_vectors"],
        lambda df: annotations.start_categorizing(df, categories, output_path),
    )
    return annotations.read_category_totals(spark, output_path)


def stream_sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of reviews to the classifier responses that follow within one day."""
    output_path = scratch_path(spark, "stream")
    tables = ["raw_reviews", "sentiment_replies"]
    replay_tables(
        spark,
        data_dir,
        tables,
        lambda raw, replies: annotations.start_reply_pairing(raw, replies, output_path),
    )
    return annotations.read_reply_pairs(spark, output_path)


def stream_usage_cost(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Aggregate calls, failures, tokens and cost per hour from a stream of model call records."""
    output_path = scratch_path(spark, "stream")
    # Each partition has its own state stores, and Spark cannot coalesce small partitions as it does in batch queries.
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    start_query = partial(
        annotations.start_usage_tracking,
        output_dir=output_path,
        state_partitions=num_partitions,
    )
    replay_tables(spark, data_dir, ["model_calls"], start_query)
    return annotations.read_hourly_usage(spark, output_path)
