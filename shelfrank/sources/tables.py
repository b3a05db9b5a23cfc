"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.folders import Folder

# Maps each review column to its header in the crawler exports.
REVIEW_HEADERS = {
    "product_id": "id",
    "product_name": "name",
    "asins": "asins",
    "product_keys": "keys",
    "image_urls": "imageURLs",
    "source_urls": "sourceURLs",
    "primary_categories": "primaryCategories",
    "date_added": "dateAdded",
    "date_updated": "dateUpdated",
    "review_date": "reviews.date",
    "username": "reviews.username",
    "review_title": "reviews.title",
    "review_text": "reviews.text",
    "rating": "reviews.rating",
    "do_recommend": "reviews.doRecommend",
    "did_purchase": "reviews.didPurchase",
    "num_helpful": "reviews.numHelpful",
}

SCHEMAS = {
    "raw_reviews": (
        "src_pos bigint, src_file string, loaded_at timestamp, "
        + ", ".join(f"{name} string" for name in REVIEW_HEADERS)
    ),
    "review_files": "file_id bigint, file_path string, arrived_at timestamp, file_text string",
    "sentiment_replies": (
        "reply_id bigint, src_pos bigint, scored_at timestamp, scores array<struct<label: string, score: double>>"
    ),
    "review_vectors": "src_pos bigint, embedding array<float>",
    "category_vectors": "entry_id bigint, list_size int, category string, embedding array<float>",
    "product_listings": (
        "listing_id bigint, product_id string, product_name string, product_keys string, embedding array<float>"
    ),
    "model_calls": (
        "call_id bigint, run_id bigint, call_stage string, batch_no int, called_at timestamp, reply_text string, "
        "token_usage struct<input_tokens: bigint, output_tokens: bigint, total_tokens: bigint>, error_text string"
    ),
    "summary_drafts": "draft_id bigint, product_id string, drafted_at timestamp, draft_text string",
    "sentiment_words": "term string, polarity int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Raw reviews use the stored schema instead. Their columns depend on the crawler exports, and a declared schema
    would fill a missing column with nulls when the cleaning step should reject the input.
    """
    reader = spark.read if name == "raw_reviews" else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version string that changes whenever the input table is written to."""
    return Folder(spark, f"{data_dir}/{name}.parquet").stamp()
