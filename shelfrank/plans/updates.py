"""Queries for applying incremental loads to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.incremental import (
    LINEAGE_COLUMNS,
    PRODUCT_TOTALS,
    LabelStore,
    ReviewStore,
    RunningTotals,
    diff_product_totals,
)
from shelfrank.jobs.ingest import ingest_csv
from shelfrank.operators.cleaning import first_copies
from shelfrank.plans.inputs import Inputs, resolve_output_dir
from shelfrank.streaming.waves import split_into_micro_batches


def merge_review_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the clean reviews, then merge in new reviews from the delivered CSV files."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    store = ReviewStore(spark, f"{output_path}/reviews")
    store.merge(
        inputs.raw.selectExpr(
            "*", "'stored' AS origin", "src_pos AS origin_id", "0L AS record_no"
        )
    )
    delivered = ingest_csv(spark, inputs.delivery, output_path)
    store.merge(
        delivered.selectExpr("*", "'delivered' AS origin", "file_id AS origin_id")
    )
    return store.read().select(
        *LINEAGE_COLUMNS, "product_id", "rating", "num_helpful", "name_title_text"
    )


def upsert_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label table by upserting logged classifier responses one batch at a time."""
    path = f"{resolve_output_dir(spark, None)}/labels"
    for batch_id, batch in enumerate(
        split_into_micro_batches(
            Inputs(spark, data_dir).table("sentiment_replies"), "reply_id"
        )
    ):
        LabelStore(spark, path).apply(batch, f"load-{batch_id}")
    return LabelStore(spark, path).read()


def refresh_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store product totals for all earlier loads, apply the latest load, and report which products changed."""
    raw = Inputs(spark, data_dir).raw
    loaded_at_micros = F.unix_micros("loaded_at")
    is_latest_load = F.col("loaded_at") == F.timestamp_micros(
        F.lit(raw.agg(F.max(loaded_at_micros)).first()[0])
    )
    reviews = raw.where("product_id IS NOT NULL")
    totals = RunningTotals(
        spark, resolve_output_dir(spark, None), ["product_id"], PRODUCT_TOTALS
    )
    totals.apply(first_copies(reviews.where(~is_latest_load)), "earlier-loads")
    previous_totals = totals.read()
    totals.apply(first_copies(reviews.where(is_latest_load)), "newest-load")
    return diff_product_totals(previous_totals, totals.read())
