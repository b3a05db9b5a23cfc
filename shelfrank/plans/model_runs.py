"""Queries for tracking external model responses, costs and pending work."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.labels import max_score
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.jobs.categories import consolidate_logged_runs
from shelfrank.operators import annotations, topics, usage
from shelfrank.plans.inputs import REVIEW_VECTOR_SIZE, Inputs, resolve_output_dir
from shelfrank.sources.store import Table
from shelfrank.sources.tables import read_table


def parse_topic_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a chat model's comma-separated responses into ordered rows of topic names."""
    return topics.parse_logged_topics(read_table(spark, data_dir, "model_calls"))


def consolidate_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each logged run's batch topics into six categories without an additional model call."""
    return consolidate_logged_runs(
        read_table(spark, data_dir, "model_calls"),
        resolve_output_dir(spark, output_dir),
    )


def category_merge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one model request per logged run to merge its batch topics into categories."""
    batch_topics = parse_topic_replies(spark, data_dir).where("call_stage = 'topics'")
    return topics.merge_requests(topics.count_topics(batch_topics))


def usage_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save token usage and cost per batch, with running totals per run and stage."""
    ledger = usage.usage_ledger(read_table(spark, data_dir, "model_calls"))
    return Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/usage_ledger"
    ).replace(ledger)


def unfinished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List batches with no successful call, so that a restarted run only pays to retry those."""
    return usage.unfinished_batches(read_table(spark, data_dir, "model_calls"))


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored sentiment responses and embeddings against the reviews."""
    inputs = Inputs(spark, data_dir)
    outputs = {
        "sentiment": inputs.table("sentiment_replies").withColumn(
            "usable", max_score("scores.score").isNotNull()
        ),
        "vector": inputs.table("review_vectors").withColumn(
            "usable", is_valid_vector("embedding", REVIEW_VECTOR_SIZE)
        ),
    }
    return annotations.compute_coverage(inputs.raw, inputs.clean, outputs)


def model_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch only the reviews missing a sentiment label or an embedding, to avoid reprocessing completed ones."""
    inputs = Inputs(spark, data_dir)
    return annotations.build_pending_batches(
        inputs.clean, inputs.sentiments, inputs.review_vectors
    )
