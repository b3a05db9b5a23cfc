"""Build the leaderboard, generate product summaries and publish the reports."""

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.joins import collect_or_materialize
from shelfrank.core.scratch import scratch_scope
from shelfrank.functions.text import clean_summary
from shelfrank.jobs.categories import categorize
from shelfrank.jobs.ingest import prepare_delivery
from shelfrank.jobs.sentiment import label_reviews
from shelfrank.operators.annotations import LabelledReviews, join_annotations
from shelfrank.operators.evidence import leaderboard, select_evidence
from shelfrank.operators.inference import Model, require_success
from shelfrank.operators.ranking import (
    DEFAULT_RULES,
    RankingRules,
    build_best_and_worst,
)
from shelfrank.operators.summaries import (
    TooLong,
    build_balanced_requests,
    build_extractive_drafts,
    checked_draft,
)
from shelfrank.sources.answers import AnswerLog, read_calls
from shelfrank.sources.deliveries import Delivery
from shelfrank.sources.exports import SIDES, ProductReport
from shelfrank.sources.store import Table


@dataclass(frozen=True)
class Models:
    """Custom models for the report pipeline. Any model left unset falls back to its built-in default."""

    sentiment: Model | None = None
    topics: Model | None = None
    vectors: Model | None = None
    summaries: Model | None = None


DEFAULT_MODELS = Models()

# Response log location for each request type, relative to the pipeline's output directory.
RESPONSE_FOLDERS = {
    "sentiment": "sentiment_answers",
    "vectors": "vector_answers",
    "topics": "topic_answers",
    "merge": "merge_answers",
    "names": "names/vector_answers",
    "summaries": "summary_answers",
}


def get_leaderboard_tables(spark: SparkSession, output_dir: str) -> dict[str, Table]:
    """Return the ``best_products`` and ``worst_products`` tables under ``output_dir``, keyed by side."""
    return {side: Table(spark, f"{output_dir}/{side}_products") for side in SIDES}


def save_leaderboard(
    leaderboard_df: DataFrame, output_dir: str, load_id: str | None = None
) -> DataFrame:
    """Write the best and worst products to separate tables and return the union of the saved tables."""
    tables = get_leaderboard_tables(leaderboard_df.sparkSession, output_dir)
    leaderboard_df = collect_or_materialize(leaderboard_df)
    saved = [
        table.replace(leaderboard_df.where(F.col("side") == side), load_id)
        for side, table in tables.items()
    ]
    return reduce(DataFrame.union, saved)


def read_leaderboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the two tables written by :func:`save_leaderboard`."""
    return reduce(
        DataFrame.union,
        [table.read() for table in get_leaderboard_tables(spark, output_dir).values()],
    )


def build_leaderboard(
    reviews: LabelledReviews,
    output_dir: str,
    rules: RankingRules = DEFAULT_RULES,
    load_id: str | None = None,
) -> DataFrame:
    """Rank the products, select supporting evidence and write both leaderboard tables."""
    selected = build_best_and_worst(reviews.facts, rules)
    return save_leaderboard(
        leaderboard(selected, select_evidence(selected, reviews, rules), reviews),
        output_dir,
        load_id,
    )


def write_summaries(
    leaderboard_df: DataFrame,
    evidence: DataFrame,
    output_dir: str,
    model: Model | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """Write one cleaned ``summary`` per leaderboard product, within the word limit, to ``product_summaries``.

    Without a model, summaries are extractive, quoting representative sentences from the evidence. A custom model
    receives all the evidence, or up to ``max_chars`` balanced across both sides. Its calls are written to
    ``summary_calls``, and its raw drafts, errors and omitted character counts to ``summary_replies``. Responses are
    never truncated: those over the limit are retried, and products with no valid response fall back to the
    extractive summary with ``is_fallback`` set.
    """
    spark = leaderboard_df.sparkSession
    product_cols = ["product_id", "side", "category", "product_name"]
    if model is None:
        drafts = build_extractive_drafts(
            leaderboard_df.select(*product_cols), evidence
        ).withColumn("is_fallback", F.lit(False))
    else:
        log = AnswerLog(spark, f"{output_dir}/summary_answers", "string", checked_draft)
        requests = build_balanced_requests(leaderboard_df, evidence, max_chars).select(
            *product_cols, "n_chars_lost", "prompt"
        )
        responses = Table(spark, f"{output_dir}/summary_replies").replace(
            log.ask(requests, model, "prompt", 1)
        )
        Table(spark, f"{output_dir}/summary_calls").replace(
            log.ledger("summary", model)
        )
        if responses.where(F.col("error_text").startswith(TooLong.__name__)).isEmpty():
            require_success(responses, "summary request")
        drafts = responses.where("output IS NOT NULL").selectExpr(
            *product_cols, "output", "false AS is_fallback"
        )
        if not (
            failed := responses.where("output IS NULL").select(*product_cols)
        ).isEmpty():
            drafts = drafts.unionByName(
                build_extractive_drafts(failed, evidence).withColumn(
                    "is_fallback", F.lit(True)
                )
            )
    summaries = drafts.select(
        *product_cols, clean_summary("output").alias("summary"), "is_fallback"
    )
    return Table(spark, f"{output_dir}/product_summaries").replace(summaries)


def publish_report(
    summaries: DataFrame, output_dir: str, load_id: str | None = None
) -> DataFrame:
    """Join each product's ``summary`` to the saved leaderboard and publish the result as JSON under ``report``."""
    spark = summaries.sparkSession
    report = read_leaderboard(spark, output_dir).join(
        summaries.select("product_id", "summary"), "product_id", "left"
    )
    return ProductReport(spark, f"{output_dir}/report").publish(
        collect_or_materialize(report), load_id
    )


def run_report_pipeline(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    models: Models = DEFAULT_MODELS,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the end-to-end pipeline from CSV files to both JSON reports, persisting each stage's output.

    A rerun with the same ``output_dir`` recomputes the rankings from all reviews but reuses cached model responses.
    """
    with scratch_scope(spark):
        reviews = prepare_delivery(spark, delivery, output_dir).withColumnRenamed(
            "new_id", "src_pos"
        )
        sentiments = label_reviews(reviews, output_dir, models.sentiment)
        categories = categorize(
            reviews, output_dir, models.topics, models.vectors
        ).where("NOT vector_failed")
        labelled = LabelledReviews.split(
            join_annotations(reviews, sentiments, categories), reviews
        )
        selected = build_best_and_worst(labelled.facts, rules)
        evidence = Table(spark, f"{output_dir}/evidence").replace(
            select_evidence(selected, labelled, rules)
        )
        leaderboard_df = save_leaderboard(
            leaderboard(selected, evidence, labelled), output_dir
        )
        summaries = write_summaries(
            leaderboard_df, evidence, output_dir, models.summaries
        )
    return publish_report(summaries, output_dir)


def count_texts_sent(spark: SparkSession, output_dir: str) -> Counter[str]:
    """Count the texts sent to models by request type, across all runs in ``output_dir`` and including retries."""
    logs = [
        read_calls(spark, f"{output_dir}/{folder}").select(
            F.lit(kind).alias("kind"), "n_sent"
        )
        for kind, folder in RESPONSE_FOLDERS.items()
    ]
    return Counter(dict(reduce(DataFrame.union, logs).groupBy("kind").sum().collect()))
