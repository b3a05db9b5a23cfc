"""Queries for generating product summaries and publishing reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.scratch import materialize
from shelfrank.jobs import reports
from shelfrank.operators import summaries
from shelfrank.operators.inference import Model
from shelfrank.plans.inputs import Inputs, resolve_output_dir


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary prompt for each leaderboard product and report how much evidence is truncated."""
    inputs = Inputs(spark, data_dir)
    requests = summaries.with_truncation_stats(
        summaries.build_summary_requests(inputs.leaderboard), inputs.saved_evidence
    )
    truncation_cols = ("n_chars_lost", "n_positive_lost", "n_negative_lost")
    return requests.select(
        "product_id", "side", "evidence_cut", *truncation_cols, "prompt"
    )


def extract_product_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an extractive summary of each leaderboard product from representative positive and negative sentences."""
    inputs = Inputs(spark, data_dir)
    sentences = summaries.extract_representative_sentences(
        inputs.picks.select("product_id", "side"), inputs.evidence
    )
    return sentences.selectExpr("*", "concat_ws(' ', praise, complaints) AS summary")


def generate_product_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """Save a short, neutral summary per leaderboard product, generated by ``model`` or extracted from reviews."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return reports.write_summaries(
        inputs.leaderboard, inputs.saved_evidence, output_path, model, max_chars
    )


def clean_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest summary draft for each product, with generation artifacts removed."""
    return summaries.get_latest_summaries(
        Inputs(spark, data_dir).table("summary_drafts")
    )


def summary_style_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cleaned summaries for length and tone before they are published."""
    return summaries.audit_style(clean_summaries(spark, data_dir))


def summary_grounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each summary against its product's reviews for unsupported praise and omitted drawbacks."""
    inputs = Inputs(spark, data_dir)
    reviews = materialize(
        inputs.clean.select(
            "src_pos", "product_id", "product_name", "review_title", "review_text"
        )
    )
    return summaries.audit_grounding(
        clean_summaries(spark, data_dir), reviews, inputs.table("sentiment_words")
    )


def export_product_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the best and worst products with their summaries as two JSON files, and read them back."""
    output_path = resolve_output_dir(spark, output_dir)
    reports.build_leaderboard(Inputs(spark, data_dir).labelled, output_path)
    return reports.publish_report(clean_summaries(spark, data_dir), output_path)


def report_from_files_alone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: reports.Models = reports.DEFAULT_MODELS,
) -> DataFrame:
    """Run the pipeline end to end, from delivered CSV files to both JSON reports, without stored model responses."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return reports.run_report_pipeline(spark, inputs.delivery, output_path, models)


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the three per-review stages, resume the pipeline to completion, and summarize each stage's output."""
    output_path = resolve_output_dir(spark, output_dir)
    Inputs(spark, data_dir).stage_run(output_path).run(until="assign_review_categories")
    resumed = Inputs(spark, data_dir).stage_run(output_path)
    return resumed.summary(resumed.run())
